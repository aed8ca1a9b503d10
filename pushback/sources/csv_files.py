"""Read raw flight data from CSV files."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pushback.errors import MissingColumnsError
from pushback.functions import quoted
from pushback.operators.lookup import lookup
from pushback.schema import FLIGHT_COLUMNS
from pushback.sources import files
from pushback.sources.scratch import Store, materialize

# RFC 4180 with a header. Spark's defaults would treat backslashes as escapes and trim codes when writing.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Holds the raw line when its field count differs from the header's, and is null otherwise.
CORRUPT_RECORD_COLUMN = "_damaged_line"

_KNOWN_TYPES = {"flight_id": "bigint", **FLIGHT_COLUMNS}


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], path: str
) -> None:
    lowercase_names = {name.lower() for name in actual_columns}
    if missing := [name for name in required_columns if name not in lowercase_names]:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")


def read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**CSV_OPTIONS).csv(path, recursiveFileLookup=True).columns


def read_text(
    reader: DataFrameReader | DataStreamReader, path: str, header: Sequence[str]
) -> DataFrame:
    """Read the CSV files under `path` as string columns plus `CORRUPT_RECORD_COLUMN`. Fails on a header mismatch."""
    schema = ", ".join(
        f"{quoted(name)} string" for name in [*header, CORRUPT_RECORD_COLUMN]
    )
    # Disable column pruning: Spark only validates the field count when it parses every field.
    parse_options = {
        "columnPruning": False,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    raw_df = (
        reader.schema(schema)
        .options(**CSV_OPTIONS, **parse_options, recursiveFileLookup=True)
        .csv(path)
    )
    # Spark rejects queries that read only the corrupt record column, as a count would. Appending an empty string
    # derived from another column forces that column to be read too.
    empty_string = F.expr(f"left(coalesce({quoted(header[0])}, ''), 0)")
    return raw_df.withColumn(
        CORRUPT_RECORD_COLUMN, F.concat(CORRUPT_RECORD_COLUMN, empty_string)
    )


def _try_cast_column(column_name: str, data_type: str) -> Column:
    double_expr = f"try_cast({quoted(column_name)} AS DOUBLE)"
    cast_exprs = {
        "double": f"if(abs({double_expr}) < double('Infinity'), {double_expr}, NULL)",
        "int": f"try_cast({double_expr} AS INT)",
    }
    return F.expr(
        cast_exprs.get(data_type, f"try_cast({quoted(column_name)} AS {data_type})")
    )


def cast_columns_by_name(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast and rename columns to match `types`, ignoring case and order. Values that cannot be cast become null."""
    canonical_names = {name.lower(): name for name in types}

    def cast_column(source_name: str) -> Column:
        name = canonical_names.get(source_name.lower())
        return (
            _try_cast_column(source_name, types[name]).alias(name)
            if name
            else F.col(quoted(source_name))
        )

    return df.select(*map(cast_column, df.columns))


def drop_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Drop records with the wrong field count from the output of `read_text`."""
    return raw_df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN)


def read_raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw flight files with `read_text`. They must share one header that includes all flight columns."""
    header = read_header(spark, path)
    require_columns(header, FLIGHT_COLUMNS, path)
    return read_text(spark.read, path, header)


def resolve_raw_types(
    spark: SparkSession, path: str, infer_extra_types: bool
) -> dict[str, str]:
    """Return the types of the flight columns and `flight_id`, optionally inferring the rest with an extra scan."""
    if not infer_extra_types:
        return dict(_KNOWN_TYPES)
    inferred_df = spark.read.options(**CSV_OPTIONS).csv(
        path, inferSchema=True, recursiveFileLookup=True
    )
    return _KNOWN_TYPES | {
        name: dtype
        for name, dtype in inferred_df.dtypes
        if name.lower() not in _KNOWN_TYPES
    }


def read_raw_flights(
    spark: SparkSession, path: str, infer_extra_types: bool = False
) -> DataFrame:
    """Read all CSV files under `path`, casting the flight columns and `flight_id` by name.

    Other columns remain strings unless their types are inferred. Records with the wrong field count are dropped;
    `jobs.clean_and_report` quarantines them. The files must share one header; use `jobs.archive` for mixed headers.
    """
    return cast_columns_by_name(
        drop_corrupt_records(read_raw_text(spark, path)),
        resolve_raw_types(spark, path, infer_extra_types),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each file's `path` and a metadata hash, `stamp`, that changes on rewrite. Does not read file contents."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.selectExpr(
        "path", "xxhash64(path, length, modificationTime) AS stamp"
    )


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line of a batch or streaming text source."""
    return text_df.selectExpr(
        "_metadata.file_path AS location",
        "_metadata.file_block_start AS split_start",
        "value",
    )


def add_line_numbers(
    text_df: DataFrame, root: str, store: Store = materialize
) -> DataFrame:
    """Number the lines of each file, returning `file_id`, `line_no`, `file_name` and `line`.

    `text_df` must be the output of `add_file_metadata`, still in read order. Large files are split across tasks,
    so lines are numbered within each split and then offset by the line counts of the preceding splits.

    `file_name` is relative to `root`. `file_id` hashes that name and the file's lines, so it is independent of the
    root location and distinguishes files with the same name but different contents.
    """
    split_keys = ["location", "split_start"]
    lines_df = store(
        text_df.selectExpr(
            *split_keys, "monotonically_increasing_id() AS serial", "value AS line"
        )
    )
    cumulative_window = Window.partitionBy("location").orderBy("split_start")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - F.col("last_serial")).alias(
                "shift"
            ),
        )
    )
    numbered_df = lookup(lines_df, store(offsets_df), split_keys).selectExpr(
        "location", "serial + shift AS line_no", "line"
    )
    root_prefix_pattern = (
        rf"^[^/]*(//[^/]*)?/([^/]+/){{0,{files.depth(text_df.sparkSession, root)}}}"
    )
    file_ids_df = (
        numbered_df.groupBy("location")
        .agg(F.expr("bit_xor(xxhash64(line_no, line)) AS content"))
        .withColumn("file_name", F.regexp_replace("location", root_prefix_pattern, ""))
        .selectExpr("location", "xxhash64(file_name, content) AS file_id", "file_name")
    )
    return lookup(numbered_df, store(file_ids_df), ["location"]).select(
        "file_id", "line_no", "file_name", "line"
    )


def read_lines(
    spark: SparkSession, root: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read all text files under `root`, or just those in `only`, and apply `add_line_numbers`."""
    paths = [root] if only is None else list(map(files.without_wildcards, only))
    return add_line_numbers(
        add_file_metadata(spark.read.text(paths, recursiveFileLookup=True)), root
    )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under `path` is added, removed or rewritten."""
    count, digest = (
        list_files(spark, path).selectExpr("count(*)", "bit_xor(stamp)").first()
    )
    return f"{count}:{digest}"
