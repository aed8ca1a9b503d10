"""Type inference and profiling for CSV columns outside the flight schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from pushback.functions import quoted
from pushback.operators.csv_lines import infer_narrowest_types
from pushback.sources.tables import create_literal_table

# The names become a schema, which Spark plans on the driver. Exceeding this limit indicates malformed headers.
MAX_EXTRA_COLUMNS = 10_000

# Column metadata key that marks an extra column and holds its name in the source files.
_HEADER_NAME = "header_name"


def infer_types(
    headers: DataFrame, records: DataFrame, max_columns: int = MAX_EXTRA_COLUMNS
) -> dict[str, str]:
    """Infer the narrowest type of each extra column in the headers from its values in the records' `extras`.

    A column without values defaults to string. Raises `ValueError` if there are more than `max_columns` extra columns.
    """
    names = (
        headers.selectExpr("explode(extra_names) AS name")
        .distinct()
        .limit(max_columns + 1)
        .collect()
    )
    if len(names) > max_columns:
        raise ValueError(f"The headers name more than {max_columns} extra columns")
    cells = records.selectExpr("explode(extras) AS (name, value)")
    inferred_types = dict(
        infer_narrowest_types(cells, ["name"]).select("name", "inferred_type").collect()
    )
    return {row.name: inferred_types.get(row.name, "string") for row in sorted(names)}


def expand_extra_columns(
    records: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Replace the `extras` map with one column per entry in `column_types`. All values must be castable.

    Spark treats names that differ only in the case of a non-ASCII letter as duplicates, so the later name gets an
    underscore suffix.
    """
    base_columns = [name for name in records.columns if name != "extras"]
    used_names = {name.upper().casefold() for name in base_columns}
    extra_columns = []
    for name, dtype in column_types.items():
        unique_name = name
        while unique_name.upper().casefold() in used_names:
            unique_name += "_"
        used_names.add(unique_name.upper().casefold())
        extra_columns.append(
            F.col("extras")[name]
            .cast(dtype)
            .alias(unique_name, metadata={_HEADER_NAME: name})
        )
    return records.select(*map(quoted, base_columns), *extra_columns)


def _cell_struct_sql(position: int, field: StructField) -> str:
    name = quoted(field.name)
    dtype = field.dataType.simpleString()
    number_sql, text_sql = (
        (name, "NULL") if dtype in ("int", "double") else ("NULL", name)
    )
    return f"struct({position} AS position, double({number_sql}) AS number, string({text_sql}) AS text)"


def describe_extras(df: DataFrame) -> DataFrame:
    """Profile each column from `expand_extra_columns`: type, row, non-null and distinct counts, and numeric sum."""
    fields = [field for field in df.schema if _HEADER_NAME in field.metadata]
    row_count = df.count()
    column_metadata = create_literal_table(
        df.sparkSession,
        [
            (index, field.metadata[_HEADER_NAME], field.dataType.simpleString())
            for index, field in enumerate(fields)
        ],
        "position int, column_name string, stored_type string",
    )
    cells = ", ".join(
        _cell_struct_sql(position, field) for position, field in enumerate(fields)
    )
    column_stats = (
        df.selectExpr(
            f"inline(CAST(array({cells}) AS array<struct<position int, number double, text string>>))"
        )
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("position", "number", "text")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("filled"),
            F.count("*").alias("kinds"),
            F.expr("sum(number * count) AS total"),
        )
    )
    return column_metadata.join(column_stats, "position", "left").selectExpr(
        "column_name",
        "stored_type",
        f"{row_count}L AS row_count",
        "coalesce(filled, 0) AS filled",
        "coalesce(kinds, 0) AS distinct_count",
        "total",
    )
