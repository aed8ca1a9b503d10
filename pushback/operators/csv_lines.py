"""Parse CSV files with differing headers into typed flights, rejected lines and inferred column types.

The input has one row per text line: `file_id`, `line_no`, `file_name` and `line`. Headers are joined to the lines
as a lookup table, so a large file is parsed with the same parallelism as it is read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.functions import evaluate_once
from pushback.functions.csv_text import (
    VALUE_FORMATS,
    ascii_lower,
    field_count,
    outline,
    split_record,
    typed_value,
    strip_byte_order_mark,
)
from pushback.operators.lookup import lookup
from pushback.schema import FLIGHT_COLUMNS, LABEL_COLUMNS
from pushback.sources.scratch import Store, materialize

# The rejection reason for a line, or null for a valid record. The first matching reason is reported.
_REJECT_REASON_SQL = """
    CASE
        WHEN header IS NULL THEN 'no_header'
        WHEN trim(line) = '' THEN 'blank'
        WHEN line = header THEN 'repeated_header'
        WHEN field_count IS NULL THEN 'bad_quoting'
        WHEN field_count != size(names) THEN 'field_count'
    END
"""

# Two representations of a record's extra columns: an array of all of them, and a map keyed by lower-case name. The map
# keeps only the first occurrence of a duplicate name, and excludes unnamed columns and those that cleaning recomputes.
_FIELD_VALUE_SQL = "if(fields[at] = '', NULL, fields[at])"
EXTRAS_ARRAY_SQL = f"transform(extra_positions, at -> named_struct('name', names[at], 'value', {_FIELD_VALUE_SQL}))"
EXTRAS_MAP_SQL = f"map_from_arrays(extra_names, transform(named_positions, at -> {_FIELD_VALUE_SQL}))"

# The format Spark uses to write very large and very small doubles.
_SCIENTIFIC_NOTATION_PATTERN = r"\A-?[0-9]\.[0-9]++E-?[0-9]++\z"


def _with_field_count(lines: DataFrame, column: str) -> DataFrame:
    return lines.withColumn("outline", evaluate_once(outline(column))).withColumn(
        "field_count", field_count("outline")
    )


def _parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header` line, column `names`, and positions of flight (-1 if missing) and extra columns."""
    positions = ", ".join(
        f"int(array_position(lower_names, {name!r})) - 1" for name in FLIGHT_COLUMNS
    )
    reserved_names = ("", *FLIGHT_COLUMNS, *LABEL_COLUMNS)
    is_named = f"lower_names[at] NOT IN {reserved_names} AND array_position(lower_names, lower_names[at]) = at + 1"
    has_label_columns = " AND ".join(
        f"array_contains(lower_names, {name!r})" for name in LABEL_COLUMNS
    )
    return (
        _with_field_count(
            lines.filter("line_no = 1").withColumn(
                "text", strip_byte_order_mark("line")
            ),
            "text",
        )
        .filter("text != '' AND field_count IS NOT NULL")
        .withColumn("names", split_record("text", "field_count"))
        .withColumn("lower_names", F.transform("names", ascii_lower))
        .selectExpr(
            "file_id",
            "line AS header",
            "names",
            "lower_names",
            f"array({positions}) AS positions",
        )
        .withColumn(
            "extra_positions",
            F.expr("array_except(sequence(0, size(names) - 1), positions)"),
        )
        .withColumn(
            "named_positions", F.expr(f"filter(extra_positions, at -> {is_named})")
        )
        .withColumn(
            "extra_names", F.expr("transform(named_positions, at -> lower_names[at])")
        )
        .withColumn("is_labelled", F.expr(has_label_columns))
        .drop("lower_names")
    )


def raw_or_saved_value(field: str, kind: str) -> Column:
    """Parse like `typed_value`, but also accept scientific notation in clean-layer files (those with label columns)."""
    if kind != "double":
        return typed_value(field, kind)
    fallback = f"if(is_labelled AND {field} RLIKE r'{_SCIENTIFIC_NOTATION_PATTERN}', try_cast({field} AS double), NULL)"
    return F.coalesce(typed_value(field, kind), F.expr(fallback))


def infer_narrowest_types(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's count of non-empty `value` strings (`filled`) and their narrowest common `inferred_type`.

    Groups with no non-empty values are omitted.
    """
    type_counts = (
        F.count(typed_value("value", dtype)).alias(f"{dtype}_values")
        for dtype in VALUE_FORMATS
    )
    type_cases = " ".join(
        f"WHEN {dtype}_values THEN {dtype!r}" for dtype in VALUE_FORMATS
    )
    counts = (
        cells.filter("value != ''")
        .groupBy(*by)
        .agg(F.count("*").alias("filled"), *type_counts)
    )
    return counts.selectExpr(
        *by, "filled", f"CASE filled {type_cases} ELSE 'string' END AS inferred_type"
    )


def extract_flights(parsed_lines: DataFrame) -> DataFrame:
    """Return valid records with typed flight columns, and their other columns as name-value pairs in `extras`."""
    return parsed_lines.filter("reason IS NULL").drop("file_name", "reason", "line")


def extract_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that can't be parsed as records, with the `reason`. Type mismatches don't reject a line."""
    return parsed_lines.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "file_name", "reason", "line"
    )


@dataclass(frozen=True)
class CsvLines:
    """Data lines joined to their file's header. Each line is either a valid record or rejected."""

    headers: DataFrame
    data_lines: DataFrame

    @classmethod
    def split(cls, lines: DataFrame, store: Store = materialize) -> "CsvLines":
        """Parse and materialize the headers, and validate each data line against its file's header."""
        headers = store(_parse_valid_headers(lines))
        data_lines = _with_field_count(
            lookup(lines.filter("line_no != 1"), headers, ["file_id"]), "line"
        )
        return cls(headers, data_lines.withColumn("reason", F.expr(_REJECT_REASON_SQL)))

    def _records(self) -> DataFrame:
        return self.data_lines.filter("reason IS NULL").withColumn(
            "fields", split_record("line", F.size("names"))
        )

    def outcomes(
        self,
        extras_sql: str = EXTRAS_ARRAY_SQL,
        parse_value: Callable[[str, str], Column] = typed_value,
    ) -> DataFrame:
        """Return every data line with the columns of both `extract_flights` and `extract_rejected_lines`.

        Materialize the result to validate each line only once.
        """
        is_record = F.isnull("reason")
        tokenized = self.data_lines.withColumn(
            "fields", F.when(is_record, split_record("line", F.size("names")))
        )
        typed_columns = [
            parse_value(f"get(fields, positions[{index}])", dtype).alias(name)
            for index, (name, dtype) in enumerate(FLIGHT_COLUMNS.items())
        ]
        extras = F.when(is_record, F.expr(extras_sql)).alias("extras")
        rejected_line = F.when(~is_record, F.col("line")).alias("line")
        return tokenized.select(
            "file_id",
            "line_no",
            *typed_columns,
            extras,
            "file_name",
            "reason",
            rejected_line,
        )

    def rejected(self) -> DataFrame:
        return extract_rejected_lines(self.data_lines)

    def flights(self) -> DataFrame:
        return extract_flights(self.outcomes())

    def column_types(self) -> DataFrame:
        """Return the count of non-empty values (`filled`) and their narrowest common type per file and column."""
        cells = self._records().selectExpr(
            "file_id", "posexplode(fields) AS (position, value)"
        )
        return (
            self.headers.selectExpr(
                "file_id", "posexplode(names) AS (position, column_name)"
            )
            .join(
                infer_narrowest_types(cells, ["file_id", "position"]),
                ["file_id", "position"],
                "left",
            )
            .selectExpr(
                "file_id",
                "position + 1 AS column_no",
                "column_name",
                "coalesce(filled, 0) AS filled",
                "coalesce(inferred_type, 'string') AS inferred_type",
            )
        )
