"""Queries that parse archived CSV exports from their raw lines."""

from pyspark.sql import DataFrame, SparkSession

from pushback.jobs import archive, typed_exports
from pushback.operators.csv_lines import CsvLines
from pushback.plans import shared_sql as sql
from pushback.schema import FLIGHT_COLUMNS, LABEL_COLUMNS
from pushback.sources.lake import Lake
from pushback.sources.tables import read_table

_CAST_TEMPLATES = {
    "string": "nullif({0}, '')",
    "int": "if(regexp_full_match({0}, ' *-?[0-9]{{1,9}} *'), try_cast({0} AS INT), NULL)",
    "double": r"if(regexp_full_match({0}, ' *-?[0-9]+(\.[0-9]+)? *'), try_cast({0} AS DOUBLE), NULL)",
    "date": "if(regexp_full_match({0}, ' *[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] *'), try_cast({0} AS DATE), NULL)",
}
_TYPED_COLUMNS = ", ".join(
    _CAST_TEMPLATES[dtype].format(
        f"fields[list_position([lower(name) FOR name IN names], '{column}')]"
    )
    + f" AS {column}"
    for column, dtype in FLIGHT_COLUMNS.items()
)

# Header `names`, lowercased for case-insensitive matching across files.
LOWER_NAMES = f"[{sql.ascii_lower('name')} FOR name IN names]"

# CTEs for the valid `headers`, the `checked` data lines and the `typed` records.
PARSED_LINES_CTES = rf"""
split_lines AS (
    SELECT *, if(line_no = 1 AND starts_with(line, chr(65279)), line[2:], line) AS body,
           if(regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),)+'),
              [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)], NULL) AS fields
    FROM flight_csv_lines),
headers AS (
    SELECT file_id, line AS header, fields AS names FROM split_lines
    WHERE line_no = 1 AND body != '' AND fields IS NOT NULL),
checked AS (
    SELECT *, CASE WHEN header IS NULL THEN 'no_header' WHEN trim(line, ' ') = '' THEN 'blank'
                   WHEN line = header THEN 'repeated_header' WHEN fields IS NULL THEN 'bad_quoting'
                   WHEN len(fields) != len(names) THEN 'field_count' END AS reason
    FROM split_lines LEFT JOIN headers USING (file_id) WHERE line_no != 1),
typed AS (SELECT file_id, line_no, {_TYPED_COLUMNS} FROM checked WHERE reason IS NULL)"""


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports with differing headers into a single typed flight table."""
    lake = Lake.scratch(spark)
    archive.ingest(lake, read_table(spark, data_dir, "flight_csv_lines"))
    return lake.read(archive.TYPED_FLIGHTS).drop("extras")


CSV_INGEST_SQL = f"WITH {PARSED_LINES_CTES} FROM typed"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that can't be parsed as records, and return them with the rejection reason."""
    lake = Lake.scratch(spark)
    archive.quarantine(lake, read_table(spark, data_dir, "flight_csv_lines"))
    return lake.read(archive.QUARANTINE)


CSV_QUARANTINE_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id, line_no, file_name, reason, line FROM checked WHERE reason IS NOT NULL"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its values to detect schema drift."""
    return CsvLines.split(
        read_table(spark, data_dir, "flight_csv_lines")
    ).column_types()


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {PARSED_LINES_CTES},
file_columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS cell
    FROM checked WHERE reason IS NULL)
SELECT file_id, file_columns.column_no, column_name, count(cell) AS filled,
       CASE count(cell) WHEN 0 THEN 'string' WHEN count({_CAST_TEMPLATES["int"].format("cell")}) THEN 'int'
            WHEN count({_CAST_TEMPLATES["double"].format("cell")}) THEN 'double'
            WHEN count({_CAST_TEMPLATES["date"].format("cell")}) THEN 'date' ELSE 'string' END AS inferred_type
FROM file_columns LEFT JOIN cells USING (file_id, column_no) GROUP BY 1, 2, 3"""


def typed_export_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a single clean layer from all exports, and profile its extra columns, including their inferred types."""
    lake = Lake.scratch(spark)
    typed_exports.save_layer(lake, read_table(spark, data_dir, "flight_csv_lines"))
    return typed_exports.describe_extra_columns(lake)


TYPED_EXPORT_LAYER_JOB_SQL = f"""
WITH {PARSED_LINES_CTES}, layer AS ({sql.select_clean("typed")}),
extra_columns AS (
    SELECT file_id, column_name, min(column_no) AS column_no
    FROM (SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest({LOWER_NAMES}) AS column_name FROM headers)
    WHERE column_name NOT IN {("", *FLIGHT_COLUMNS, *LABEL_COLUMNS)} GROUP BY 1, 2),
cells AS (
    SELECT file_id, line_no, column_name, nullif(fields[column_no], '') AS cell,
           {_CAST_TEMPLATES["double"].format("cell")} AS number
    FROM extra_columns LEFT JOIN (FROM checked WHERE reason IS NULL) USING (file_id)),
types AS (
    SELECT column_name,
           CASE count(cell) WHEN 0 THEN 'string' WHEN count({_CAST_TEMPLATES["int"].format("cell")}) THEN 'int'
                WHEN count(number) THEN 'double'
                WHEN count({_CAST_TEMPLATES["date"].format("cell")}) THEN 'date' ELSE 'string' END AS stored_type
    FROM cells GROUP BY 1)
SELECT column_name, stored_type, (SELECT count(*) FROM layer) AS row_count, count(cell) AS filled,
       CASE stored_type WHEN 'string' THEN count(DISTINCT cell) WHEN 'date' THEN count(DISTINCT trim(cell))
            ELSE count(DISTINCT number) END AS distinct_count,
       if(stored_type IN ('int', 'double'), sum(number), NULL) AS total
FROM types LEFT JOIN (FROM cells SEMI JOIN layer USING (file_id, line_no)) USING (column_name) GROUP BY 1, 2"""
