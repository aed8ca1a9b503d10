"""Ingestion of archived CSV exports with varying headers and possibly malformed lines.

The jobs take a DataFrame of lines; use `sources.csv_files.read_lines` to read a directory in that format.
"""

from pyspark.sql import DataFrame

from pushback.operators.cleaning import clean
from pushback.operators.csv_lines import (
    CsvLines,
    extract_flights,
    extract_rejected_lines,
)
from pushback.operators.grouping import sum_by
from pushback.operators.lookup import anti_join
from pushback.sources.csv_files import list_files, read_lines
from pushback.sources.lake import Dataset, Lake
from pushback.sources.scratch import materialized
from pushback.sources.table_set import TableSet

TYPED_FLIGHTS = Dataset("raw", "flights_typed")
QUARANTINE = Dataset("raw", "quarantine")
ARCHIVE = Dataset("clean", "flights_archive")

# Table names within the archive.
FLIGHTS = "flights"
REJECTED_LINES = "quarantine"
LEDGER = "ledger"
_SEEN_FILES = "seen_files"


def quarantine(lake: Lake, lines: DataFrame) -> None:
    """Overwrite the quarantine table with unparseable lines, without loading any flights."""
    lake.write(QUARANTINE, CsvLines.split(lines).rejected())


def ingest(lake: Lake, lines: DataFrame) -> None:
    """Overwrite the typed flights and quarantine tables, preserving each file's extra flight columns."""
    with materialized(CsvLines.split(lines).outcomes()) as parsed_df:
        lake.write_all(
            {
                TYPED_FLIGHTS: extract_flights(parsed_df),
                QUARANTINE: extract_rejected_lines(parsed_df),
            }
        )


def _build_ledger_entries(
    lines: DataFrame, rejected_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    """Compute per-file line counts by ingestion outcome, based on the persisted rows."""
    line_counts = (
        lines.selectExpr("file_id", "int(line_no != 1) AS data_lines")
        .unionByName(
            rejected_df.selectExpr("file_id", "1 AS quarantined"),
            allowMissingColumns=True,
        )
        .unionByName(
            loaded_df.selectExpr(
                "file_id", "1 AS loaded", "is_delayed AS delayed_flights"
            ),
            allowMissingColumns=True,
        )
        .fillna(0)
    )
    incomplete_expr = "data_lines - quarantined - loaded AS incomplete"
    return sum_by(line_counts, ["file_id"], line_counts.columns[1:]).selectExpr(
        "file_id",
        "data_lines",
        "quarantined",
        incomplete_expr,
        "loaded",
        "delayed_flights",
    )


def _append_new_files(tables: TableSet, lines: DataFrame) -> None:
    if LEDGER in tables:
        lines = anti_join(lines, tables.read(LEDGER).select("file_id"))
        if lines.isEmpty():
            return
    with materialized(CsvLines.split(lines).outcomes()) as parsed_df:
        loaded_df = tables.append(FLIGHTS, clean(extract_flights(parsed_df)))
        rejected_df = tables.append(REJECTED_LINES, extract_rejected_lines(parsed_df))
    tables.append(LEDGER, _build_ledger_entries(lines, rejected_df, loaded_df))


def backfill(lake: Lake, lines: DataFrame) -> None:
    """Append a batch of complete files to the archive, skipping files already in the ledger.

    Clean rows retain their `file_id` and `line_no`. They are committed atomically with the quarantined lines and
    ledger entries, so an interrupted batch leaves no partial results and can be retried.
    """
    tables = lake.table_set(ARCHIVE)
    _append_new_files(tables, lines)
    tables.commit()


def backfill_folder(lake: Lake, input_dir: str) -> None:
    """Backfill from a directory. Files already seen with the same path, size and modification time are not read."""
    tables = lake.table_set(ARCHIVE)
    new_files = list_files(lake.spark, input_dir)
    if _SEEN_FILES in tables:
        new_files = anti_join(new_files, tables.read(_SEEN_FILES))
    if paths := [row.path for row in new_files.collect()]:
        _append_new_files(tables, read_lines(lake.spark, input_dir, only=paths))
        tables.append(_SEEN_FILES, new_files.select("stamp"))
        tables.commit()


def read_archive(lake: Lake, table_name: str) -> DataFrame:
    """Read an archive table: `FLIGHTS`, `REJECTED_LINES` or `LEDGER`."""
    return lake.table_set(ARCHIVE).read(table_name)
