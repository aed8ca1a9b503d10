"""Streaming monthly job for CSV files with differing headers, covering both raw exports and clean layers.

Each file is parsed using its own header. Additional columns go into the `extras` map, so the output schema stays
fixed as new files arrive. Each batch writes its own partitions, then commits its batch ID together with the summary.
Readers see only committed batches, and a batch replayed after a restart overwrites its earlier output.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushback.errors import IncompleteDatasetError
from pushback.operators.cleaning import clean, with_month
from pushback.operators.csv_lines import (
    EXTRAS_MAP_SQL,
    CsvLines,
    extract_flights,
    raw_or_saved_value,
    extract_rejected_lines,
)
from pushback.operators.grouping import sum_by
from pushback.operators.reports import MONTHLY_SUMMARY
from pushback.parallel import map_concurrently
from pushback.sources.csv_files import add_line_numbers
from pushback.sources.lake import Dataset, Lake
from pushback.sources.scratch import workspace
from pushback.sources.table_set import TableSet
from pushback.streaming.arrivals import FileStreamSource

logger = logging.getLogger(__name__)

MONTH_FOLDERS = Dataset("live", "exports_by_month", "parquet")
QUARANTINE = Dataset("live", "export_quarantine", "parquet")
PROGRESS = Dataset("live", "export_summary")

_TOTALS, _SUMMARY = "totals", "summary"
_LAST_BATCH_KEY = "last_batch"


def _write_batch(
    lake: Lake, dataset: Dataset, df: DataFrame, batch_id: int, *partition_columns: str
) -> None:
    batch_df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
    writer = batch_df.write.partitionBy(*partition_columns, "batch").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(lake.path(dataset), mode="overwrite")
    if not lake.version(dataset):
        lake.declare(dataset, batch_df.schema)


def _update_summary(progress: TableSet, flights: DataFrame) -> None:
    totals = MONTHLY_SUMMARY.totals(flights)
    if _TOTALS in progress:
        totals = sum_by(
            totals.unionByName(progress.read(_TOTALS)),
            ["month"],
            totals.drop("month").columns,
        )
    progress.write(
        _SUMMARY, MONTHLY_SUMMARY.from_totals(progress.write(_TOTALS, totals))
    )


def start_mixed_csv(lake: Lake, arrivals: FileStreamSource) -> list[StreamingQuery]:
    """Stream cleaned, dated flights from CSV files into month partitions and quarantine malformed lines."""

    def process_batch(raw_lines: DataFrame, batch_id: int) -> None:
        progress = lake.table_set(PROGRESS)
        if batch_id <= progress.facts.get(_LAST_BATCH_KEY, -1):
            return
        with workspace() as materialize:
            lines = CsvLines.split(
                add_line_numbers(raw_lines, arrivals.folder, materialize), materialize
            )
            parsed = materialize(lines.outcomes(EXTRAS_MAP_SQL, raw_or_saved_value))
            flights = with_month(clean(extract_flights(parsed)))
            rejected = extract_rejected_lines(parsed)
            steps = [
                lambda: _write_batch(lake, MONTH_FOLDERS, flights, batch_id, "month"),
                lambda: _write_batch(lake, QUARANTINE, rejected, batch_id),
                lambda: _update_summary(progress, flights),
                lambda: logger.info(
                    "Batch %d: set aside %d unreadable lines",
                    batch_id,
                    rejected.count(),
                ),
            ]
            map_concurrently(lake.spark, lambda step: step(), steps)
        progress.facts[_LAST_BATCH_KEY] = batch_id
        progress.commit()

    return [
        arrivals.for_each_numbered_batch(
            lake, PROGRESS, arrivals.read_lines(lake.spark), process_batch
        )
    ]


def _committed(lake: Lake, dataset: Dataset) -> DataFrame:
    metadata = lake.table_set(PROGRESS).facts
    if _LAST_BATCH_KEY not in metadata:
        raise IncompleteDatasetError(
            f"No delivery has been added to {lake.path(dataset)} yet"
        )
    return (
        lake.read(dataset)
        .filter(F.col("batch") <= metadata[_LAST_BATCH_KEY])
        .drop("batch")
    )


def read_flights(lake: Lake, *extra_names: str) -> DataFrame:
    """Read all committed flights, adding a column for each given lowercase `extras` key (null where absent)."""
    return _committed(lake, MONTH_FOLDERS).select(
        "*", *(F.col("extras")[name].alias(name) for name in extra_names)
    )


def read_rejected(lake: Lake) -> DataFrame:
    """Read the quarantined lines with their source file, line number and rejection reason."""
    return _committed(lake, QUARANTINE)


def read_summary(lake: Lake) -> DataFrame:
    """Read the mean delays and flight count per month, covering exactly the rows from `read_flights`."""
    return lake.table_set(PROGRESS).read(_SUMMARY)
