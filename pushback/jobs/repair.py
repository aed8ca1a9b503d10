"""Repair job: correct raw flights and deduplicate them to one record per flight."""

from pyspark.sql import DataFrame

from pushback.operators.repair import repair
from pushback.schema import FLIGHT_COLUMNS
from pushback.sources.csv_files import require_columns
from pushback.sources.lake import Dataset, Lake
from pushback.sources.scratch import workspace

REPAIRED_FLIGHTS = Dataset("clean", "flights_repaired")


def run(
    lake: Lake, raw_path: str, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Rebuild the repaired layer from the Parquet flights under `raw_path` and return the saved result.

    Incomplete flights are retained, and schemas are merged to preserve the columns of all input files.
    """
    flights = lake.spark.read.parquet(raw_path, mergeSchema=True)
    require_columns(
        flights.columns, ["flight_id", "fl_number", *FLIGHT_COLUMNS], raw_path
    )
    with workspace() as checkpoint:
        lake.write(REPAIRED_FLIGHTS, repair(flights, airlines, airports, checkpoint))
    return lake.read(REPAIRED_FLIGHTS)
