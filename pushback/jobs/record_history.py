"""History job: save every version of each flight record so that past reports can be reproduced."""

from pyspark.sql import DataFrame

from pushback.operators.versions import build_version_history
from pushback.sources.lake import Dataset, Lake

# Always use Parquet: CSV would reduce the validity intervals to millisecond precision.
RECORD_HISTORY = Dataset("curated", "record_history", "parquet")


def run(lake: Lake, flights: DataFrame, messages: DataFrame) -> DataFrame:
    """Rebuild the version history table from the raw flights and the full status feed, and return it."""
    lake.write(RECORD_HISTORY, build_version_history(flights, messages))
    return lake.read(RECORD_HISTORY)
