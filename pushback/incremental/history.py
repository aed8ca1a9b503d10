"""Baseline snapshot of the clean flights from before the status feed started."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.errors import ChangedHistoryError
from pushback.operators.lookup import semi_join
from pushback.sources.lake import CLEAN_FLIGHTS, Lake
from pushback.sources.table_set import TableSet


@dataclass(frozen=True)
class History:
    """Baseline clean flights and the `version` of their source dataset, if any."""

    flights: DataFrame
    version: str | None = None

    @classmethod
    def of(cls, lake: Lake) -> "History":
        """Load the baseline from the lake's clean layer."""
        return cls(lake.read(CLEAN_FLIGHTS), lake.version(CLEAN_FLIGHTS))

    def require_source_of(self, tables: TableSet) -> None:
        """Raise on a source version mismatch, since corrections would retract rows that `tables` never counted."""
        if tables.source_version != self.version:
            raise ChangedHistoryError(
                f"{tables.root} started from other flights than these; build it anew first"
            )

    def rows_of(self, flight_ids: DataFrame) -> DataFrame:
        """Return all rows for the given flight ids. The id range filter lets the scan skip files of older flights."""
        min_id, max_id = flight_ids.agg(F.min("flight_id"), F.max("flight_id")).first()
        return semi_join(
            self.flights.filter(F.col("flight_id").between(min_id, max_id)), flight_ids
        )
