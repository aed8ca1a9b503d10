"""A live departure board: delays per airport over sliding windows of scheduled departure time.

The board accepts arbitrarily late data, so deduplication state can never expire. Flight IDs are therefore stored
in a table rather than in the state store, and each micro-batch is checked only against the ID ranges it touches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushback.incremental.id_parts import upsert_by_flight_id
from pushback.operators.cleaning import clean, label_delayed, with_scheduled_minute
from pushback.operators.grouping import sum_by
from pushback.sources.lake import Dataset, Lake
from pushback.sources.table_set import TableSet
from pushback.streaming.arrivals import FileStreamSource

BOARD = Dataset("live", "departure_board")

# Sliding window length. A new window starts every hour, on the hour.
PERIOD_HOURS = 3

_DEPARTURES, _PERIODS = "departures", "periods"
_PERIOD_KEYS = ["origin", "start_date", "start_hour"]


def _register_new_departures(tables: TableSet, departures_df: DataFrame) -> DataFrame:
    """Upsert the departures and return the new ones, deduplicated. Assumes that duplicates are identical rows."""

    def merge(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            departures_df.withColumn("is_new", F.lit(True))
        )
        return combined_df.groupBy(*departures_df.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )

    return upsert_by_flight_id(tables, _DEPARTURES, departures_df, merge).filter(
        "is_new"
    )


def _update_period_totals(tables: TableSet, departures_df: DataFrame) -> None:
    increments_df = (
        label_delayed(departures_df)
        .withColumn(
            "start", F.expr(f"explode(sequence(hour - {PERIOD_HOURS - 1}, hour))")
        )
        .selectExpr(
            "origin",
            "date_from_unix_date(int(floor(start / 24))) AS start_date",
            "int(pmod(start, 24)) AS start_hour",
            "1L AS total_flights",
            "bigint(is_delayed) AS delayed_flights",
            "dep_delay AS dep_minutes",
        )
    )
    quarter = F.expr("year(start_date) * 4 + quarter(start_date)")
    partitions = [
        partition for (partition,) in increments_df.select(quarter).distinct().collect()
    ]
    if _PERIODS in tables:
        increments_df = increments_df.unionByName(tables.read(_PERIODS, partitions))
    totals_df = sum_by(
        increments_df, _PERIOD_KEYS, ["total_flights", "delayed_flights", "dep_minutes"]
    )
    tables.write_parts(
        _PERIODS,
        totals_df.withColumn("part", quarter).hint("rebalance", "part"),
        partitions,
    )


def start_board(lake: Lake, arrivals: FileStreamSource) -> list[StreamingQuery]:
    """Count each ingested flight once in every window that contains its scheduled departure.

    Totals are partitioned by calendar quarter, and each micro-batch rewrites only the affected partitions.
    """

    def process_batch(batch_df: DataFrame) -> None:
        tables = lake.table_set(BOARD)
        _update_period_totals(tables, _register_new_departures(tables, batch_df))
        tables.commit()

    flights_df = with_scheduled_minute(clean(arrivals.read(lake.spark, "flights")))
    departures_df = flights_df.selectExpr(
        "flight_id", "origin", "floor(minute / 60) AS hour", "dep_delay"
    )
    return [arrivals.for_each_batch(lake, BOARD, departures_df, process_batch)]


def read_board(lake: Lake) -> DataFrame:
    """Return total flights, delayed flights and mean departure delay per airport and non-empty window."""
    periods_df = lake.table_set(BOARD).read(_PERIODS)
    return periods_df.withColumn(
        "avg_dep_delay", F.expr("dep_minutes / total_flights")
    ).drop("dep_minutes")
