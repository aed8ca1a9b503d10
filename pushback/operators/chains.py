"""Knock-on delays: how a late arrival propagates to an aircraft's later flights on the same day.

Chains are built by merging runs, which are sequences of consecutive flights linked by a propagated delay. Each run
records its first flight, `waits_at` (the airport where that flight waited for a late aircraft) and
`late_into` (the airport where its last flight arrived late). Every flight starts as a single-flight run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.functions.flight import is_complete
from pushback.operators.lookup import estimate_key_counts, semi_join, anti_join
from pushback.operators.ordering import (
    assign_ranges,
    repartition_by_range_no,
    estimate_partition_count,
)
from pushback.sources.scratch import materialize

_AIRCRAFT_DAY = ["tail_num", "fl_date"]
_ORDER = ["crs_dep_time", "flight_id"]
_FIRST_FLIGHT_COLUMNS = [
    *_ORDER,
    "airline_code",
    "delay_cause",
    "waits_at",
    "waited_minutes",
]


def _single_flight_runs(flights: DataFrame) -> DataFrame:
    return flights.selectExpr(
        *_AIRCRAFT_DAY,
        *_ORDER,
        "airline_code",
        "delay_cause",
        "if(delay_due_late_aircraft > 0, origin, NULL) AS waits_at",
        "delay_due_late_aircraft AS waited_minutes",
        "if(arr_delay > 0, dest, NULL) AS late_into",
        "0L AS later_flights",
        "0D AS knock_on_minutes",
    )


def _merge_runs(
    runs: DataFrame, group_cols: Sequence[str], keep_ends: bool = False
) -> DataFrame:
    """Merge consecutive runs within each group when a delay propagates from one to the next.

    Unlinked flights are dropped. If `keep_ends` is set, the first and last of each group are always kept.
    """
    window = Window.partitionBy(*group_cols).orderBy(*_ORDER)
    is_boundary = (
        F.lag("flight_id").over(window).isNull()
        | F.lead("flight_id").over(window).isNull()
    )
    link_flags = {
        "continues": (F.lag("late_into").over(window) == F.col("waits_at")).eqNullSafe(
            True
        ),
        "is_continued": F.lead("waits_at").over(window) == F.col("late_into"),
        "at_end": is_boundary if keep_ends else F.lit(False),
    }
    return (
        runs.withColumns(link_flags)
        .filter("continues OR is_continued OR at_end OR later_flights > 0")
        .withColumn("run_no", F.expr("count_if(NOT continues)").over(window))
        .groupBy(*group_cols, "run_no")
        .agg(
            F.min(F.struct(*_FIRST_FLIGHT_COLUMNS)).alias("first_flight"),
            F.max_by("late_into", F.struct(*_ORDER)).alias("late_into"),
            F.expr("sum(later_flights + int(continues)) AS later_flights"),
            F.expr(
                "sum(knock_on_minutes + if(continues, waited_minutes, 0)) AS knock_on_minutes"
            ),
            F.bool_or("at_end").alias("at_end"),
        )
        .select("*", "first_flight.*")
        .drop("first_flight")
    )


def _merge_skewed_day_runs(runs: DataFrame, n_ranges: int) -> DataFrame:
    """Merge runs within range partitions of each day, then merge the boundary runs (at most two per range)."""
    partitioned = repartition_by_range_no(
        assign_ranges(runs, [*_AIRCRAFT_DAY, *_ORDER], n_ranges), n_ranges
    )
    partial_runs = materialize(
        _merge_runs(partitioned, [*_AIRCRAFT_DAY, "range_no"], keep_ends=True)
    )
    # Only the first run in a range can still be merged into a preceding run.
    boundary_runs = partial_runs.filter("at_end").withColumn(
        "waits_at", F.expr("if(run_no = 1, waits_at, NULL)")
    )
    return _merge_runs(boundary_runs, _AIRCRAFT_DAY).unionByName(
        partial_runs.filter("NOT at_end").drop("range_no")
    )


def find_delay_chains(flights: DataFrame, crowded_rows: int = 50_000) -> DataFrame:
    """Return one row per delay chain in clean flights, with its root flight and downstream flight and minute totals.

    A flight is linked to the aircraft's previous flight that day if it reports a late-aircraft delay and the previous
    flight arrived late at its origin. A single shuffle by aircraft and day covers both deduplication and ordering.
    The partition count scales with the number of flights, so per-task memory doesn't grow with the table.
    Placeholder tail numbers can cause unbounded skew, so aircraft-days with more than about `crowded_rows` rows
    are range-partitioned across tasks instead, with the same result.
    """
    initial_runs = _single_flight_runs(
        flights.filter(is_complete([*_AIRCRAFT_DAY, "crs_dep_time"]))
    )
    key_counts = materialize(
        estimate_key_counts(initial_runs, _AIRCRAFT_DAY, crowded_rows, "flights")
    )
    is_skewed = F.col("flights") > crowded_rows
    skewed_keys = key_counts.filter(is_skewed).drop("flights")
    totals = (
        F.zeroifnull(F.sum(F.when(condition, F.col("flights"))))
        for condition in (~is_skewed, is_skewed)
    )
    n_unskewed, n_skewed = key_counts.agg(*totals).first()

    spark = flights.sparkSession
    unskewed = anti_join(initial_runs, skewed_keys).repartition(
        estimate_partition_count(spark, n_unskewed), *_AIRCRAFT_DAY
    )
    runs = _merge_runs(unskewed.distinct(), _AIRCRAFT_DAY)
    if n_skewed:
        skewed = semi_join(initial_runs, skewed_keys).distinct()
        runs = runs.unionByName(
            _merge_skewed_day_runs(skewed, estimate_partition_count(spark, n_skewed))
        )
    return runs.filter("later_flights > 0").selectExpr(
        "flight_id AS root_flight_id",
        "airline_code",
        "delay_cause AS root_cause",
        "later_flights",
        "knock_on_minutes",
    )
