"""Count flight connection outcomes without a self-join.

The number of flight pairs at a hub grows quadratically with its traffic. Instead, each flight becomes an arrival event
and a departure event, and running sums of departures give each arrival's connection count. Direct return flights are
not connections, so counts are computed once overall and once per `far_end`, and the latter are subtracted.

Events are shuffled once, by hub and period. All further row expansion happens within partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.functions.flight import MINUTES_PER_DAY, is_complete
from pushback.operators.cleaning import with_scheduled_minute
from pushback.operators.grouping import sum_by
from pushback.operators.lookup import estimate_key_counts, semi_join, anti_join
from pushback.operators.ordering import estimate_partition_count
from pushback.schema import ROUTE_KEYS
from pushback.sources.scratch import materialize

# Layovers are reported in bands of this many minutes. Band 1 starts at 30 minutes, and band 5 ends at 179.
BAND_MINUTES = 30
BANDS = range(1, 6)
# Minimum time a passenger needs between the actual arrival and the actual departure.
MIN_CONNECTION_MINUTES = 30

_HUB_KEYS = ("airport", "airline_code")
# A period is identified by its start minute. A connection is counted in the period of its departure.
_PERIOD_KEYS = (*_HUB_KEYS, "period")
_WINDOW_KEYS = ("key_hash", *_PERIOD_KEYS, "period_minutes", "far_end")
_SIGN = "if(far_end IS NULL, 1, -1)"
# Each tier is a subset of the previous one. A connection is in a tier if both its flights meet the condition.
_TIER_CONDITIONS = {
    "connections": "true",
    "flown": "NOT is_broken",
    "measured": "NOT is_broken AND at_gate IS NOT NULL",
}


def _partition_for_window(df: DataFrame, *keys: str) -> tuple[DataFrame, str]:
    """Return `df` with a hash of the keys, and a PARTITION BY clause that leads with the hash to speed up the sort."""
    keys_sql = ", ".join(keys)
    return (
        df.selectExpr("*", f"hash({keys_sql}) AS sort_hash"),
        f"PARTITION BY sort_hash, {keys_sql}",
    )


def _select_eligible_legs(flights: DataFrame) -> DataFrame:
    """Select the flights eligible for connections and add their scheduled `minute`."""
    legs = with_scheduled_minute(
        flights.filter(is_complete(["airline_code", *ROUTE_KEYS]))
    )
    outcome_columns = (
        "crs_elapsed_time",
        "dep_delay",
        "arr_delay",
        "cancelled",
        "diverted",
    )
    return legs.select(
        "flight_id", "airline_code", *ROUTE_KEYS, "minute", *outcome_columns
    )


def _assign_periods(events: DataFrame, period_minutes: int) -> DataFrame:
    """Assign each departure to its `period`, and explode each arrival into every period in which it can connect."""

    def period_start_sql(layover: int) -> str:
        departure_minute = f"due + if(is_arrival, {layover}, 0)"
        return f"{departure_minute} - pmod({departure_minute}, {period_minutes})"

    first = period_start_sql(BANDS.start * BAND_MINUTES)
    last = period_start_sql(BANDS.stop * BAND_MINUTES - 1)
    periods = F.expr(f"explode(sequence({first}, {last}, {period_minutes}))")
    return events.withColumn("period", periods).withColumn(
        "period_minutes", F.lit(period_minutes)
    )


def _build_daily_events(legs: DataFrame, transfer_minutes: int) -> DataFrame:
    """Build arrival and departure events in daily periods.

    `due` is the scheduled minute. `at_gate` is when arriving passengers reach the next gate, or when a flight departs.
    """
    arrival = f"""
        true, dest, origin, if(crs_elapsed_time > 0, minute + ceil(crs_elapsed_time), NULL),
        cancelled IS TRUE OR diverted IS TRUE, minute + crs_elapsed_time + arr_delay + {transfer_minutes}"""
    departure = "false, origin, dest, minute, cancelled IS TRUE, minute + dep_delay"
    events_sql = f"stack(2, {arrival}, {departure}) AS (is_arrival, airport, other_airport, due, is_broken, at_gate)"
    events = legs.selectExpr("airline_code", events_sql, "1L AS flights").filter(
        "due IS NOT NULL"
    )
    return _assign_periods(events, MINUTES_PER_DAY)


def _aggregate_into_slots(daily_events: DataFrame) -> DataFrame:
    """Aggregate identical events and split their daily periods into slots of `BAND_MINUTES`."""
    event_counts = sum_by(
        daily_events, daily_events.drop("flights").columns, ["flights"]
    )
    slots = _assign_periods(
        event_counts.withColumnRenamed("period", "day"), BAND_MINUTES
    )
    return slots.filter(f"period - day BETWEEN 0 AND {MINUTES_PER_DAY - 1}").drop("day")


def _build_partitioned_events(
    legs: DataFrame, num_legs: int, transfer_minutes: int, crowded_rows: int
) -> DataFrame:
    """Deduplicate legs and partition their events by hub and period, emitting each with and without `far_end`."""
    spark = legs.sparkSession
    day_counts = estimate_key_counts(
        _build_daily_events(legs, transfer_minutes),
        _PERIOD_KEYS,
        crowded_rows,
        "events",
    )
    skewed_days = materialize(
        day_counts.filter(f"events > {crowded_rows}").drop("events")
    )
    if skewed_days.isEmpty():
        events = _build_daily_events(
            legs.repartition(
                estimate_partition_count(spark, num_legs), "flight_id"
            ).distinct(),
            transfer_minutes,
        )
    else:
        # Duplicates of one flight may be the cause of the skew, so deduplicate map-side before the shuffle.
        daily = _build_daily_events(legs.distinct(), transfer_minutes)
        events = anti_join(daily, skewed_days).unionByName(
            _aggregate_into_slots(semi_join(daily, skewed_days))
        )
    # Each leg produces two events, and each event is counted both overall and per `far_end`.
    num_partitions = estimate_partition_count(spark, 4 * num_legs)
    partitioned = events.withColumn("key_hash", F.hash(*_PERIOD_KEYS)).repartition(
        num_partitions, "key_hash"
    )
    return partitioned.selectExpr("*", "explode(array(NULL, other_airport)) AS far_end")


def _count_scheduled_connections(events: DataFrame) -> DataFrame:
    """Return signed connection counts per `band` and tier. Each window partition has at most one row per minute."""
    measures = {
        f"{direction}_{tier}": f"if({direction_filter} AND {condition}, flights, 0)"
        for direction, direction_filter in (
            ("in", "is_arrival"),
            ("out", "NOT is_arrival"),
        )
        for tier, condition in _TIER_CONDITIONS.items()
    }
    minute_counts, partition_sql = _partition_for_window(
        sum_by(events, [*_WINDOW_KEYS, "due"], measures), *_WINDOW_KEYS
    )

    def band_counts_sql(band: int) -> str:
        frame = f"RANGE BETWEEN {band * BAND_MINUTES} FOLLOWING AND {(band + 1) * BAND_MINUTES - 1} FOLLOWING"
        window = f"({partition_sql} ORDER BY due {frame})"
        counts = (
            f"{_SIGN} * in_{tier} * sum(out_{tier}) OVER {window} AS {tier}"
            for tier in _TIER_CONDITIONS
        )
        return f"struct({band} AS band, {', '.join(counts)})"

    return (
        minute_counts.selectExpr(
            *_HUB_KEYS, f"array({', '.join(map(band_counts_sql, BANDS))}) AS bands"
        )
        .selectExpr(*_HUB_KEYS, "inline(bands)")
        .filter("connections != 0")
    )


def _count_missed_connections(events: DataFrame, min_delay: float) -> DataFrame:
    """Return signed counts of `missed` connections per `band`. `min_delay` must be a lower bound on departure delays.

    The schedule is split into slots of `BAND_MINUTES`. Each arrival is exploded into every later slot in which it could
    miss a departure. Within a slot, ordered by actual time, running sums per scheduled minute count the flights that
    have already departed. In the slot `step` slots after the arrival's, departures scheduled at or after the arrival's
    slot offset (`place`) fall in band `step`, and the rest in band `step - 1`.

    Most flights are not part of a missed connection. They are pruned first using each slot's earliest departure and
    latest arrival, which reuses the same sort.
    """
    steps = f"if({_TIER_CONDITIONS['measured']}, if(is_arrival, sequence({BANDS.start}, {BANDS.stop}), array(0)), NULL)"
    can_miss = f"slot >= period AND slot < period + period_minutes AND slot + double('{min_delay!r}') < at_gate"
    slot_events = (
        events.selectExpr(
            "*", f"int(pmod(due, {BAND_MINUTES})) AS place", f"explode({steps}) AS step"
        )
        .selectExpr("*", f"due - place + step * {BAND_MINUTES} AS slot")
        .filter(f"NOT is_arrival OR {can_miss}")
    )
    slot_events, partition_sql = _partition_for_window(
        slot_events, *_WINDOW_KEYS, "slot"
    )
    window_spec = f"{partition_sql} ORDER BY at_gate, is_arrival DESC"
    running_window = f"({window_spec} ROWS UNBOUNDED PRECEDING)"
    slot_window = (
        f"({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    candidates = slot_events.selectExpr(
        "*",
        f"min(if(is_arrival, NULL, at_gate)) OVER {slot_window} AS first_departure",
        f"max(if(is_arrival, at_gate, NULL)) OVER {slot_window} AS last_arrival",
    ).filter("if(is_arrival, first_departure < at_gate, at_gate < last_arrival)")
    departed_counts = (
        f"sum(if(NOT is_arrival AND place < {end}, flights, 0)) OVER {running_window}"
        for end in range(BAND_MINUTES + 1)
    )
    band_split_sql = f"step - 1, gone_before[place], step, gone_before[{BAND_MINUTES}] - gone_before[place]"
    return (
        candidates.selectExpr(
            "*", f"array({', '.join(departed_counts)}) AS gone_before"
        )
        .filter("is_arrival")
        .selectExpr(
            *_WINDOW_KEYS, "flights", f"stack(2, {band_split_sql}) AS (band, gone)"
        )
        .filter(f"gone > 0 AND band BETWEEN {BANDS[0]} AND {BANDS[-1]}")
        .selectExpr(*_HUB_KEYS, "band", f"{_SIGN} * flights * gone AS missed")
    )


def compute_connection_outcomes(
    flights: DataFrame,
    transfer_minutes: int = MIN_CONNECTION_MINUTES,
    crowded_rows: int = 50_000,
) -> DataFrame:
    """Count `connections` and their outcomes per airport, airline and scheduled layover band.

    A connection is `broken` if either flight was cancelled or the first was diverted, else `unmeasured` if a delay is
    unknown, else `missed` if the actual layover was under `transfer_minutes`, else `made`. Duplicate flights count
    once. Flights without an airline, airports or a valid scheduled time are excluded, and flights without a duration
    can only be the second leg. A hub's day with more than about `crowded_rows` events is treated as skewed and split
    across partitions, which does not change the result.
    """
    legs = _select_eligible_legs(flights)
    num_legs, min_delay = legs.selectExpr(
        "count(*)", "coalesce(double(min(dep_delay)), 0)"
    ).first()
    events = _build_partitioned_events(legs, num_legs, transfer_minutes, crowded_rows)
    missed = _count_missed_connections(events, min_delay)
    counts = (
        _count_scheduled_connections(events)
        .unionByName(missed, allowMissingColumns=True)
        .fillna(0)
    )
    totals = sum_by(counts, [*_HUB_KEYS, "band"], [*_TIER_CONDITIONS, "missed"])
    return totals.filter("connections > 0").selectExpr(
        *_HUB_KEYS,
        f"band * {BAND_MINUTES} AS layover_from",
        "connections",
        "connections - flown AS broken",
        "flown - measured AS unmeasured",
        "missed",
        "measured - missed AS made",
    )
