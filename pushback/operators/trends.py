"""Delay trends over time. All functions expect clean flights.

Window partitions stay bounded regardless of route or airport traffic: high-volume keys are pre-aggregated by day
or by minute, so their row count is limited by the time range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.functions.flight import MINUTES_PER_DAY
from pushback.functions.numeric import exact_product, percentage
from pushback.operators.cleaning import drop_null_dates, with_scheduled_minute
from pushback.operators.grouping import DELAY_COUNT_MEASURES, sum_by
from pushback.operators.lookup import lookup, semi_join, anti_join
from pushback.operators.ordering import sliding_sum
from pushback.schema import ROUTE_KEYS
from pushback.sources.scratch import materialize

_DEPARTURE_MEASURES = {**DELAY_COUNT_MEASURES, "dep_minutes": "dep_delay"}


def compute_route_trailing_rates(
    flights: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute delay metrics per route and flight date over the `window_days` calendar days ending on that date."""
    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("day")
    trailing_sums = {
        f"period_{name}": sliding_sum(name, route_window, 1 - window_days, 0)
        for name in _DEPARTURE_MEASURES
    }
    return (
        sum_by(drop_null_dates(flights), [*ROUTE_KEYS, "fl_date"], _DEPARTURE_MEASURES)
        .withColumn("day", F.unix_date("fl_date"))
        .withColumns(trailing_sums)
        .select(
            *ROUTE_KEYS,
            "fl_date",
            F.expr("flights AS day_flights"),
            "period_flights",
            F.expr("period_dep_minutes / period_flights AS period_avg_delay"),
            percentage("period_delayed_flights", "period_flights").alias(
                "period_delay_rate"
            ),
        )
    )


def compute_recent_origin_delays(
    flights: DataFrame, lookback_minutes: int = 120, crowded_rows: int = 50_000
) -> DataFrame:
    """For each flight with a valid schedule, aggregate its origin's departures 1 to `lookback_minutes` minutes earlier.

    Windows are partitioned by origin and day, and each partition also includes the `lookback_minutes` before the day
    starts. Partitions with more than `crowded_rows` rows are treated as hot keys: to avoid skew, they are
    pre-aggregated by minute and the results are joined back to their flights.
    """
    partition_keys = ["day", "origin"]
    origin_day_window = Window.partitionBy(*partition_keys).orderBy("minute")
    departure_day_sql = f"floor(minute / {MINUTES_PER_DAY})"

    def compute_lookback_totals(df: DataFrame) -> DataFrame:
        sums = {
            name: sliding_sum(name, origin_day_window, -lookback_minutes, -1)
            for name in _DEPARTURE_MEASURES
        }
        return df.withColumns(sums).filter(f"day = {departure_day_sql}")

    departures = with_scheduled_minute(flights).selectExpr(
        "flight_id",
        "origin",
        "minute",
        f"explode(sequence({departure_day_sql}, floor((minute + {lookback_minutes}) / {MINUTES_PER_DAY}))) AS day",
        *(f"{expr} AS {name}" for name, expr in _DEPARTURE_MEASURES.items()),
    )
    hot_keys = materialize(
        departures.groupBy(*partition_keys)
        .count()
        .filter(f"count > {crowded_rows}")
        .drop("count")
    )
    if hot_keys.isEmpty():
        lookback_totals = compute_lookback_totals(departures)
    else:
        hot_departures = semi_join(departures, hot_keys)
        minute_keys = [*partition_keys, "minute"]
        minute_totals = materialize(
            compute_lookback_totals(
                sum_by(hot_departures, minute_keys, list(_DEPARTURE_MEASURES))
            )
        )
        hot_totals = lookup(
            hot_departures.filter(f"day = {departure_day_sql}").drop(
                *_DEPARTURE_MEASURES
            ),
            minute_totals,
            minute_keys,
        )
        lookback_totals = compute_lookback_totals(
            anti_join(departures, hot_keys)
        ).unionByName(hot_totals)
    return lookback_totals.selectExpr(
        "flight_id",
        "flights AS recent_flights",
        "delayed_flights AS recent_delayed",
        "try_divide(dep_minutes, flights) AS recent_avg_delay",
    )


def find_disruption_streaks(flights: DataFrame, rate_multiplier: int = 2) -> DataFrame:
    """Find runs of consecutive days when an airport's delay rate was at least `rate_multiplier` times its overall rate."""
    measures = {
        "total_flights": "1",
        "delayed_flights": "is_delayed",
        "weather_flights": "if(delay_due_weather > 0, 1, 0)",
    }
    origin_window = Window.partitionBy("origin")
    meets_rate_threshold = exact_product(
        "delayed_flights", "all_flights"
    ) >= exact_product(f"{rate_multiplier} * all_delayed", "total_flights")
    disrupted_days = (
        sum_by(drop_null_dates(flights), ["origin", "fl_date"], measures)
        .withColumns(
            {
                "all_flights": F.sum("total_flights").over(origin_window),
                "all_delayed": F.sum("delayed_flights").over(origin_window),
            }
        )
        .filter((F.col("delayed_flights") > 0) & meets_rate_threshold)
    )
    # Gaps and islands: the date minus the row number is constant across consecutive disrupted days.
    streak_id = F.unix_date("fl_date") - F.row_number().over(
        origin_window.orderBy("fl_date")
    )
    return (
        disrupted_days.withColumn("spell", streak_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .drop("spell")
    )
