"""Delay breakdowns by airline, route, region and cause. All functions expect clean flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.functions.flight import largest_cause
from pushback.functions.numeric import to_fixed_point, percentage, smoothed_mean
from pushback.operators.cleaning import drop_null_dates
from pushback.operators.grouping import (
    DELAY_COUNT_MEASURES,
    sum_by,
    aggregate_grouping_sets,
)
from pushback.operators.ordering import compute_weighted_percentiles
from pushback.operators.reports import DELAY_MEASURES
from pushback.schema import CAUSE_COLUMNS, NO_CAUSE, ROUTE_KEYS


def airline_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return each airline's monthly delay metrics, its rank (`place`, 1 is best) and its prior-year delay rate."""
    dated_flights = drop_null_dates(flights).withColumn(
        "month_start", F.trunc("fl_date", "month")
    )
    rank_window = Window.partitionBy("month_start").orderBy("delay_rate")
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    prior_year_window = (
        Window.partitionBy("airline_code").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        sum_by(dated_flights, ["airline_code", "month_start"], DELAY_MEASURES)
        .withColumn("delay_rate", percentage("delayed_flights", "flights"))
        .join(airlines, "airline_code", "left")
        .select(
            "airline_code",
            "month_start",
            "airline_name",
            F.expr("flights AS total_flights"),
            F.expr("dep_minutes / flights AS avg_dep_delay"),
            "delay_rate",
            F.rank().over(rank_window).alias("place"),
            F.max("delay_rate").over(prior_year_window).alias("prior_year_rate"),
        )
    )


def region_rollup(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Roll up delay totals at four levels: network, region, airport and airline within airport."""
    regions = airports.selectExpr("airport_code AS origin", "region_name")
    level = "CASE grouping_id() WHEN 0 THEN 'airline' WHEN 1 THEN 'airport' WHEN 3 THEN 'region' ELSE 'all' END"
    keys = ["region_name", "origin", "airline_code"]
    return (
        sum_by(flights, ["origin", "airline_code"], DELAY_MEASURES)
        .join(regions, "origin", "left")
        .rollup(*keys)
        .agg(
            F.expr(f"{level} AS level"),
            *(F.sum(name).alias(name) for name in DELAY_MEASURES),
        )
        .selectExpr(
            "level",
            *keys,
            "flights AS total_flights",
            "delayed_flights",
            "dep_minutes / flights AS avg_dep_delay",
            "arr_minutes / flights AS avg_arr_delay",
        )
    )


def cause_minutes(flights: DataFrame) -> DataFrame:
    """Sum delay minutes by airline and cause, and count how often each is a flight's first or largest cause."""
    stack_args = ", ".join(
        f"{cause!r}, {column}" for cause, column in CAUSE_COLUMNS.items()
    )
    share = F.col("minutes") / F.sum("minutes").over(Window.partitionBy("airline_code"))
    measures = {
        "involved_flights": "1",
        "minutes": "minutes",
        "first_flights": "int(cause = delay_cause)",
        "largest_flights": "int(cause = largest_cause)",
    }
    unpivoted = (
        flights.filter(f"delay_cause != {NO_CAUSE!r}")
        .withColumn("largest_cause", largest_cause())
        .selectExpr(
            "*", f"stack({len(CAUSE_COLUMNS)}, {stack_args}) AS (cause, minutes)"
        )
        .filter("minutes > 0")
    )
    return sum_by(unpivoted, ["airline_code", "cause"], measures).select(
        "airline_code",
        "cause",
        "involved_flights",
        "minutes",
        share.alias("minute_share"),
        "first_flights",
        "largest_flights",
    )


def rank_airlines_on_routes(flights: DataFrame, strength: float = 50) -> DataFrame:
    """Rank the airlines on each route by delay rate, smoothed toward the route's overall rate."""
    route_window = Window.partitionBy(*ROUTE_KEYS)
    route_rate = F.sum("delayed_flights").over(route_window) / F.sum(
        "total_flights"
    ).over(route_window)
    rank_window = route_window.orderBy(
        to_fixed_point("smoothed_rate", 9), F.desc("total_flights"), "airline_code"
    )
    return (
        sum_by(flights, [*ROUTE_KEYS, "airline_code"], DELAY_COUNT_MEASURES)
        .withColumnRenamed("flights", "total_flights")
        .withColumn(
            "smoothed_rate",
            smoothed_mean("delayed_flights", "total_flights", route_rate, strength),
        )
        .withColumn("place", F.row_number().over(rank_window))
    )


def delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of departure delay per route and per origin airport."""
    levels = {"route": ROUTE_KEYS, "origin": ["origin"]}
    counts = aggregate_grouping_sets(
        flights, levels, {"flights": "1"}, by=["dep_delay"]
    ).withColumnRenamed("feature", "level")
    return compute_weighted_percentiles(
        counts, ["level", *ROUTE_KEYS], "dep_delay", "flights"
    )
