"""Data quality checks on raw flights, covering both the rows that cleaning drops and those it keeps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.functions.flight import has_clock_time, is_complete
from pushback.functions.numeric import percentage
from pushback.operators.cleaning import label_delayed
from pushback.operators.grouping import sum_by
from pushback.operators.lookup import lookup
from pushback.operators.splits import SPLITS, keyed_split
from pushback.schema import CAUSE_COLUMNS, FLIGHT_COLUMNS, REQUIRED_COLUMNS

# These columns identify a real-world flight, regardless of the IDs assigned to its records.
NATURAL_KEY = ("fl_date", "airline_code", "fl_number", "origin")
# For arrival delays at or above this threshold, airlines must attribute every minute to a cause.
MIN_ITEMIZED_DELAY_MINUTES = 15


def count_rows_by_stage(flights: DataFrame) -> DataFrame:
    """Return the `row_count` of every `stage`: raw, clean, each split and each month. Empty stages report 0."""
    stages = {
        "raw": "true",
        "clean": "is_clean",
        **{split: f"is_clean AND split = {split!r}" for split in SPLITS},
        **{f"month_{month}": f"is_clean AND month = {month}" for month in range(1, 13)},
    }
    grouped = keyed_split(flights).groupBy(
        is_complete().alias("is_clean"), "split", F.month("fl_date").alias("month")
    )
    counts = ", ".join(
        f"{stage!r}, coalesce(sum(count) FILTER (WHERE {condition}), 0)"
        for stage, condition in stages.items()
    )
    return (
        grouped.count()
        .selectExpr(f"map({counts}) AS counts")
        .selectExpr("explode(counts) AS (stage, row_count)")
    )


def audit_dropped_flights(flights: DataFrame) -> DataFrame:
    """Count incomplete flights per airline and `missing` column list: total, cancelled, diverted and unexplained."""
    missing_columns_sql = ", ".join(
        f"if({name} IS NULL, {name!r}, NULL)" for name in REQUIRED_COLUMNS
    )
    return (
        flights.filter(~is_complete())
        .groupBy(
            "airline_code", F.expr(f"concat_ws(',', {missing_columns_sql}) AS missing")
        )
        .agg(
            F.count("*").alias("dropped_rows"),
            F.count_if("cancelled").alias("cancelled_rows"),
            F.count_if("diverted").alias("diverted_rows"),
            F.expr(
                "count_if(cancelled IS NOT TRUE AND diverted IS NOT TRUE) AS unexplained_rows"
            ),
        )
    )


def compute_disruption_rates(flights: DataFrame) -> DataFrame:
    """Compute each airline's delay rate over clean flights and its disruption rate over all flights.

    A flight is disrupted if it is delayed, cancelled or diverted. Cleaning drops cancellations, so an airline that
    cancels instead of departing late looks punctual in the reports.
    """
    measures = {
        "scheduled_flights": "1",
        "clean_flights": "int(is_clean)",
        "delayed_flights": "if(is_clean, is_delayed, 0)",
        "disrupted_flights": "if(is_delayed = 1 OR cancelled OR diverted, 1, 0)",
    }
    labelled = label_delayed(flights.filter("airline_code IS NOT NULL")).withColumn(
        "is_clean", is_complete()
    )
    return sum_by(labelled, ["airline_code"], measures).withColumns(
        {
            "delay_rate": percentage("delayed_flights", "clean_flights"),
            "disruption_rate": percentage("disrupted_flights", "scheduled_flights"),
        }
    )


def find_rule_violations(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per `flight_id` and violated `rule`. A null value alone is not a violation."""
    reference_tables = {
        "airline_code": airlines.select("airline_code"),
        "origin": airports.select("airport_code"),
        "dest": airports.select("airport_code"),
    }
    for column, codes in reference_tables.items():
        flights = lookup(
            flights,
            codes.toDF(column).withColumn(f"{column}_listed", F.lit(True)),
            [column],
        )
    is_unknown = {
        column: F.expr(f"{column} IS NOT NULL AND {column}_listed IS NULL")
        for column in reference_tables
    }

    cause_sum_sql = " + ".join(
        f"coalesce({column}, 0)" for column in CAUSE_COLUMNS.values()
    )
    rules = {
        "bad_time": ~has_clock_time(),
        "bad_distance": F.expr("distance <= 0"),
        "same_airport": F.expr("origin = dest"),
        "negative_cause": F.least(*CAUSE_COLUMNS.values()) < 0,
        "cause_sum": F.expr(
            f"arr_delay >= {MIN_ITEMIZED_DELAY_MINUTES} AND {cause_sum_sql} != arr_delay"
        ),
        "unknown_airline": is_unknown["airline_code"],
        "unknown_airport": is_unknown["origin"] | is_unknown["dest"],
    }
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        flights.select("flight_id", F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
        .distinct()
    )


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Find duplicates by natural key, with their row and distinct ID counts and whether their delays conflict.

    Uses a single scan, aggregated by record and then by flight. Both steps use partial aggregation before the shuffle.
    """
    conflict_sql = " OR ".join(
        f"count({delay_col}) NOT IN (0, count(*)) OR min({delay_col}) IS DISTINCT FROM max({delay_col})"
        for delay_col in ("dep_delay", "arr_delay")
    )
    return (
        flights.filter(is_complete(NATURAL_KEY))
        .groupBy(*NATURAL_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("flight_id").alias("record_count"),
            F.min("flight_id").alias("first_flight_id"),
            F.expr(conflict_sql).alias("conflicting"),
        )
        .filter("row_count > 1")
    )


def profile_columns(flights: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and numeric min/max per flight column and year in a single scan."""

    def cell_sql(position: int, name: str, dtype: str) -> str:
        if dtype == "string":
            return f"{position}, double(NULL), {name}"
        return f"{position}, double({f'unix_date({name})' if dtype == 'date' else name}), string(NULL)"

    cells = ", ".join(
        cell_sql(position, *column)
        for position, column in enumerate(FLIGHT_COLUMNS.items())
    )
    numeric_positions = [
        position
        for position, dtype in enumerate(FLIGHT_COLUMNS.values())
        if dtype in ("int", "double")
    ]
    numeric_value = F.when(F.col("position").isin(numeric_positions), F.col("number"))
    names = ", ".join(map(repr, FLIGHT_COLUMNS))
    return (
        flights.selectExpr(
            "year(fl_date) AS fl_year",
            f"stack({len(FLIGHT_COLUMNS)}, {cells}) AS (position, number, text)",
        )
        .groupBy("fl_year", "position", "number", "text")
        .count()
        .withColumn("is_null", F.expr("number IS NULL AND text IS NULL"))
        .groupBy("fl_year", F.expr(f"array({names})[position] AS column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
