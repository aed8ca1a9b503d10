"""Repair the data quality issues that the audits detect in raw flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.functions.csv_text import ascii_upper
from pushback.functions.flight import has_clock_time, is_complete
from pushback.operators.lookup import lookup, make_temp_column_name
from pushback.operators.quality import NATURAL_KEY
from pushback.schema import ROUTE_KEYS
from pushback.sources.scratch import Store, materialize


def _repair_column(flights: DataFrame, column: str, value: Column) -> DataFrame:
    """Set `column` to `value` and flag the changed rows as `repaired`."""
    return flights.withColumns(
        {
            "repaired": F.col("repaired") | ~value.eqNullSafe(F.col(column)),
            column: value,
        }
    )


def _normalize_codes(
    flights: DataFrame, column: str, valid_codes: DataFrame
) -> DataFrame:
    """Replace an unknown code with its trimmed, uppercase form if that form is in `valid_codes`."""
    normalized_col, exact_match_col, normalized_match_col = (
        make_temp_column_name() for _ in range(3)
    )
    flights = flights.withColumn(normalized_col, ascii_upper(F.trim(column)))
    for join_key, match_col in (
        (column, exact_match_col),
        (normalized_col, normalized_match_col),
    ):
        flights = lookup(
            flights,
            valid_codes.toDF(join_key).withColumn(match_col, F.col(join_key)),
            [join_key],
        )
    return _repair_column(
        flights, column, F.coalesce(exact_match_col, normalized_match_col, column)
    ).drop(normalized_col, exact_match_col, normalized_match_col)


def _deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Keep each flight's highest-id row and count its `source_rows`. Uses partial aggregation before the shuffle."""
    fallback_key = F.when(~is_complete(NATURAL_KEY), F.col("flight_id"))
    latest = F.max_by(F.struct("*"), "flight_id").alias("latest")
    deduplicated = flights.groupBy(*NATURAL_KEY, fallback_key).agg(
        latest, F.count("*").alias("source_rows")
    )
    return deduplicated.select("latest.*", "source_rows")


def _impute_distances(flights: DataFrame, store: Store) -> DataFrame:
    mode_col = make_temp_column_name()
    counts = (
        flights.filter(is_complete(ROUTE_KEYS) & (F.col("distance") > 0))
        .groupBy(*ROUTE_KEYS, "distance")
        .count()
    )
    modes = counts.groupBy(*ROUTE_KEYS).agg(
        F.min_by("distance", F.struct(F.negative("count"), "distance")).alias(mode_col)
    )
    distance = F.when(F.col("distance") > 0, F.col("distance")).otherwise(
        F.col(mode_col)
    )
    return _repair_column(
        lookup(flights, store(modes), ROUTE_KEYS), "distance", distance
    ).drop(mode_col)


def repair(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    store: Store = materialize,
) -> DataFrame:
    """Return one row per flight with all its columns, a `repaired` flag and a `source_rows` count.

    Codes are normalized first so that formatting differences don't hide duplicates, and invalid times are set to
    null. Rows are then deduplicated on the natural key (date, airline, flight number and origin), keeping the highest
    id; a row with an incomplete key is treated as a separate flight. Finally, missing or invalid distances are
    imputed with the route's mode: the smallest value on a tie, or null if the route has no valid distance.
    """
    repaired = flights.drop("repaired", "source_rows").withColumn(
        "repaired", F.lit(False)
    )
    output_schema = repaired.withColumn(
        "source_rows", F.lit(0).cast("bigint")
    ).schema.toNullable()
    repaired = _normalize_codes(
        repaired, "airline_code", airlines.select("airline_code")
    )
    for column in ROUTE_KEYS:
        repaired = _normalize_codes(repaired, column, airports.select("airport_code"))
    repaired = _repair_column(
        repaired, "crs_dep_time", F.when(has_clock_time(), F.col("crs_dep_time"))
    )
    return _impute_distances(store(_deduplicate_flights(repaired)), store).to(
        output_schema
    )
