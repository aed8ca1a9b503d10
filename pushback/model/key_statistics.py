"""Feature key statistics: cardinality, training coverage, and drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.model.features import FEATURES
from pushback.model.log_odds import STRENGTH
from pushback.operators.cleaning import drop_null_dates
from pushback.operators.grouping import (
    DELAY_COUNT_MEASURES,
    Groupings,
    get_key_columns,
    sum_by,
    aggregate_grouping_sets,
)
from pushback.sources.scratch import materialize
from pushback.sources.tables import create_literal_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_key_counts(
    flights: DataFrame, features: Groupings = FEATURES
) -> DataFrame:
    """Estimate each feature's key cardinality per year and overall (`period` 'all'). Only sketches are shuffled."""

    def build_sketch_expr(name: str) -> str:
        hash_args = ", ".join(
            f"{column}, {column} IS NULL" for column in features[name]
        )
        return f"hll_sketch_agg(xxhash64({hash_args}), {_SKETCH_BITS}) AS {name}"

    return (
        flights.groupBy(F.year("fl_date").alias("fl_year"))
        .agg(
            F.count("*").alias("flights"),
            *(F.expr(build_sketch_expr(name)) for name in features),
        )
        .unpivot(["fl_year", "flights"], list(features), "feature", "sketch")
        .withColumn("period", F.expr("explode(array(string(fl_year), 'all'))"))
        .filter("period IS NOT NULL")
        .groupBy("feature", "period")
        .agg(
            F.sum("flights").alias("total_flights"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("key_estimate"),
        )
    )


def key_coverage(
    train: DataFrame,
    planned: DataFrame,
    features: Groupings = FEATURES,
    min_support: float = STRENGTH,
) -> DataFrame:
    """Count planned rows per feature by how well the training data covers their key.

    Keys are classified as null, unseen, seen fewer than `min_support` times, or seen at least that often.
    """
    columns = get_key_columns(features)
    combined = train.selectExpr(*columns, "0 AS is_planned").unionByName(
        planned.selectExpr(*columns, "1 AS is_planned")
    )
    not_null_cases = " ".join(
        f"WHEN {name!r} THEN {' AND '.join(f'{column} IS NOT NULL' for column in key_cols)}"
        for name, key_cols in features.items()
    )
    key_counts = (
        aggregate_grouping_sets(
            combined, features, {"trained": "1 - is_planned", "planned": "is_planned"}
        )
        .filter("planned > 0")
        .withColumn("filled", F.expr(f"CASE feature {not_null_cases} END"))
    )
    coverage_measures = {
        "null_rows": "if(filled, 0, planned)",
        "unseen_rows": "if(filled AND trained = 0, planned, 0)",
        "thin_rows": f"if(filled AND trained > 0 AND trained < {min_support}, planned, 0)",
        "solid_rows": f"if(filled AND trained >= {min_support}, planned, 0)",
        "unseen_keys": "int(filled AND trained = 0)",
    }
    all_features = create_literal_table(
        train.sparkSession, zip(features), "feature string"
    )
    return all_features.join(
        sum_by(key_counts, ["feature"], coverage_measures), "feature", "left"
    ).fillna(0)


def yearly_drift(flights: DataFrame, features: Groupings = FEATURES) -> DataFrame:
    """Compute year-over-year drift per feature, for each year whose previous year also has flights.

    `mix_shift` is the total variation distance between the two years' key distributions. `rate_shift` is the
    mean absolute change in delay rate for keys present in both years, weighted by the later year's flight counts.
    """
    with_year = drop_null_dates(flights).withColumn("fl_year", F.year("fl_date"))
    counts = materialize(
        aggregate_grouping_sets(
            with_year, features, DELAY_COUNT_MEASURES, by=["fl_year"]
        )
    )

    def pair_with_previous_year(df: DataFrame, key_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*key_cols).orderBy("fl_year")
        lag_cols = {
            f"earlier_{name}": F.lag(name).over(window)
            for name in ("fl_year", *DELAY_COUNT_MEASURES)
        }
        return df.withColumns(lag_cols).filter("earlier_fl_year = fl_year - 1")

    group_cols = ["feature", "fl_year"]
    year_totals = pair_with_previous_year(
        sum_by(counts, group_cols, list(DELAY_COUNT_MEASURES)), ["feature"]
    ).selectExpr(
        *group_cols,
        "flights AS year_flights",
        "earlier_flights AS earlier_year_flights",
    )
    drift_measures = {
        "shared_keys": "1",
        "shared_flights": "flights",
        "earlier_shared_flights": "earlier_flights",
        "share_change": "abs(flights / year_flights - earlier_flights / earlier_year_flights)",
        "rate_change": "flights * abs(delayed_flights / flights - earlier_delayed_flights / earlier_flights)",
    }
    shared_keys = pair_with_previous_year(
        counts, ["feature", *get_key_columns(features)]
    ).join(year_totals, group_cols)
    # A key present in only one year contributes its full share, so each year adds 1 minus the shared keys' share.
    unshared_mass = "(1 - shared_flights / year_flights) + (1 - earlier_shared_flights / earlier_year_flights)"
    return (
        year_totals.join(
            sum_by(shared_keys, group_cols, drift_measures), group_cols, "left"
        )
        .fillna(0)
        .selectExpr(
            *group_cols,
            "shared_keys",
            f"(share_change + {unshared_mass}) / 2 AS mix_shift",
            "try_divide(rate_change, shared_flights) AS rate_shift",
        )
    )
