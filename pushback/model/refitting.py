"""Cross-validation and backtesting, which need one model per fold or month.

The model is count-based, so one aggregation fits all of them: each period's training counts are summed from
the counts of other periods. This takes two scans regardless of the number of periods.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pushback.functions.numeric import logit
from pushback.model.features import FEATURES, count_by_feature_keys
from pushback.model.log_odds import (
    STRENGTH,
    contribution_column,
    key_weight,
    sum_contributions,
)
from pushback.model.ranking import ranking_quality
from pushback.operators.cleaning import drop_null_dates
from pushback.operators.grouping import (
    DELAY_COUNT_MEASURES,
    Groupings,
    get_key_columns,
    aggregate_grouping_sets,
)
from pushback.operators.lookup import KeyTotals
from pushback.sources.scratch import materialize

_GLOBAL_FEATURE = "all flights"


def _evaluate_periods(
    flights: DataFrame,
    period_col: str,
    training_sum: Callable[[str, WindowSpec], Column],
    features: Groupings,
    strength: float,
) -> DataFrame:
    """Evaluate each period with its own model. `training_sum` sums a key's count over the training periods."""
    key_window = Window.partitionBy("feature", *get_key_columns(features))
    training_counts = materialize(
        aggregate_grouping_sets(
            flights,
            {**features, _GLOBAL_FEATURE: ()},
            DELAY_COUNT_MEASURES,
            by=[period_col],
        )
        .withColumns(
            {name: training_sum(name, key_window) for name in DELAY_COUNT_MEASURES}
        )
        .filter("flights > 0")
    )
    # Small enough to broadcast: one row per fold or calendar month.
    priors = F.broadcast(
        training_counts.filter(
            f"feature = {_GLOBAL_FEATURE!r} AND delayed_flights BETWEEN 1 AND flights - 1"
        )
        .selectExpr(
            period_col,
            "flights AS train_rows",
            "delayed_flights / flights AS prior_rate",
        )
        .withColumn("prior_lo", logit("prior_rate"))
    )
    models = KeyTotals.measure(
        training_counts.join(priors, period_col), features, by=[period_col]
    )
    contribution = key_weight(F.col("prior_rate"), strength) - F.col("prior_lo")
    held_out = count_by_feature_keys(flights, features, by=[period_col]).join(
        priors, period_col
    )
    scored = models.attach(held_out, contribution, contribution_column("{}"))
    scored = scored.withColumn("score", sum_contributions("prior_lo", features))
    metrics = ranking_quality(scored, [period_col], flights="flights").join(
        priors, period_col
    )
    return metrics.selectExpr(
        period_col, "train_rows", "flights AS held_out_rows", "auc", "log_loss"
    )


def cross_validate(
    examples: DataFrame,
    n_folds: int = 5,
    features: Groupings = FEATURES,
    strength: float = STRENGTH,
) -> DataFrame:
    """Evaluate each fold with a model fitted on the other folds. Folds are derived from the split `bucket`."""

    def sum_other_folds(count_col: str, key_window: WindowSpec) -> Column:
        return F.sum(count_col).over(key_window) - F.col(count_col)

    flights = examples.withColumn("fold", F.col("bucket") % n_folds)
    return _evaluate_periods(flights, "fold", sum_other_folds, features, strength)


def backtest_by_month(
    flights: DataFrame, features: Groupings = FEATURES, strength: float = STRENGTH
) -> DataFrame:
    """Evaluate each calendar month with a model fitted on all earlier flights, if they contain both classes."""

    def sum_earlier_months(count_col: str, key_window: WindowSpec) -> Column:
        return F.sum(count_col).over(key_window.orderBy("month_start")) - F.col(
            count_col
        )

    flights = drop_null_dates(flights).withColumn(
        "month_start", F.trunc("fl_date", "month")
    )
    return _evaluate_periods(
        flights, "month_start", sum_earlier_months, features, strength
    )
