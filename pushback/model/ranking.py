"""Threshold-independent metrics for how well scores rank delayed flights above on-time flights.

Scores are compared at six decimal places so that floating-point error doesn't affect the ordering.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.functions.numeric import to_fixed_point, log_loss, ratio_or_zero
from pushback.operators.grouping import Measures, sum_by
from pushback.operators.ordering import add_running_totals

SCORE_DECIMALS = 6

_SCORES_PER_BAND = 16_384


def _class_counts(flights: str = "1") -> Measures:
    return {
        "delayed": f"{flights} * is_delayed",
        "on_time": f"{flights} * (1 - is_delayed)",
    }


def _with_score_micro(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score_micro", to_fixed_point("score", SCORE_DECIMALS))


def ranking_quality(
    scored: DataFrame, by: Sequence[str], flights: str = "1"
) -> DataFrame:
    """Compute `flights`, `delayed_flights`, exact `auc` (null without both classes) and `log_loss` per group.

    The AUC is the fraction of delayed/on-time pairs in which the delayed flight scores higher, with ties counting
    half. To avoid generating pairs, these `wins` are counted per score, then within fixed-width score bands, then
    across bands. For pre-aggregated input, `flights` names the column that holds each row's flight count.
    """

    def aggregate_wins(
        counts: DataFrame, group_cols: list[str], order_col: str
    ) -> DataFrame:
        on_time_below = F.sum("on_time").over(
            Window.partitionBy(*group_cols).orderBy(order_col)
        ) - F.col("on_time")
        with_wins = counts.withColumn(
            "wins", F.col("wins") + F.col("delayed").cast("double") * on_time_below
        )
        return sum_by(with_wins, group_cols, ["delayed", "on_time", "loss", "wins"])

    with_loss = _with_score_micro(scored).withColumn(
        "loss", log_loss("score", "is_delayed")
    )
    per_score = sum_by(
        with_loss,
        [*by, "score_micro"],
        {**_class_counts(flights), "loss": f"{flights} * loss"},
    ).selectExpr(
        "*",
        "0.5D * delayed * on_time AS wins",
        f"floor(score_micro / {_SCORES_PER_BAND}) AS band",
    )
    per_band = aggregate_wins(per_score, ["band", *by], "score_micro")
    return aggregate_wins(per_band, list(by), "band").selectExpr(
        *by,
        "delayed + on_time AS flights",
        "delayed AS delayed_flights",
        "try_divide(wins, double(delayed) * on_time) AS auc",
        "loss / (delayed + on_time) AS log_loss",
    )


def roc_points(scored: DataFrame) -> DataFrame:
    """Compute a ROC point for each distinct score, treating strictly higher scores as positive predictions."""
    counts = sum_by(_with_score_micro(scored), ["score_micro"], _class_counts())
    return (
        add_running_totals(counts, ["score_micro"], ["delayed", "on_time"])
        .selectExpr(
            "*",
            "all_delayed - running_delayed AS tp",
            "all_on_time - running_on_time AS fp",
        )
        .select(
            "score_micro",
            "tp",
            "fp",
            ratio_or_zero("tp", "all_delayed").alias("recall"),
            ratio_or_zero("fp", "all_on_time").alias("false_alarm_rate"),
            ratio_or_zero("tp", "tp + fp").alias("precision"),
        )
    )


def decile_lift(scored: DataFrame) -> DataFrame:
    """Compute lift and cumulative gains per decile, ranking flights by descending score and then by `flight_id`.

    Duplicates are ranked as one row with a count, which is split across deciles if it spans a boundary.
    """
    flight_counts = (
        _with_score_micro(scored)
        .groupBy("score_micro", "flight_id", "score", "is_delayed")
        .count()
    )
    ranked = add_running_totals(
        flight_counts, [F.desc("score_micro"), "flight_id"], ["count"]
    )

    def decile_start(index_expr: str) -> str:
        return f"(({index_expr}) * all_count + 9) div 10"

    decile_indices = "sequence(10 * (running_count - count) div all_count, 10 * (running_count - 1) div all_count)"
    overlap = f"least(running_count, {decile_start('tenth + 1')}) - greatest(running_count - count, {decile_start('tenth')})"
    allocations = ranked.withColumn(
        "tenth", F.expr(f"explode({decile_indices})")
    ).withColumn("overlap", F.expr(overlap))
    measures = {
        "flights": "overlap",
        "delayed_flights": "overlap * is_delayed",
        "scores": "overlap * score",
    }
    return sum_by(
        allocations.filter("overlap > 0"), ["tenth", "all_count"], measures
    ).selectExpr(
        "int(tenth + 1) AS decile",
        "flights",
        "delayed_flights",
        "scores / flights AS avg_score",
        "try_divide(delayed_flights / flights, sum(delayed_flights) OVER () / all_count) AS lift",
        "try_divide(sum(delayed_flights) OVER (ORDER BY tenth), sum(delayed_flights) OVER ()) AS captured",
    )
