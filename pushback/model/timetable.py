"""Predictions and explanations for planned flights, which have no label yet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.functions.flight import is_complete
from pushback.functions.numeric import to_fixed_point
from pushback.model.features import add_features
from pushback.model.log_odds import DelayModel, contribution_column
from pushback.model.ranking import SCORE_DECIMALS
from pushback.operators.grouping import sum_by

# Contributions are rounded to multiples of this value for comparison; any at or below it are treated as zero.
_EPSILON = 1e-9

_AIRPORT_DAY = ("origin", "fl_date")


def predict_timetable(model: DelayModel, timetable: DataFrame) -> DataFrame:
    """Return the score, prediction and number of unknown features for each planned flight."""
    unknown_count = model.unknown_features().alias("unknown_features")
    return model.predict(add_features(timetable)).select(
        "plan_id", unknown_count, "score", "predicted_delay"
    )


def explain_risk(model: DelayModel, timetable: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each flight's largest positive contributions, up to `top_n`, breaking ties by feature name."""

    def build_reason_struct(feature: str) -> str:
        column = contribution_column(feature)
        sort_key = f"if({column} > {_EPSILON}, -rint({column} / {_EPSILON}), 0)"
        return f"named_struct('standing', {sort_key}, 'feature', {feature!r}, 'contribution', {column})"

    top_reasons = f"slice(sort_array(array({', '.join(map(build_reason_struct, model.features))})), 1, {top_n})"
    return (
        model.contributions(add_features(timetable))
        .selectExpr("plan_id", f"posexplode({top_reasons}) AS (position, reason)")
        .filter("reason.standing < 0")
        .selectExpr(
            "plan_id", "position + 1 AS place", "reason.feature", "reason.contribution"
        )
    )


def top_risk_departures(
    model: DelayModel, timetable: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` highest-scoring departures per airport and day, breaking ties by lowest `plan_id`.

    Spark applies the limit in each task before the shuffle, so a hub's daily flights are never shuffled in full.
    """
    rank_window = Window.partitionBy(*_AIRPORT_DAY).orderBy(
        to_fixed_point("score", SCORE_DECIMALS).desc(), "plan_id"
    )
    return (
        model.score(add_features(timetable.filter(is_complete(_AIRPORT_DAY))))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select(
            *_AIRPORT_DAY,
            "place",
            "plan_id",
            "airline_code",
            "dest",
            "crs_dep_time",
            "score",
        )
    )


def expected_delays(model: DelayModel, timetable: DataFrame) -> DataFrame:
    """Return the number of planned departures and expected delays per airport and day, given a calibrated model."""
    scored = model.score(add_features(timetable.filter(is_complete(_AIRPORT_DAY))))
    measures = {"planned_flights": "1", "expected_delays": "chance"}
    return sum_by(
        scored.withColumn("chance", model.probability()), _AIRPORT_DAY, measures
    )
