"""Two-stage stacked models that serve as alternatives to the log-odds model.

The first stage target-encodes each key with its smoothed mean outcome on the training set. The second stage fits
a regression on the held-out validation set to combine those encodings. The exact date is excluded from the
features because it would fit past storms without generalizing to future timetables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.errors import UntrainableError
from pushback.functions.numeric import sigmoid, smoothed_mean
from pushback.model.calibration import fit_feature_trust
from pushback.model.features import FEATURES
from pushback.model.log_odds import (
    DelayModel,
    contribution_column,
    fit,
    sum_contributions,
)
from pushback.model.ranking import ranking_quality
from pushback.model.regression import LinearFit, fit_ridge
from pushback.operators.grouping import get_key_columns
from pushback.operators.lookup import KeyTotals
from pushback.operators.splits import TRAIN, VALIDATION, filter_by_split

STACKED_FEATURES = {
    **FEATURES,
    "origin_month": ("origin", "fl_month"),
    "airline_origin": ("airline_code", "origin"),
}

# Log-odds are clipped to this magnitude so that probabilities stay distinct from 0 and 1 in double precision.
_MAX_LOG_ODDS = 30.0
# Ridge penalty in squared minutes: roughly the delay variance divided by the variance of a plausible coefficient.
_MINUTES_PENALTY = 10_000.0
# Delay minutes are long-tailed, so their means need more smoothing than rates do.
_MINUTES_STRENGTH = 200.0
_BASELINE_FEATURE = "airline_hour"


def _deduplicate_validation_flights(examples: DataFrame) -> DataFrame:
    """Deduplicate the validation set, since duplicates add no information and could dominate the fit.

    Without `flight_id`, duplicates are indistinguishable from other flights with equal values, so all rows are kept.
    """
    validation = filter_by_split(examples, VALIDATION)
    columns = [*get_key_columns(STACKED_FEATURES), "dep_delay", "is_delayed"]
    if "flight_id" not in examples.columns:
        return validation.select(*columns)
    return validation.select("flight_id", *columns).distinct()


@dataclass(frozen=True)
class StackedClassifier:
    """A logistic regression on the log-odds contributions of `STACKED_FEATURES`."""

    encoder: DelayModel
    combination: LinearFit

    @classmethod
    def fit(cls, examples: DataFrame) -> "StackedClassifier":
        """Fit on flights with a `split` column, falling back to the prior if the validation set lacks a class."""
        encoder = fit(filter_by_split(examples, TRAIN), STACKED_FEATURES)
        meta_model = fit_feature_trust(
            encoder, _deduplicate_validation_flights(examples)
        )
        return cls(encoder, meta_model or LinearFit(encoder.prior.log_odds, {}))

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add `log_odds` and `probability`, plus the log-odds model's `score` for comparison."""
        log_odds = F.greatest(
            F.least(self.combination.value(), F.lit(_MAX_LOG_ODDS)),
            F.lit(-_MAX_LOG_ODDS),
        )
        score = sum_contributions(f"{self.encoder.prior.log_odds!r}D", FEATURES)
        return (
            self.encoder.regression_inputs(flights)
            .withColumns({"score": score, "log_odds": log_odds})
            .withColumn("probability", sigmoid("log_odds"))
        )


def compare_classifiers(predictions: DataFrame) -> DataFrame:
    """Compute ranking metrics for both models from `StackedClassifier.predict` output, one row per `model`."""
    unpivoted = predictions.selectExpr(
        "is_delayed",
        "stack(2, 'log_odds', score, 'stacked', log_odds) AS (model, score)",
    )
    return ranking_quality(unpivoted, ["model"])


@dataclass(frozen=True)
class MinutesForecaster:
    """A ridge regression on the deviation of each key's mean departure delay from the global mean."""

    totals: KeyTotals
    combination: LinearFit

    @classmethod
    def fit(cls, examples: DataFrame) -> "MinutesForecaster":
        """Fit on flights with a `split` column, falling back to the global mean if the validation set is empty."""
        measures = {"flights": "1", "minutes": "dep_delay"}
        totals = KeyTotals.compute(
            filter_by_split(examples, TRAIN), STACKED_FEATURES, measures
        )
        if not totals.grand_totals["flights"]:
            raise UntrainableError("Training needs at least one flight")
        encoded = _with_mean_minutes(totals, _deduplicate_validation_flights(examples))
        input_cols = [
            contribution_column(name) for name in ("baseline", *STACKED_FEATURES)
        ]
        return cls(
            totals,
            fit_ridge(
                encoded,
                input_cols,
                F.expr("dep_delay - overall_minutes"),
                _MINUTES_PENALTY,
            ),
        )

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add `predicted_minutes` and `baseline_minutes`, the unsmoothed mean delay for the airline and hour."""
        predicted = F.col("overall_minutes") + self.combination.value()
        return _with_mean_minutes(self.totals, flights).withColumn(
            "predicted_minutes", predicted
        )


def _with_mean_minutes(totals: KeyTotals, flights: DataFrame) -> DataFrame:
    global_mean = totals.grand_totals["minutes"] / totals.grand_totals["flights"]
    means = F.struct(
        F.expr("minutes / flights AS plain"),
        (
            smoothed_mean("minutes", "flights", global_mean, _MINUTES_STRENGTH)
            - global_mean
        ).alias("excess"),
    )
    deviations = (
        f"coalesce({name}_means.excess, 0D) AS {contribution_column(name)}"
        for name in totals.groupings
    )
    baseline = f"coalesce({_BASELINE_FEATURE}_means.plain, {global_mean!r}D)"
    return totals.attach(flights, means, "{}_means").selectExpr(
        "*",
        *deviations,
        f"{global_mean!r}D AS overall_minutes",
        f"{baseline} AS baseline_minutes",
        f"{baseline} - {global_mean!r}D AS {contribution_column('baseline')}",
    )
