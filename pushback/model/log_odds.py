"""The log-odds model: each feature key is weighted by the smoothed log-odds of its delay rate.

A flight's score is the prior log-odds plus each feature weight's deviation from that prior. The model is based
only on counts, so it can be fitted in one scan and updated incrementally.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.errors import UntrainableError
from pushback.functions.numeric import linear_combination, logit, sigmoid, smoothed_mean
from pushback.model.features import FEATURES
from pushback.operators.grouping import DELAY_COUNT_MEASURES, Groupings, get_key_columns
from pushback.operators.lookup import KeyTotals

# Smoothing pseudo-count: the number of flights at the prior delay rate added to each key.
STRENGTH = 50.0
# The decision threshold used when the model has not been, or cannot be, tuned.
DEFAULT_THRESHOLD = 0.0


@dataclass(frozen=True)
class Prior:
    """The overall delay rate of the training set."""

    flights: int
    delayed_flights: int

    @classmethod
    def of(cls, train: DataFrame, count_expr: str = "1") -> "Prior":
        """Compute the prior from labelled rows, where `count_expr` gives the number of flights per row."""
        counts = train.selectExpr(
            f"sum({count_expr})", f"sum({count_expr} * is_delayed)"
        ).first()
        return cls(*(count or 0 for count in counts))

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.delayed_flights < self.flights

    def require_both_classes(self) -> None:
        """Raise `UntrainableError` if the log-odds would not be finite."""
        if not self.has_both_classes:
            raise UntrainableError(
                "Training needs both delayed and on-time flights, "
                f"but {self.delayed_flights} of {self.flights} rows are delayed"
            )

    @property
    def rate(self) -> float:
        self.require_both_classes()
        return self.delayed_flights / self.flights

    @property
    def log_odds(self) -> float:
        return math.log(self.rate / (1 - self.rate))


@dataclass(frozen=True)
class Calibration:
    """A linear mapping from scores to calibrated log-odds. Correlated features make raw scores overconfident."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self) -> Column:
        """Return the delay probability computed from the `score` column."""
        return sigmoid(linear_combination(self.intercept, {"score": self.slope}))


def key_weight(prior_rate: Column | float, strength: float = STRENGTH) -> Column:
    """Return a key's smoothed log-odds, computed from `flights` and `delayed_flights`."""
    return logit(smoothed_mean("delayed_flights", "flights", prior_rate, strength))


def contribution_column(feature: str) -> str:
    """Return the name of the column that holds a feature's contribution to the score."""
    return f"from_{feature}"


def sum_contributions(base_expr: str, features: Groupings) -> Column:
    """Add all non-null contributions to the SQL `base_expr`, in a fixed order so equal keys get equal scores."""
    return F.expr(
        " + ".join(
            [
                base_expr,
                *(f"coalesce({contribution_column(name)}, 0D)" for name in features),
            ]
        )
    )


def predict(scored: DataFrame, threshold: Column | float) -> DataFrame:
    """Add `predicted_delay`: 1 if the score is strictly above the threshold, else 0."""
    return scored.withColumn(
        "predicted_delay", (F.col("score") > threshold).cast("int")
    )


@dataclass(frozen=True)
class DelayModel:
    """Training counts per feature and key, with the smoothing, threshold and calibration used for prediction."""

    counts: KeyTotals
    strength: float = STRENGTH
    threshold: float = DEFAULT_THRESHOLD
    calibration: Calibration | None = None

    @property
    def features(self) -> Groupings:
        return self.counts.groupings

    @property
    def prior(self) -> Prior:
        return Prior(*(self.counts.grand_totals[name] for name in DELAY_COUNT_MEASURES))

    def weights(self) -> DataFrame:
        """Return the counts and `weight` per feature and key. Weights are null unless the prior has both classes."""
        weight = (
            key_weight(self.prior.rate, self.strength)
            if self.prior.has_both_classes
            else F.expr("double(NULL)")
        )
        return self.counts.table.select(
            "feature",
            *get_key_columns(self.features),
            *DELAY_COUNT_MEASURES,
            weight.alias("weight"),
        )

    def contributions(self, flights: DataFrame) -> DataFrame:
        """Add each feature's weight minus the prior log-odds; null where the key is unseen or partly null."""
        contribution = key_weight(self.prior.rate, self.strength) - self.prior.log_odds
        return self.counts.attach(flights, contribution, contribution_column("{}"))

    def regression_inputs(self, flights: DataFrame) -> DataFrame:
        """Add the contribution columns, filling nulls with 0."""
        return self.contributions(flights).fillna(
            0.0, [contribution_column(name) for name in self.features]
        )

    def score(self, flights: DataFrame) -> DataFrame:
        """Add the contributions and `score`. Unseen keys contribute 0, so the score is never null."""
        score = sum_contributions(f"{self.prior.log_odds!r}D", self.features)
        return self.contributions(flights).withColumn("score", score)

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add the contributions, `score` and `predicted_delay`."""
        return predict(self.score(flights), self.threshold)

    def probability(self) -> Column:
        """Return a scored flight's delay probability, which is overconfident unless the model is calibrated."""
        return (self.calibration or Calibration()).probability()

    def unknown_features(self) -> Column:
        """Count the features of a scored flight that have a null contribution."""
        return F.expr(
            " + ".join(
                f"int({contribution_column(name)} IS NULL)" for name in self.features
            )
        )


def fit(
    train: DataFrame, features: Groupings = FEATURES, strength: float = STRENGTH
) -> DelayModel:
    """Fit the model to labelled flights that have the features' key columns."""
    if strength <= 0:
        raise ValueError(f"The smoothing strength must be positive, not {strength}")
    model = DelayModel(
        KeyTotals.compute(train, features, DELAY_COUNT_MEASURES), strength
    )
    model.prior.require_both_classes()
    return model
