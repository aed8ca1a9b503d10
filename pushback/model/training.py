"""The training pipeline: fit on the training set, tune on the validation set and predict on the test set."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from pushback.model.calibration import fit_calibration
from pushback.model.features import add_features
from pushback.model.log_odds import DelayModel, fit, predict
from pushback.model.thresholds import best_candidate, sweep_quantiles
from pushback.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    filter_by_split,
    keyed_split,
    random_split,
)
from pushback.sources.scratch import materialize


def make_examples(clean_flights: DataFrame) -> DataFrame:
    """Add features and `split` to clean flights, splitting by `flight_id` if present and randomly otherwise."""
    if "flight_id" in clean_flights.columns:
        return add_features(keyed_split(clean_flights))
    return add_features(materialize(random_split(clean_flights)))


def tune_threshold(model: DelayModel, sweep: DataFrame) -> DelayModel:
    """Return a copy of the model with the best threshold from the sweep."""
    return replace(model, threshold=best_candidate(sweep).first().threshold)


def fit_and_tune(examples: DataFrame) -> DelayModel:
    """Fit and tune a model for serving. The test set affects neither its weights nor its threshold."""
    model = fit(filter_by_split(examples, TRAIN))
    return tune_threshold(
        model, sweep_quantiles(model.score(filter_by_split(examples, VALIDATION)))
    )


def fit_and_calibrate(examples: DataFrame) -> DelayModel:
    """Fit and calibrate a model for callers that need probabilities rather than class predictions."""
    model = fit(filter_by_split(examples, TRAIN))
    return replace(
        model,
        calibration=fit_calibration(model.score(filter_by_split(examples, VALIDATION))),
    )


def score_held_out(
    model: DelayModel, examples: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the validation and test sets with label, score and `keep` columns, materialized in one pass."""
    scored = model.score(filter_by_split(examples, VALIDATION, TEST))
    held_out = materialize(scored.select("split", *keep, "score", "is_delayed"))
    return filter_by_split(held_out, VALIDATION).drop("split"), filter_by_split(
        held_out, TEST
    ).drop("split")


def predict_test_rows(examples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fit and tune a model, then return the test set with the `keep` columns, score, label and prediction."""
    model = fit(filter_by_split(examples, TRAIN))
    validation, test = score_held_out(model, examples, keep)
    return predict(test, tune_threshold(model, sweep_quantiles(validation)).threshold)
