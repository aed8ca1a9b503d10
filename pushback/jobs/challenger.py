"""Challenger job: train the stacked classifier and evaluate it against the log-odds model."""

import logging

from pyspark.sql import DataFrame

from pushback.model.stacked import StackedClassifier, compare_classifiers
from pushback.model.training import make_examples
from pushback.operators.splits import TEST, filter_by_split
from pushback.sources.lake import Dataset, Lake

logger = logging.getLogger(__name__)

CHALLENGER_PREDICTIONS = Dataset("curated", "challenger_predictions")
MODEL_COMPARISON = Dataset("curated", "model_comparison", "csv")

_SAVED_COLUMNS = ("flight_id", "is_delayed", "probability", "log_odds", "score")


def run(lake: Lake, clean_flights: DataFrame) -> DataFrame:
    """Write test predictions and evaluation metrics for both models, and return the predictions.

    Every row is scored, but the comparison deduplicates by `flight_id` so that one flight can't dominate the metrics.
    """
    examples = make_examples(clean_flights)
    scored_df = StackedClassifier.fit(examples).predict(filter_by_split(examples, TEST))
    lake.write(
        CHALLENGER_PREDICTIONS,
        scored_df.select(
            [name for name in _SAVED_COLUMNS if name in scored_df.columns]
        ),
    )
    predictions = lake.read(CHALLENGER_PREDICTIONS)
    evaluation_df = (
        predictions.dropDuplicates(["flight_id"])
        if "flight_id" in predictions.columns
        else predictions
    )
    lake.write(MODEL_COMPARISON, compare_classifiers(evaluation_df))
    for metrics in lake.read(MODEL_COMPARISON).collect():
        logger.info("Test: %s", metrics.asDict())
    return predictions
