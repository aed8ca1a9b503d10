"""Queries for each delay model stage: features, splitting, fitting, scoring, threshold tuning and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from pushback.jobs import delay_model
from pushback.model import metrics, thresholds
from pushback.model.features import add_features
from pushback.model.log_odds import Prior, fit
from pushback.model.training import predict_test_rows, score_held_out
from pushback.operators import splits
from pushback.operators.grouping import DELAY_COUNT_MEASURES
from pushback.operators.splits import TEST, VALIDATION
from pushback.plans import shared_sql as sql
from pushback.plans.inputs import (
    fit_model_and_read_splits,
    read_clean,
    read_examples,
    read_scored,
    read_train,
)
from pushback.sources.lake import CLEAN_FLIGHTS, Lake
from pushback.sources.tables import create_literal_table


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived features and label for each clean flight."""
    flights = add_features(read_clean(spark, data_dir))
    return flights.select(
        "flight_id", "dep_hour", "fl_month", "fl_dow", "dist_bucket", "is_delayed"
    )


FLIGHT_FEATURES_SQL = f"""
WITH {sql.EXAMPLES_CTES} SELECT flight_id, dep_hour, fl_month, fl_dow, dist_bucket, is_delayed FROM examples"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean flights randomly with a fixed seed, as is done for input without a key."""
    return splits.random_split(read_clean(spark, data_dir)).select("flight_id", "split")


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean flights by ID hash, so assignments are stable across clusters and as the data grows."""
    return splits.keyed_split(read_clean(spark, data_dir)).select(
        "flight_id", "bucket", "split"
    )


KEYED_SPLIT_SQL = (
    f"WITH {sql.EXAMPLES_CTES} SELECT flight_id, bucket, split FROM examples"
)


def class_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's overall delay rate and its log-odds."""
    prior = Prior.of(read_train(spark, data_dir))
    row = prior.flights, prior.delayed_flights, prior.rate, prior.log_odds
    return create_literal_table(
        spark,
        [row],
        "train_rows bigint, delayed_rows bigint, global_p double, prior_lo double",
    )


CLASS_PRIOR_SQL = f"WITH {sql.MODEL_CTES} FROM prior"


def log_odds_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted weight for each key of the twelve features."""
    return fit(read_train(spark, data_dir)).weights().drop(*DELAY_COUNT_MEASURES)


LOG_ODDS_WEIGHTS_SQL = (
    f"WITH {sql.MODEL_CTES} SELECT feature, {sql.KEY_LIST}, weight FROM weights"
)


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation and test flights."""
    return read_scored(spark, data_dir, VALIDATION, TEST).select(
        "flight_id", "split", "is_delayed", "score"
    )


SCORE_FLIGHTS_SQL = f"WITH {sql.MODEL_CTES} SELECT flight_id, split, is_delayed, score FROM scores WHERE split != 'train'"


def threshold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 39 candidate thresholds from approximate quantiles of the validation scores."""
    return thresholds.sketch_candidates(read_scored(spark, data_dir, VALIDATION))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation confusion matrix and metrics at 39 exact score quantiles."""
    return thresholds.sweep_quantiles(read_scored(spark, data_dir, VALIDATION))


THRESHOLD_SWEEP_SQL = f"WITH {sql.TUNED_CTES} FROM sweep"


def sketched_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the threshold sweep at approximate quantiles to avoid sorting the scores."""
    validation_scores, _ = score_held_out(
        *fit_model_and_read_splits(spark, data_dir, VALIDATION)
    )
    return thresholds.sweep_sketched_quantiles(validation_scores)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate threshold with the highest balanced accuracy on the validation set."""
    return thresholds.best_candidate(threshold_sweep(spark, data_dir))


BEST_THRESHOLD_SQL = f"WITH {sql.TUNED_CTES} FROM best"


def held_out_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tuned model's confusion matrix and metrics on the test set, with an always-on-time baseline."""
    return metrics.evaluate(predict_test_rows(read_examples(spark, data_dir)))


HELD_OUT_METRICS_SQL = f"""
WITH {sql.TUNED_CTES}
SELECT *, 100 * {sql.safe_divide("tp + tn", "total")} AS accuracy, 100 * {sql.safe_divide("tp", "tp + fp")} AS "precision",
       100 * {sql.safe_divide("tp", "tp + fn")} AS recall,
       {sql.safe_divide('2 * "precision" * recall', '"precision" + recall')} AS f1,
       (recall + 100 * {sql.safe_divide("tn", "tn + fp")}) / 2 AS balanced_accuracy,
       100 * {sql.safe_divide("tn + fp", "total")} AS baseline_accuracy
FROM (SELECT count(*) AS total, {sql.CONFUSION_COUNTS} FROM predictions)"""


def missed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set's false negatives (delayed flights predicted on time) for error analysis."""
    detail_columns = [
        "flight_id",
        "fl_date",
        "airline_code",
        "origin",
        "dest",
        "dep_delay",
        "delay_cause",
    ]
    predictions = predict_test_rows(read_examples(spark, data_dir), detail_columns)
    return metrics.with_outcome(predictions, actual=1, predicted=0).select(
        *detail_columns, "score"
    )


MISSED_DELAYS_SQL = f"""
WITH {sql.TUNED_CTES}
SELECT flight_id, fl_date, airline_code, origin, dest, dep_delay, delay_cause, score
FROM predictions WHERE is_delayed = 1 AND predicted_delay = 0"""


def delay_model_job(
    spark: SparkSession, data_dir: str, sketch_quantiles: bool = True
) -> DataFrame:
    """Save the clean layer, run the model job on it, and return the saved test predictions."""
    lake = Lake.scratch(spark)
    lake.write(CLEAN_FLIGHTS, read_clean(spark, data_dir))
    delay_model.run(lake, sketch_quantiles)
    return lake.read(delay_model.PREDICTIONS)


# The job's output with exact quantiles; the threshold from approximate quantiles can't be reproduced in SQL.
PREDICTIONS_AT_EXACT_THRESHOLD = f"""
WITH {sql.TUNED_CTES}
SELECT flight_id, airline_code, origin, dest, fl_month, dep_hour, distance, score, is_delayed, predicted_delay
FROM predictions"""
