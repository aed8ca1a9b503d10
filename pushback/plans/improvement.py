"""Experiments to improve the delay model: feature selection, tuning, calibration and challenger models."""

from pyspark.sql import DataFrame, SparkSession

from pushback.jobs import challenger
from pushback.model import calibration, selection
from pushback.model.features import FEATURES
from pushback.model.stacked import MinutesForecaster
from pushback.model.thresholds import evaluate_group_thresholds
from pushback.model.training import score_held_out
from pushback.operators.splits import TEST, VALIDATION, filter_by_split
from pushback.plans import shared_sql as sql
from pushback.plans.inputs import fit_model_and_read_splits, read_clean, read_examples
from pushback.sources.lake import Lake


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's importance by evaluating the model without it on the validation set."""
    return selection.ablate_features(
        *fit_model_and_read_splits(spark, data_dir, VALIDATION)
    )


_ABLATED_SCORES_SQL = " UNION ALL ".join(
    f"SELECT '{ablated_feature}' AS left_out, is_delayed, prior_lo + "
    + " + ".join(
        f"coalesce(from_{name}, 0)" for name in FEATURES if name != ablated_feature
    )
    + " AS score FROM validation"
    for ablated_feature in ("none", *FEATURES)
)
FEATURE_ABLATION_SQL = f"""
WITH {sql.MODEL_CTES}, ablated AS ({_ABLATED_SCORES_SQL})
SELECT left_out, auc, log_loss
FROM unnest({["none", *FEATURES]}) t(left_out)
LEFT JOIN ({sql.ranking_metrics("ablated", "left_out")}) USING (left_out)"""


def smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over seven smoothing strengths and return the validation metrics for each."""
    return selection.search_strengths(
        *fit_model_and_read_splits(spark, data_dir, VALIDATION)
    )


_WEIGHTS_PER_STRENGTH = ", ".join(
    f"weights_{strength} AS MATERIALIZED ({sql.fit_weights('train', strength)})"
    for strength in selection.STRENGTHS
)
_SCORES_PER_STRENGTH = " UNION ALL ".join(
    f"SELECT {strength} AS strength, is_delayed, score FROM ({sql.with_scores('held', f'weights_{strength}')})"
    for strength in selection.STRENGTHS
)
SMOOTHING_SEARCH_SQL = f"""
WITH {sql.MODEL_CTES}, held AS (FROM examples WHERE split = 'validation'),
{_WEIGHTS_PER_STRENGTH}, rescored AS ({_SCORES_PER_STRENGTH})
SELECT strength, auc, log_loss, row_number() OVER (ORDER BY round(auc, 9) DESC NULLS LAST, strength) = 1 AS is_best
FROM unnest({list(selection.STRENGTHS)}) t(strength)
LEFT JOIN ({sql.ranking_metrics("rescored", "strength")}) USING (strength)"""


def airline_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a decision threshold per airline and evaluate it on that airline's test flights."""
    validation, test = score_held_out(
        *fit_model_and_read_splits(spark, data_dir, VALIDATION, TEST),
        keep=["airline_code"],
    )
    return evaluate_group_thresholds(validation, test, ["airline_code"])


AIRLINE_THRESHOLDS_SQL = f"""
WITH {sql.MODEL_CTES},
candidates AS (
    SELECT DISTINCT airline_code,
           unnest([ascending[(i * len(ascending) + 39) // 40] FOR i IN range(1, 40)]) AS threshold
    FROM (SELECT airline_code, list_sort(list(score)) AS ascending FROM validation GROUP BY 1)),
best AS (
    SELECT airline_code, if(merit > 0, threshold, 0) AS threshold
    FROM (SELECT airline_code, threshold, {sql.CONFUSION_COUNTS}, tp * (tn + fp) + tn * (tp + fn) AS merit
          FROM candidates JOIN validation USING (airline_code) GROUP BY 1, 2) s
    QUALIFY row_number() OVER (PARTITION BY airline_code ORDER BY merit DESC, s.threshold) = 1)
SELECT airline_code, threshold, {sql.CONFUSION_COUNTS} FROM best LEFT JOIN test USING (airline_code) GROUP BY 1, 2"""


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features one at a time until no remaining feature improves the model on the validation set."""
    return selection.select_features(
        *fit_model_and_read_splits(spark, data_dir, VALIDATION)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration that converts scores to probabilities, and measure the improvement on the test set."""
    validation, test = score_held_out(
        *fit_model_and_read_splits(spark, data_dir, VALIDATION, TEST)
    )
    return calibration.calibration_gain(calibration.fit_calibration(validation), test)


def feature_reweighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a coefficient for each of the correlated features instead of summing them all at full weight."""
    return calibration.feature_trust_table(
        *fit_model_and_read_splits(spark, data_dir, VALIDATION)
    )


def challenger_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's delay probability with the stacked classifier."""
    predictions = challenger.run(Lake.scratch(spark), read_clean(spark, data_dir))
    return predictions.select("flight_id", "is_delayed", "probability")


def delay_minutes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test flight's departure delay in minutes, alongside a simple baseline."""
    examples = read_examples(spark, data_dir)
    forecasts = MinutesForecaster.fit(examples).predict(filter_by_split(examples, TEST))
    return forecasts.select(
        "flight_id", "dep_delay", "baseline_minutes", "predicted_minutes"
    )
