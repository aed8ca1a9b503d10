"""Queries that evaluate the delay model overall, by segment and over time."""

from pyspark.sql import DataFrame, SparkSession

from pushback.model import key_statistics, metrics, ranking, refitting
from pushback.model.features import add_features, count_by_feature_keys
from pushback.model.training import predict_test_rows
from pushback.operators.splits import SPLITS, TEST
from pushback.plans import shared_sql as sql
from pushback.plans.inputs import (
    fit_model_and_read_splits,
    read_clean,
    read_examples,
    read_scored,
)


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set confusion counts, precision and recall per airline, origin, hour and month."""
    segments = ["airline_code", "origin", "dep_hour", "fl_month"]
    return metrics.evaluate_segments(
        predict_test_rows(read_examples(spark, data_dir), segments)
    )


METRICS_BY_SEGMENT_SQL = f"""
WITH {sql.TUNED_CTES},
segments AS (
    SELECT *, unnest(['airline', 'origin', 'hour', 'month']) AS dimension,
           unnest([airline_code, origin, dep_hour::VARCHAR, fl_month::VARCHAR]) AS segment
    FROM predictions)
SELECT dimension, segment, {sql.CONFUSION_COUNTS},
       100 * {sql.safe_divide("tp", "tp + fp")} AS "precision", 100 * {sql.safe_divide("tp", "tp + fn")} AS recall
FROM segments GROUP BY 1, 2"""


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for test accuracy, precision and recall, and for the baseline."""
    return metrics.bootstrap_intervals(
        predict_test_rows(read_examples(spark, data_dir))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve (recall against false positive rate) at every distinct test score."""
    return ranking.roc_points(read_scored(spark, data_dir, TEST))


ROC_CURVE_SQL = f"""
WITH {sql.MODEL_CTES},
points AS (
    SELECT DISTINCT score_micro, count(*) FILTER (is_delayed = 1) OVER higher AS tp,
           count(*) FILTER (is_delayed = 0) OVER higher AS fp
    FROM (SELECT round(score * 1e6)::BIGINT AS score_micro, is_delayed FROM test)
    WINDOW higher AS (ORDER BY score_micro RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT *, {sql.safe_divide("tp", "(SELECT sum(is_delayed) FROM test)")} AS recall,
       {sql.safe_divide("fp", "(SELECT sum(1 - is_delayed) FROM test)")} AS false_alarm_rate,
       {sql.safe_divide("tp", "tp + fp")} AS "precision"
FROM points"""


def roc_auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics on the training, validation and test splits to detect overfitting."""
    model, examples = fit_model_and_read_splits(spark, data_dir, *SPLITS)
    return ranking.ranking_quality(
        model.score(count_by_feature_keys(examples, by=["split"])),
        ["split"],
        flights="flights",
    )


ROC_AUC_BY_SPLIT_SQL = f"WITH {sql.MODEL_CTES} {sql.ranking_metrics('scores', 'split')}"


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gain for each decile of test flights, ranked by descending score."""
    return ranking.decile_lift(read_scored(spark, data_dir, TEST))


SCORE_DECILE_LIFT_SQL = f"""
WITH {sql.MODEL_CTES},
ranked AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY round(score * 1e6) DESC, flight_id) - 1)
               // count(*) OVER () + 1)::INT AS decile
    FROM test)
SELECT decile, count(*) AS flights, sum(is_delayed)::BIGINT AS delayed_flights, avg(score) AS avg_score,
       avg(is_delayed) / (SELECT nullif(avg(is_delayed), 0) FROM test) AS lift,
       sum(sum(is_delayed)) OVER (ORDER BY decile) / (SELECT nullif(sum(is_delayed), 0) FROM test) AS captured
FROM ranked GROUP BY 1"""


def _refit_per_period_sql(period: str, train_condition: str) -> str:
    """Build SQL that evaluates each `period` of `held` with a model fitted on the rows `t` matching `train_condition`."""
    return f"""
    periods AS (SELECT DISTINCT {period} FROM held),
    counted AS (
        SELECT {period}, feature, {sql.KEY_LIST}, count(*) AS n, sum(is_delayed) AS d
        FROM ({sql.explode_features("held", f"{period}, is_delayed")}) GROUP BY ALL),
    priors AS (
        SELECT *, ln(rate / (1 - rate)) AS prior_lo
        FROM (SELECT p.{period}, sum(n)::BIGINT AS train_rows, sum(d) / sum(n) AS rate
              FROM periods p JOIN counted t ON {train_condition} WHERE feature = 'month' GROUP BY 1
              HAVING rate > 0 AND rate < 1)),
    refits AS MATERIALIZED (
        SELECT *, ln(q / (1 - q)) AS weight
        FROM (SELECT p.{period}, feature, {sql.KEY_LIST}, (sum(d) + 50 * any_value(rate)) / (sum(n) + 50) AS q
              FROM priors p JOIN counted t ON {train_condition} GROUP BY ALL)),
    rescored AS ({sql.with_scores("held", "refits", "priors", by=(period,))})
    SELECT {period}, train_rows, flights AS held_out_rows, auc, log_loss
    FROM ({sql.ranking_metrics("rescored", period)}) JOIN priors USING ({period})"""


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation over all clean flights."""
    return refitting.cross_validate(read_examples(spark, data_dir))


CROSS_VALIDATION_SQL = f"""
WITH {sql.EXAMPLES_CTES}, held AS (SELECT *, bucket % 5 AS fold FROM examples),
{_refit_per_period_sql("fold", "t.fold != p.fold")}"""


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating each calendar month with a model fitted on all earlier flights."""
    return refitting.backtest_by_month(add_features(read_clean(spark, data_dir)))


MONTHLY_BACKTEST_SQL = f"""
WITH {sql.EXAMPLES_CTES},
held AS (SELECT *, date_trunc('month', fl_date)::DATE AS month_start FROM examples WHERE fl_date IS NOT NULL),
{_refit_per_period_sql("month_start", "t.month_start < p.month_start")}"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each feature's distribution and delay rates, to indicate when to retrain."""
    return key_statistics.yearly_drift(add_features(read_clean(spark, data_dir)))


FEATURE_DRIFT_SQL = f"""
WITH {sql.EXAMPLES_CTES},
keys AS (
    SELECT feature, fl_year, ({sql.KEY_LIST}) AS key, count(*) AS n, avg(is_delayed) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY feature, fl_year) AS part
    FROM ({sql.explode_features("examples", "year(fl_date)::INT AS fl_year, is_delayed")})
    WHERE fl_year IS NOT NULL GROUP BY 1, 2, 3),
earlier AS (SELECT * REPLACE (fl_year + 1 AS fl_year) FROM keys)
SELECT feature, fl_year, count(k.n + e.n) AS shared_keys,
       sum(abs(coalesce(k.part, 0) - coalesce(e.part, 0))) / 2 AS mix_shift,
       sum(k.n * abs(k.rate - e.rate)) / sum(k.n) FILTER (e.n > 0) AS rate_shift
FROM keys k FULL JOIN earlier e USING (feature, fl_year, key)
GROUP BY 1, 2 HAVING count(k.n) > 0 AND count(e.n) > 0"""


def feature_key_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality, per year and overall, to size a model before fitting it."""
    return key_statistics.estimate_key_counts(add_features(read_clean(spark, data_dir)))
