"""Queries that apply status feed updates to historical flights."""

from pyspark.sql import DataFrame, SparkSession

from pushback.incremental import clean_layer, route_report, weights
from pushback.incremental.history import History
from pushback.jobs import record_history, retrain
from pushback.model.log_odds import fit
from pushback.model.store import load_model, save_model
from pushback.model.training import fit_and_tune
from pushback.operators.feed import split_backlog_by_day
from pushback.parallel import map_concurrently
from pushback.plans import shared_sql as sql
from pushback.plans.inputs import read_clean, read_examples, read_train
from pushback.schema import FLIGHT_COLUMNS
from pushback.sources.lake import Lake
from pushback.sources.tables import read_table


def _save_corrected_layer(lake: Lake, data_dir: str) -> None:
    clean_layer.start(lake, read_clean(lake.spark, data_dir))
    clean_layer.apply(lake, read_table(lake.spark, data_dir, "flight_feed"))


def _save_tuned_model(lake: Lake, data_dir: str) -> None:
    save_model(lake, fit_and_tune(read_examples(lake.spark, data_dir)))


def merge_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean layer, merge new, corrected and withdrawn flights into it, and read it back."""
    lake = Lake.scratch(spark)
    _save_corrected_layer(lake, data_dir)
    return clean_layer.read(lake).select(
        "flight_id", *FLIGHT_COLUMNS, "is_delayed", "delay_cause", "revision"
    )


MERGE_FLIGHT_CORRECTIONS_SQL = f"WITH {sql.MERGED_CTES} FROM merged"


def incremental_route_report(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Save the route report for historical flights, then apply the feed incrementally in batches of whole days."""
    lake = Lake.scratch(spark)
    history = History(read_clean(spark, data_dir))
    route_report.start(lake, history)
    for batch in split_backlog_by_day(
        read_table(spark, data_dir, "flight_feed"), num_batches
    ):
        route_report.apply(lake, batch, history)
    return lake.read(route_report.ROUTE_REPORT)


INCREMENTAL_ROUTE_REPORT_SQL = f"WITH {sql.MERGED_CTES} {sql.route_report('merged')}"


def incremental_weight_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model fitted on historical flights, update it from the feed, and return its counts and weights."""
    lake = Lake.scratch(spark)
    save_model(lake, fit(read_train(spark, data_dir)))
    weights.apply(
        lake,
        read_table(spark, data_dir, "flight_feed"),
        History(read_clean(spark, data_dir)),
    )
    return load_model(lake).weights()


INCREMENTAL_WEIGHT_UPDATE_SQL = f"""
WITH {sql.MERGED_CTES}, train AS (FROM ({sql.with_split("merged")}) WHERE split = 'train')
{sql.fit_weights("train")}"""


def flight_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return every version of each flight record with its validity interval."""
    flights, messages = (
        read_table(spark, data_dir, name) for name in ("flights", "flight_feed")
    )
    version_columns = (
        "flight_id",
        "version",
        "message_id",
        "revision",
        "valid_from",
        "valid_to",
        "withdrawn",
    )
    versions = record_history.run(Lake.scratch(spark), flights, messages)
    return versions.select(
        *version_columns,
        "fl_date",
        "airline_code",
        "origin",
        "dest",
        "dep_delay",
        "arr_delay",
    )


FLIGHT_RECORD_HISTORY_SQL = """
WITH in_force AS (
    SELECT DISTINCT * FROM flight_feed m
    WHERE NOT EXISTS (FROM flight_feed rival WHERE rival.flight_id = m.flight_id AND rival.received_at <= m.received_at
                      AND (rival.revision, rival.message_id) > (m.revision, m.message_id))
    UNION ALL BY NAME SELECT DISTINCT * FROM flights)
SELECT flight_id, (row_number() OVER in_time)::INT AS version, message_id, revision, received_at AS valid_from,
       lead(received_at) OVER in_time AS valid_to, withdrawn IS TRUE AS withdrawn,
       fl_date, airline_code, origin, dest, dep_delay, arr_delay
FROM in_force WINDOW in_time AS (PARTITION BY flight_id ORDER BY received_at NULLS FIRST)"""


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model with one retrained on corrected flights, and promote the better on the latest month."""
    lake = Lake.scratch(spark)
    map_concurrently(
        spark,
        lambda save_fn: save_fn(lake, data_dir),
        [_save_tuned_model, _save_corrected_layer],
    )
    return retrain.run(
        lake,
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "planned_flights"),
    )


def _model_evaluation_sql(model_name: str, source_table: str) -> str:
    return f"""
    WITH flights AS (SELECT flight_id, {sql.FLIGHT_COLUMN_LIST} FROM {source_table}), {sql.TUNED_CTES}, {sql.PLANNED_CTE}
    SELECT '{model_name}' AS model, (SELECT train_rows FROM prior) AS train_rows, (SELECT threshold FROM best) AS cut,
           {sql.CONFUSION_COUNTS}, (SELECT count(*) FROM planned, best WHERE score > threshold) AS warnings
    FROM ({sql.with_scores("trial")}), best"""


MODEL_PROMOTION_JOB_SQL = f"""
WITH history AS MATERIALIZED (FROM flights),
corrected AS MATERIALIZED (WITH {sql.MERGED_CTES} FROM merged),
trial AS MATERIALIZED (
    FROM ({sql.with_features("corrected")}) ANTI JOIN history USING (flight_id)
    QUALIFY fl_date >= date_trunc('month', max(fl_date) OVER ())),
others AS MATERIALIZED (FROM corrected ANTI JOIN trial USING (flight_id)),
trials AS (({_model_evaluation_sql("current", "history")}) UNION ALL ({_model_evaluation_sql("refit", "others")}))
SELECT model, train_rows, cut AS threshold, tp, fp, fn, tn,
       ({sql.safe_divide("tp", "tp + fn")} + {sql.safe_divide("tn", "tn + fp")}) * 50 AS balanced_accuracy,
       row_number() OVER (ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, model) = 1 AS is_live,
       if(is_live, warnings, NULL) AS planned_delays
FROM trials"""
