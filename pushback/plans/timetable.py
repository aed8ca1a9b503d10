"""Queries that apply the delay model to the upcoming timetable."""

from pyspark.sql import DataFrame, SparkSession

from pushback.jobs import score_timetable
from pushback.model import timetable
from pushback.model.features import FEATURES, add_features
from pushback.model.key_statistics import key_coverage
from pushback.model.log_odds import fit
from pushback.model.store import save_model
from pushback.model.training import fit_and_calibrate, fit_and_tune
from pushback.plans import shared_sql as sql
from pushback.plans.inputs import read_examples, read_train
from pushback.sources.lake import Lake
from pushback.sources.tables import read_table


def score_planned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned model, then run the scoring job to load it and score all planned flights."""
    lake = Lake.scratch(spark)
    save_model(lake, fit_and_tune(read_examples(spark, data_dir)))
    return score_timetable.run(lake, read_table(spark, data_dir, "planned_flights"))


SCORE_PLANNED_FLIGHTS_SQL = f"""
WITH {sql.TUNED_CTES}, {sql.PLANNED_CTE}
SELECT plan_id, (12 - list_count(list_value(*COLUMNS('^from_'))))::INT AS unknown_features, score,
       (score > threshold)::INT AS predicted_delay
FROM planned, best"""


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest positive feature contributions to each planned flight's score."""
    return timetable.explain_risk(
        fit(read_train(spark, data_dir)), read_table(spark, data_dir, "planned_flights")
    )


SCORE_EXPLANATIONS_SQL = f"""
WITH {sql.MODEL_CTES}, {sql.PLANNED_CTE}
SELECT plan_id, row_number() OVER (PARTITION BY plan_id ORDER BY round(contribution, 9) DESC, name)::INT AS place,
       name[6:] AS feature, contribution
FROM planned UNPIVOT (contribution FOR name IN (COLUMNS('^from_')))
WHERE contribution > 1e-9 QUALIFY place <= 3"""


def riskiest_planned_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three planned departures with the highest delay risk per airport and day."""
    return timetable.top_risk_departures(
        fit(read_train(spark, data_dir)), read_table(spark, data_dir, "planned_flights")
    )


RISKIEST_PLANNED_DEPARTURES_SQL = f"""
WITH {sql.MODEL_CTES}, {sql.PLANNED_CTE}
SELECT origin, fl_date,
       row_number() OVER (PARTITION BY origin, fl_date ORDER BY round(score * 1e6) DESC, plan_id)::INT AS place,
       plan_id, airline_code, dest, crs_dep_time, score
FROM planned WHERE origin IS NOT NULL AND fl_date IS NOT NULL QUALIFY place <= 3"""


def expected_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of delayed departures per airport for each day of the timetable."""
    model = fit_and_calibrate(read_examples(spark, data_dir))
    return timetable.expected_delays(
        model, read_table(spark, data_dir, "planned_flights")
    )


def unseen_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature, count planned flights whose key is unseen or rare in the training set."""
    return key_coverage(
        read_train(spark, data_dir),
        add_features(read_table(spark, data_dir, "planned_flights")),
    )


UNSEEN_KEY_COVERAGE_SQL = f"WITH {sql.EXAMPLES_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) FILTER (has_null) AS null_rows,
           count(*) FILTER (NOT has_null AND n IS NULL) AS unseen_rows, count(*) FILTER (n < 50) AS thin_rows,
           count(*) FILTER (n >= 50) AS solid_rows,
           count(DISTINCT ({", ".join(keys)})) FILTER (NOT has_null AND n IS NULL) AS unseen_keys
    FROM (SELECT *, {" OR ".join(f"{key} IS NULL" for key in keys)} AS has_null
          FROM ({sql.with_features("planned_flights")}))
    LEFT JOIN (SELECT {", ".join(keys)}, count(*) AS n FROM train GROUP BY ALL) USING ({", ".join(keys)})"""
    for name, keys in FEATURES.items()
)
