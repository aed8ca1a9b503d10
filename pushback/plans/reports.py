"""Queries for the clean layer, its month partitions and the delay reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushback.functions.numeric import round_two_decimals
from pushback.jobs import clean_and_report, monthly_extract
from pushback.operators.cleaning import clean
from pushback.operators.feed import current_records
from pushback.operators.reports import BY_ROUTE
from pushback.plans import shared_sql as sql
from pushback.plans.inputs import read_clean, save_and_reload
from pushback.sources.lake import CLEAN_FLIGHTS, Lake
from pushback.sources.tables import read_table


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the clean layer: complete flight records with a delay label and cause."""
    return save_and_reload(CLEAN_FLIGHTS, read_clean(spark, data_dir))


CLEAN_FLIGHTS_SQL = sql.select_clean("flights")


def _save_and_reload_report(name: str, flights: DataFrame) -> DataFrame:
    return save_and_reload(
        clean_and_report.SAVED_REPORTS[name],
        clean_and_report.REPORTS[name].compute(flights),
    )


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure and arrival delay per airline, most delayed first."""
    return _save_and_reload_report("airline", read_clean(spark, data_dir))


DELAY_BY_AIRLINE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT airline_code, {sql.MEAN_DEP} AS avg_dep_delay_min, {sql.MEAN_ARR} AS avg_arr_delay_min,
       count(*) AS total_flights
FROM clean GROUP BY 1"""


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay per route, treating each direction as a separate route."""
    return BY_ROUTE.compute(read_clean(spark, data_dir))


DELAY_BY_ROUTE_SQL = f"WITH {sql.CLEAN_CTE} {sql.route_report('clean')}"


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the highest rounded mean departure delay, with no minimum flight count."""
    return _save_and_reload_report("route", read_clean(spark, data_dir))


TOP_ROUTES_SQL = (
    f"{DELAY_BY_ROUTE_SQL} ORDER BY avg_delay_min DESC, origin, dest LIMIT 10"
)


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delay per month of the year; flights without a date are grouped under a null month."""
    return _save_and_reload_report(
        "month", read_clean(spark, data_dir).withColumn("month", F.month("fl_date"))
    )


DELAY_BY_MONTH_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT month(fl_date)::INT AS month, {sql.MEAN_DEP} AS avg_delay_min, count(*) AS total_flights
FROM clean GROUP BY 1"""


def delay_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flight count and mean departure delay per cause, most frequent first."""
    return _save_and_reload_report("cause", read_clean(spark, data_dir))


DELAY_BY_CAUSE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT delay_cause, count(*) AS total_flights, {sql.MEAN_DEP} AS avg_delay_min FROM clean GROUP BY 1"""


def monthly_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean layer, run the monthly job on it, and return its summary of the month partitions."""
    lake = Lake.scratch(spark)
    lake.write(CLEAN_FLIGHTS, read_clean(spark, data_dir))
    return monthly_extract.run(lake)


MONTHLY_EXTRACT_JOB_SQL = f"WITH {sql.CLEAN_CTE} {sql.month_summary('clean')}"


def month_slice(spark: SparkSession, data_dir: str, month: int = 7) -> DataFrame:
    """Write the clean flights partitioned by month, and read back one partition."""
    lake = Lake.scratch(spark)
    monthly_extract.save_month_folders(lake, read_clean(spark, data_dir))
    return monthly_extract.read_month(lake, month)


MONTH_SLICE_SQL = f"WITH {sql.CLEAN_CTE} FROM clean WHERE month(fl_date) = 7"


def month_folder_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical flights by month, overwrite the partitions the feed covers, and summarize each partition."""
    lake = Lake.scratch(spark)
    records_by_source = {
        "flights": read_table(spark, data_dir, "flights"),
        "flight_feed": current_records(read_table(spark, data_dir, "flight_feed")),
    }
    for source, records in records_by_source.items():
        monthly_extract.save_month_folders(
            lake, clean(records).withColumn("source", F.lit(source))
        )
    return (
        lake.read(monthly_extract.MONTH_FOLDERS)
        .groupBy("month", "source")
        .agg(
            F.count("*").alias("total_flights"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
            round_two_decimals(F.avg("dep_delay")).alias("avg_dep_delay"),
        )
    )


MONTH_FOLDER_RELOAD_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.FEED_CTES},
folders AS (
    SELECT 'flight_feed' AS source, fl_date, dep_delay FROM clean_feed
    UNION ALL
    SELECT 'flights', fl_date, dep_delay
    FROM clean ANTI JOIN clean_feed ON month(clean.fl_date) = month(clean_feed.fl_date))
SELECT month(fl_date)::INT AS month, source, count(*) AS total_flights, min(fl_date) AS first_date,
       max(fl_date) AS last_date, {sql.MEAN_DEP} AS avg_dep_delay
FROM folders WHERE fl_date IS NOT NULL GROUP BY 1, 2"""
