"""Data quality audits of the raw flights and the status feed, and the flight repair job."""

from pyspark.sql import DataFrame, SparkSession

from pushback.jobs import repair
from pushback.operators import feed, quality
from pushback.plans import shared_sql as sql
from pushback.schema import FLIGHT_COLUMNS
from pushback.sources import files
from pushback.sources.lake import Lake
from pushback.sources.tables import read_table


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the raw and clean layers and in each split and month, for reconciling job outputs."""
    return quality.count_rows_by_stage(read_table(spark, data_dir, "flights"))


STAGE_COUNTS_SQL = f"""
WITH {sql.EXAMPLES_CTES}
SELECT 'raw' AS stage, count(*) AS row_count FROM flights
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT name, (SELECT count(*) FROM examples WHERE split = name)
          FROM unnest(['train', 'validation', 'test']) t(name)
UNION ALL SELECT 'month_' || m, (SELECT count(*) FROM examples WHERE fl_month = m) FROM range(1, 13) t(m)"""


def dropped_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by cleaning, and how many are cancellations or diversions."""
    return quality.audit_dropped_flights(read_table(spark, data_dir, "flights"))


DROPPED_FLIGHT_AUDIT_SQL = """
SELECT airline_code,
       concat_ws(',', if(dep_delay IS NULL, 'dep_delay', NULL), if(arr_delay IS NULL, 'arr_delay', NULL),
                 if(origin IS NULL, 'origin', NULL), if(dest IS NULL, 'dest', NULL),
                 if(airline_code IS NULL, 'airline_code', NULL)) AS missing,
       count(*) AS dropped_rows, count(*) FILTER (cancelled) AS cancelled_rows,
       count(*) FILTER (diverted) AS diverted_rows,
       count(*) - count(*) FILTER (cancelled OR diverted) AS unexplained_rows
FROM flights WHERE missing != '' GROUP BY 1, 2"""


def airline_disruption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's delay rate, plus a disruption rate that also counts cancellations and diversions."""
    return quality.compute_disruption_rates(read_table(spark, data_dir, "flights"))


AIRLINE_DISRUPTION_RATES_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT airline_code, scheduled_flights, coalesce(n, 0) AS clean_flights, coalesce(d, 0) AS delayed_flights,
       disrupted_flights, 100 * d / n AS delay_rate, 100 * disrupted_flights / scheduled_flights AS disruption_rate
FROM (SELECT airline_code, count(*) AS scheduled_flights,
             count(*) FILTER (dep_delay > 15 OR cancelled OR diverted) AS disrupted_flights
      FROM flights WHERE airline_code IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT airline_code, count(*) AS n, sum(is_delayed)::BIGINT AS d FROM clean GROUP BY 1)
USING (airline_code)"""


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with invalid values or unknown codes, which cleaning does not filter out."""
    return quality.find_rule_violations(
        *(
            read_table(spark, data_dir, name)
            for name in ("flights", "airlines", "airports")
        )
    )


FLIGHT_RULE_VIOLATIONS_SQL = """
WITH checked AS (SELECT *, list_value(*COLUMNS('^delay_due_')) AS causes FROM flights)
SELECT flight_id, 'bad_time' AS rule FROM checked
WHERE crs_dep_time < 0 OR crs_dep_time > 2400 OR crs_dep_time % 100 > 59
UNION SELECT flight_id, 'bad_distance' FROM checked WHERE distance <= 0
UNION SELECT flight_id, 'same_airport' FROM checked WHERE origin = dest
UNION SELECT flight_id, 'negative_cause' FROM checked WHERE list_min(causes) < 0
UNION SELECT flight_id, 'cause_sum' FROM checked WHERE arr_delay >= 15 AND coalesce(list_sum(causes), 0) != arr_delay
UNION SELECT flight_id, 'unknown_airline' FROM checked ANTI JOIN airlines USING (airline_code)
WHERE airline_code IS NOT NULL
UNION SELECT flight_id, 'unknown_airport'
FROM (SELECT flight_id, unnest([origin, dest]) AS airport_code FROM checked) ANTI JOIN airports USING (airport_code)
WHERE airport_code IS NOT NULL"""


def repeated_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flights, which are double-counted in every report."""
    return quality.find_duplicate_flights(read_table(spark, data_dir, "flights"))


REPEATED_FLIGHT_AUDIT_SQL = """
SELECT fl_date, airline_code, fl_number, origin, count(*) AS row_count, count(DISTINCT flight_id) AS record_count,
       min(flight_id) AS first_flight_id, count(DISTINCT [dep_delay, arr_delay]) > 1 AS conflicting
FROM flights WHERE fl_date IS NOT NULL AND airline_code IS NOT NULL AND fl_number IS NOT NULL AND origin IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw flight columns by year: null counts, distinct counts and value ranges."""
    return quality.profile_columns(read_table(spark, data_dir, "flights"))


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT year(fl_date)::INT AS fl_year, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           min({name if dtype in ("int", "double") else "NULL"})::DOUBLE AS min_value,
           max({name if dtype in ("int", "double") else "NULL"})::DOUBLE AS max_value
    FROM flights GROUP BY 1""" for name, dtype in FLIGHT_COLUMNS.items())


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure departure reporting latency per airline, to tune how long live alerts wait for late data."""
    return feed.compute_feed_latency(
        read_table(spark, data_dir, "flight_feed"),
        read_table(spark, data_dir, "flights"),
    )


FEED_LATENCY_SQL = f"""
WITH first_reports AS (
    SELECT airline_code, floor(epoch(received_at) / 60) - epoch({sql.SCHEDULED_AT}) / 60 - dep_delay AS minutes
    FROM flight_feed ANTI JOIN flights USING (flight_id)
    WHERE withdrawn IS NOT TRUE AND dep_delay IS NOT NULL AND {sql.HAS_SCHEDULE}
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_at, message_id) = 1)
SELECT airline_code, count(*) AS total_flights, {sql.percentiles("minutes")} FROM first_reports GROUP BY 1"""


def flight_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flights, repair malformed codes, invalid times and missing distances, and save the result."""
    lookup_tables = (
        read_table(spark, data_dir, name) for name in ("airlines", "airports")
    )
    repaired = repair.run(
        Lake.scratch(spark), files.join(data_dir, "flights.parquet"), *lookup_tables
    )
    schedule_columns = (
        "fl_date",
        "airline_code",
        "fl_number",
        "origin",
        "dest",
        "crs_dep_time",
    )
    return repaired.select(
        "flight_id",
        *schedule_columns,
        "dep_delay",
        "arr_delay",
        "distance",
        "repaired",
        "source_rows",
    )


def _normalize_code_sql(column: str, lookup: str) -> str:
    normalized = sql.ascii_upper(f"trim({column}, ' ')")
    return f"if({column} NOT IN (SELECT {lookup}) AND {normalized} IN (SELECT {lookup}), {normalized}, {column}) AS {column}"


FLIGHT_REPAIR_JOB_SQL = f"""
WITH mended AS (
    SELECT * REPLACE ({_normalize_code_sql("airline_code", "airline_code FROM airlines")},
                      {_normalize_code_sql("origin", "airport_code FROM airports")},
                      {_normalize_code_sql("dest", "airport_code FROM airports")},
                      if(crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60, crs_dep_time, NULL)
                          AS crs_dep_time),
           (f.airline_code, f.origin, f.dest, f.crs_dep_time, f.distance) AS reported
    FROM (SELECT *, count(*) AS copies FROM flights GROUP BY ALL) f),
remaining AS (
    SELECT *, (sum(copies) OVER flight)::BIGINT AS source_rows FROM mended
    WINDOW flight AS (PARTITION BY fl_date, airline_code, fl_number, origin,
                                   if(fl_date || airline_code || fl_number || origin IS NULL, flight_id, NULL))
    QUALIFY flight_id = max(flight_id) OVER flight),
usual AS (
    SELECT origin, dest, distance AS miles FROM remaining WHERE distance > 0 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY count(*) DESC, distance) = 1)
SELECT flight_id, fl_date, airline_code, fl_number, origin, dest, crs_dep_time, dep_delay, arr_delay, distance,
       (airline_code, origin, dest, crs_dep_time, distance) IS DISTINCT FROM reported AS repaired, source_rows
FROM (SELECT * REPLACE (if(distance > 0, distance, miles) AS distance)
      FROM remaining LEFT JOIN usual USING (origin, dest))"""
