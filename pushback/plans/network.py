"""Performance analyses for airlines, routes, airports and aircraft."""

from pyspark.sql import DataFrame, SparkSession

from pushback.model.effects import adjusted_delays
from pushback.model.features import add_features
from pushback.model.seasons import cluster_routes
from pushback.operators import breakdowns, chains, connections, trends
from pushback.plans import shared_sql as sql
from pushback.plans.inputs import read_clean
from pushback.sources.tables import read_table


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by delay rate in each calendar month, with a year-over-year comparison."""
    return breakdowns.airline_scorecard(
        read_clean(spark, data_dir), read_table(spark, data_dir, "airlines")
    )


AIRLINE_MONTHLY_SCORECARD_SQL = f"""
WITH {sql.CLEAN_CTE},
months AS (
    SELECT airline_code, date_trunc('month', fl_date)::DATE AS month_start, airline_name, count(*) AS total_flights,
           avg(dep_delay) AS avg_dep_delay, sum(is_delayed) / count(*) * 100 AS delay_rate
    FROM clean LEFT JOIN airlines USING (airline_code) WHERE fl_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.*, rank() OVER (PARTITION BY m.month_start ORDER BY m.delay_rate)::INT AS place,
       e.delay_rate AS prior_year_rate
FROM months m
LEFT JOIN months e ON e.airline_code = m.airline_code AND e.month_start + INTERVAL 1 YEAR = m.month_start"""


def delay_rollup_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay metrics by region, airport and airline, including a grand total."""
    return breakdowns.region_rollup(
        read_clean(spark, data_dir), read_table(spark, data_dir, "airports")
    )


DELAY_ROLLUP_BY_REGION_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT CASE grouping(region_name, origin, airline_code)
           WHEN 7 THEN 'all' WHEN 3 THEN 'region' WHEN 1 THEN 'airport' ELSE 'airline' END AS level,
       region_name, origin, airline_code, count(*) AS total_flights, sum(is_delayed)::BIGINT AS delayed_flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM clean LEFT JOIN airports ON origin = airport_code
GROUP BY ROLLUP (region_name, origin, airline_code) HAVING count(*) > 0"""


def cause_minutes_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes by airline and cause, and compare first-cause with largest-cause attribution."""
    return breakdowns.cause_minutes(read_clean(spark, data_dir))


CAUSE_MINUTES_BY_AIRLINE_SQL = f"""
WITH {sql.CLEAN_CTE},
itemized AS (SELECT airline_code, delay_cause, list_value(*COLUMNS('^delay_due_')) AS due FROM clean)
SELECT airline_code, cause, count(*) AS involved_flights, sum(due[i]) AS minutes,
       sum(due[i]) / sum(sum(due[i])) OVER (PARTITION BY airline_code) AS minute_share,
       count(*) FILTER (cause = delay_cause) AS first_flights,
       count(*) FILTER (i = list_position(due, list_max(due))) AS largest_flights
FROM itemized
JOIN (VALUES (1, 'Carrier'), (2, 'Weather'), (3, 'NAS'), (4, 'Security'), (5, 'Late Aircraft')) t(i, cause)
  ON due[i] > 0
GROUP BY 1, 2"""


def route_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines on each route by delay rate, smoothed to reduce small-sample noise."""
    return breakdowns.rank_airlines_on_routes(read_clean(spark, data_dir))


ROUTE_AIRLINE_RANKING_SQL = f"""
WITH {sql.CLEAN_CTE},
routes AS (SELECT origin, dest, sum(is_delayed) / count(*) AS p FROM clean GROUP BY 1, 2),
rates AS (
    SELECT origin, dest, airline_code, count(*) AS total_flights, sum(is_delayed)::BIGINT AS delayed_flights,
           (delayed_flights + 50 * any_value(p)) / (total_flights + 50) AS smoothed_rate
    FROM clean JOIN routes USING (origin, dest) GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (
    PARTITION BY origin, dest ORDER BY round(smoothed_rate, 9), total_flights DESC, airline_code)::INT AS place
FROM rates"""


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay percentiles per route and per origin, since means hide the distribution."""
    return breakdowns.delay_percentiles(read_clean(spark, data_dir))


ROUTE_DELAY_PERCENTILES_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT if(dest IS NULL, 'origin', 'route') AS level, origin, dest, count(*) AS total_flights,
       {sql.percentiles("dep_delay")}
FROM clean GROUP BY GROUPING SETS ((origin, dest), (origin))"""


def route_trailing_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 28-day delay metrics for each route and flight date."""
    return trends.compute_route_trailing_rates(read_clean(spark, data_dir))


ROUTE_TRAILING_DELAY_RATE_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT DISTINCT origin, dest, fl_date, count(*) OVER (PARTITION BY origin, dest, fl_date) AS day_flights,
       count(*) OVER period AS period_flights, avg(dep_delay) OVER period AS period_avg_delay,
       100 * avg(is_delayed) OVER period AS period_delay_rate
FROM clean WHERE fl_date IS NOT NULL
WINDOW period AS (PARTITION BY origin, dest ORDER BY fl_date RANGE INTERVAL 27 DAYS PRECEDING)"""


def origin_recent_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure counts and delays at each flight's origin over the preceding two hours."""
    return trends.compute_recent_origin_delays(read_clean(spark, data_dir))


ORIGIN_RECENT_DELAYS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT flight_id, count(*) OVER recent AS recent_flights,
       coalesce(sum(is_delayed) OVER recent, 0)::BIGINT AS recent_delayed,
       avg(dep_delay) OVER recent AS recent_avg_delay
FROM clean WHERE {sql.HAS_SCHEDULE}
WINDOW recent AS (PARTITION BY origin ORDER BY {sql.SCHEDULED_AT}
                  RANGE BETWEEN INTERVAL 120 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING)"""


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days when an airport's departure delay rate was at least twice its overall rate."""
    return trends.find_disruption_streaks(read_clean(spark, data_dir))


AIRPORT_DISRUPTION_SPELLS_SQL = f"""
WITH {sql.CLEAN_CTE},
bad_days AS (
    FROM (SELECT origin, fl_date, count(*) AS n, sum(is_delayed) AS d, count(*) FILTER (delay_due_weather > 0) AS w
          FROM clean WHERE fl_date IS NOT NULL GROUP BY 1, 2)
    QUALIFY d > 0 AND d * sum(n) OVER (PARTITION BY origin) >= 2 * n * sum(d) OVER (PARTITION BY origin)),
starts AS (
    SELECT origin, fl_date AS first_date
    FROM bad_days b ANTI JOIN bad_days eve ON eve.origin = b.origin AND eve.fl_date = b.fl_date - 1)
SELECT b.origin, first_date, max(fl_date) AS last_date, count(*)::INT AS day_count, sum(n)::BIGINT AS total_flights,
       sum(d)::BIGINT AS delayed_flights, sum(w)::BIGINT AS weather_flights
FROM bad_days b ASOF JOIN starts s ON b.origin = s.origin AND fl_date >= first_date GROUP BY 1, 2"""


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays back to their root flight and root cause."""
    return chains.find_delay_chains(read_clean(spark, data_dir))


KNOCK_ON_DELAY_CHAINS_SQL = f"""
WITH {sql.CLEAN_CTE},
legs AS (
    SELECT *, if(delay_due_late_aircraft > 0 AND origin = lag(dest) OVER duty AND lag(arr_delay) OVER duty > 0,
                 lag(flight_id) OVER duty, NULL) AS continued_id
    FROM (SELECT DISTINCT * FROM clean WHERE tail_num IS NOT NULL AND fl_date IS NOT NULL AND crs_dep_time IS NOT NULL)
    WINDOW duty AS (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, flight_id)),
followers AS (
    SELECT last_value(if(continued_id IS NULL, flight_id, NULL) IGNORE NULLS)
               OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time, flight_id) AS root_flight_id,
           delay_due_late_aircraft AS waited
    FROM legs QUALIFY continued_id IS NOT NULL)
SELECT root_flight_id, airline_code, delay_cause AS root_cause, count(*) AS later_flights,
       sum(waited) AS knock_on_minutes
FROM followers JOIN legs ON flight_id = root_flight_id GROUP BY 1, 2, 3"""


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and adjusted mean delay by airline, airport and hour, each controlling for the other two."""
    return adjusted_delays(add_features(read_clean(spark, data_dir)))


def route_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into six clusters by their delay risk over the year, for seasonal planning."""
    return cluster_routes(read_clean(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connection outcomes by airport, airline and scheduled layover to identify safe layover durations."""
    return connections.compute_connection_outcomes(
        read_table(spark, data_dir, "flights")
    )


MISSED_CONNECTIONS_SQL = f"""
WITH legs AS (
    SELECT DISTINCT *, epoch({sql.SCHEDULED_AT}) / 60 AS minute FROM flights
    WHERE {sql.HAS_SCHEDULE} AND airline_code IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL),
arrivals AS (
    SELECT *, floor((minute + crs_elapsed_time) / 180) + unnest([0, 1]) AS period FROM legs WHERE crs_elapsed_time > 0),
changes AS (
    SELECT a.dest AS airport, a.airline_code, d.minute - a.minute - a.crs_elapsed_time AS layover,
           CASE WHEN a.cancelled OR d.cancelled OR a.diverted THEN 'broken'
                WHEN a.arr_delay IS NULL OR d.dep_delay IS NULL THEN 'unmeasured'
                WHEN layover + d.dep_delay - a.arr_delay < 30 THEN 'missed' ELSE 'made' END AS outcome
    FROM arrivals a JOIN legs d
      ON d.airline_code = a.airline_code AND d.origin = a.dest AND floor(d.minute / 180) = a.period
    WHERE d.dest != a.origin AND layover BETWEEN 30 AND 179)
SELECT airport, airline_code, (floor(layover / 30) * 30)::INT AS layover_from, count(*) AS connections,
       count(*) FILTER (outcome = 'broken') AS broken, count(*) FILTER (outcome = 'unmeasured') AS unmeasured,
       count(*) FILTER (outcome = 'missed') AS missed, count(*) FILTER (outcome = 'made') AS made
FROM changes GROUP BY 1, 2, 3"""
