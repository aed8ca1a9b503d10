"""DuckDB SQL fragments shared by the queries' SQL definitions."""

from string import ascii_lowercase, ascii_uppercase

from pushback.model.features import FEATURES
from pushback.schema import FLIGHT_COLUMNS

FLIGHT_COLUMN_LIST = ", ".join(FLIGHT_COLUMNS)
KEY_COLUMNS = (
    "airline_code",
    "origin",
    "dest",
    "dep_hour",
    "fl_month",
    "fl_dow",
    "dist_bucket",
)
KEY_LIST = ", ".join(KEY_COLUMNS)

SCHEDULED_AT = "fl_date + INTERVAL (crs_dep_time // 100) HOUR + INTERVAL (crs_dep_time % 100) MINUTE"
HAS_SCHEDULE = "fl_date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60"

CONFUSION_COUNTS = """
    count(*) FILTER (is_delayed = 1 AND score > threshold) AS tp,
    count(*) FILTER (is_delayed = 0 AND score > threshold) AS fp,
    count(*) FILTER (is_delayed = 1 AND score <= threshold) AS fn,
    count(*) FILTER (is_delayed = 0 AND score <= threshold) AS tn"""


def round_two_decimals(expr: str) -> str:
    """Build SQL that rounds the decimal representation of `expr`, since DuckDB otherwise rounds the binary value."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def ascii_upper(expr: str) -> str:
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def percentiles(expr: str) -> str:
    return ", ".join(
        f"list_sort(list({expr}))[({p} * count(*) + 99) // 100] AS p{p}"
        for p in (50, 90, 99)
    )


MEAN_DEP = round_two_decimals("avg(dep_delay)")
MEAN_ARR = round_two_decimals("avg(arr_delay)")
DELAY_RATE = round_two_decimals("sum(is_delayed) / count(*) * 100")


def select_clean(source: str) -> str:
    return f"""
    SELECT *, (dep_delay > 15)::INT AS is_delayed,
           CASE WHEN delay_due_carrier > 0 THEN 'Carrier' WHEN delay_due_weather > 0 THEN 'Weather'
                WHEN delay_due_nas > 0 THEN 'NAS' WHEN delay_due_security > 0 THEN 'Security'
                WHEN delay_due_late_aircraft > 0 THEN 'Late Aircraft' ELSE 'No Delay' END AS delay_cause
    FROM {source}
    WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND airline_code IS NOT NULL"""


def with_features(source: str) -> str:
    return f"""
    SELECT *, trunc(crs_dep_time / 100)::INT AS dep_hour, month(fl_date)::INT AS fl_month,
           (dayofweek(fl_date) + 1)::INT AS fl_dow, trunc((distance - 1) / 500)::INT AS dist_bucket
    FROM {source}"""


def with_split(source: str) -> str:
    return f"""
    SELECT *, (('0x' || md5('42:' || flight_id)[:8])::BIGINT % 10000)::INT AS bucket,
           CASE WHEN bucket < 7000 THEN 'train' WHEN bucket < 8500 THEN 'validation' ELSE 'test' END AS split
    FROM ({with_features(source)})"""


def explode_features(source: str, columns: str) -> str:
    """Build SQL that repeats each `source` row per feature, keeping `columns` and nulling unused key columns."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, "
        + ", ".join(
            column if column in keys else f"NULL AS {column}" for column in KEY_COLUMNS
        )
        + f", {columns} FROM {source}"
        for name, keys in FEATURES.items()
    )


def fit_weights(source: str, smoothing_strength: int = 50) -> str:
    """Build SQL that fits the model on `source`, returning counts and weights per feature key."""
    return f"""
    SELECT * EXCLUDE (q), ln(q / (1 - q)) AS weight
    FROM (SELECT feature, {KEY_LIST}, count(*) AS flights, sum(is_delayed)::BIGINT AS delayed_flights,
                 (sum(is_delayed) + {smoothing_strength} * (SELECT sum(is_delayed) / count(*) FROM {source}))
                     / (count(*) + {smoothing_strength}) AS q
          FROM ({explode_features(source, "is_delayed")}) GROUP BY feature, {KEY_LIST})"""


def with_scores(
    source: str,
    weights: str = "weights",
    prior: str = "prior",
    by: tuple[str, ...] = (),
) -> str:
    """Build SQL that adds `from_<feature>` contributions and `score` to `source`, using one model per `by` group."""
    contributions = ", ".join(
        f"w_{name}.weight - prior_lo AS from_{name}" for name in FEATURES
    )
    contribution_sum = " + ".join(f"coalesce(from_{name}, 0)" for name in FEATURES)
    prior_join_condition = "".join(f" AND p.{column} = s.{column}" for column in by)
    weight_joins = " ".join(
        f"LEFT JOIN (FROM {weights} WHERE feature = '{name}') w_{name} ON "
        + " AND ".join(f"w_{name}.{column} = s.{column}" for column in (*by, *keys))
        for name, keys in FEATURES.items()
    )
    return f"""
    SELECT s.*, prior_lo, {contributions}, prior_lo + {contribution_sum} AS score
    FROM {source} s JOIN {prior} p ON true {prior_join_condition} {weight_joins}"""


def ranking_metrics(source: str, by: str) -> str:
    """Build SQL for counts, log loss and AUC per `by` group; AUC uses the rank sum of the delayed flights."""
    return f"""
    SELECT {by}, count(*) AS flights, sum(is_delayed)::BIGINT AS delayed_flights,
           (sum(is_delayed * mid_rank) - delayed_flights * (delayed_flights + 1) / 2)
               / nullif(delayed_flights * (count(*) - delayed_flights), 0) AS auc,
           avg(ln(1 + exp(if(is_delayed = 1, -score, score)))) AS log_loss
    FROM (SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS mid_rank FROM {source}
          WINDOW ranked AS (PARTITION BY {by} ORDER BY round(score * 1e6)))
    GROUP BY {by}"""


def month_summary(source: str) -> str:
    return f"""
    SELECT month(fl_date)::INT AS month, {MEAN_DEP} AS avg_dep_delay, {MEAN_ARR} AS avg_arr_delay,
           count(*) AS total_flights
    FROM {source} WHERE fl_date IS NOT NULL GROUP BY 1"""


def route_report(source: str) -> str:
    return f"SELECT origin, dest, {MEAN_DEP} AS avg_delay_min, count(*) AS total_flights FROM {source} GROUP BY 1, 2"


# Common table expressions. From CLEAN_CTE to TUNED_CTES, each includes the ones before it.
CLEAN_CTE = f"clean AS ({select_clean('flights')})"

EXAMPLES_CTES = f"""{CLEAN_CTE},
examples AS ({with_split("clean")}),
train AS (FROM examples WHERE split = 'train')"""

MODEL_CTES = f"""{EXAMPLES_CTES},
prior AS (SELECT count(*) AS train_rows, sum(is_delayed)::BIGINT AS delayed_rows,
                 delayed_rows / train_rows AS global_p, ln(global_p / (1 - global_p)) AS prior_lo FROM train),
weights AS MATERIALIZED ({fit_weights("train")}),
scores AS MATERIALIZED ({with_scores("examples")}),
validation AS (FROM scores WHERE split = 'validation'),
test AS (FROM scores WHERE split = 'test')"""

TUNED_CTES = f"""{MODEL_CTES},
candidates AS (
    SELECT i::INT AS candidate, score AS threshold
    FROM (SELECT score, row_number() OVER (ORDER BY score) AS place FROM validation)
    JOIN range(1, 40) t(i) ON place = (i * (SELECT count(*) FROM validation) + 39) // 40),
sweep AS (
    SELECT *, {safe_divide("tp + tn", "tp + fp + fn + tn")} AS accuracy, {safe_divide("tp", "tp + fp")} AS "precision",
           {safe_divide("tp", "tp + fn")} AS recall, {safe_divide('2 * "precision" * recall', '"precision" + recall')} AS f1,
           if(tp + fn > 0 AND tn + fp > 0, (recall + tn / (tn + fp)) / 2, 0) AS balanced_accuracy
    FROM (SELECT candidate, threshold, {CONFUSION_COUNTS} FROM candidates, validation GROUP BY 1, 2)),
best AS (
    SELECT max(candidate) AS candidate, coalesce(max(threshold), 0) AS threshold,
           coalesce(max(balanced_accuracy), 0) AS balanced_accuracy
    FROM (FROM sweep WHERE balanced_accuracy > 0 ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, candidate LIMIT 1)),
predictions AS (SELECT test.*, threshold, (score > threshold)::INT AS predicted_delay FROM test, best)"""

# Requires MODEL_CTES.
PLANNED_CTE = f"""planned AS ({with_scores(f"({with_features('planned_flights')})")})"""

FEED_CTES = f"""
current_records AS (
    FROM (FROM flight_feed
          QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY revision DESC, message_id DESC) = 1)
    WHERE withdrawn IS NOT TRUE),
clean_feed AS ({select_clean("current_records")})"""

MERGED_CTES = f"""{CLEAN_CTE}, {FEED_CTES},
merged AS (
    SELECT flight_id, {FLIGHT_COLUMN_LIST}, is_delayed, delay_cause, NULL::INT AS revision
    FROM clean ANTI JOIN flight_feed USING (flight_id)
    UNION ALL SELECT flight_id, {FLIGHT_COLUMN_LIST}, is_delayed, delay_cause, revision FROM clean_feed)"""
