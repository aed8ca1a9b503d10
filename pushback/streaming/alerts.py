"""Airport alerts, raised while recent flights are delayed far more often than the model expects.

At the end of every step, each airport is evaluated on the flights reported in the lookback window. Each flight
counts once, using its highest-precedence message as of that step. The model treats delays as independent Bernoulli
trials with known probabilities, which gives a tail bound on the delay count that holds for any sample size.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pushback.functions.flight import report_lag_minutes
from pushback.model.features import add_features
from pushback.model.log_odds import DelayModel
from pushback.model.store import load_fixed_model
from pushback.operators.cleaning import label_delayed
from pushback.operators.feed import PRECEDENCE_COLUMNS
from pushback.operators.grouping import sum_by
from pushback.sources.lake import Dataset, Lake
from pushback.sources.table_set import TableSet
from pushback.streaming.arrivals import FileStreamSource

logger = logging.getLogger(__name__)

ALERTS = Dataset("live", "airport_alerts")

_REPORTS = "recent_reports"
_FINAL = "final"
_OPEN = "open"


@dataclass(frozen=True)
class AlertRule:
    """Threshold, window and late-data settings for airport alerts.

    step_minutes: interval between evaluations.
    lookback_steps: length of the lookback window, in steps.
    wait_minutes: allowed lateness, during which out-of-order messages can still change an evaluation.
    report_age_minutes: messages received more than this long after departure are stale and are not counted.
    false_alarm_rate: maximum probability that an evaluation triggers an alert when delays follow the model.
    time_zone: time zone of the scheduled dates and times.
    """

    step_minutes: int = 60
    lookback_steps: int = 3
    wait_minutes: int = 15
    report_age_minutes: int = 12 * 60
    false_alarm_rate: float = 0.005
    time_zone: str = "UTC"


DEFAULT_RULE = AlertRule()


def _build_reports(
    messages_df: DataFrame, model: DelayModel, rule: AlertRule
) -> DataFrame:
    """Convert each message to a `report` struct for the next `step`. `origin` is null if it is withdrawn or stale."""
    is_live = F.expr("withdrawn IS NOT TRUE") & (
        F.abs(report_lag_minutes(rule.time_zone)) <= rule.report_age_minutes
    )
    report = F.struct(
        *PRECEDENCE_COLUMNS,
        F.when(is_live, F.col("origin")).alias("origin"),
        "is_delayed",
        model.probability().alias("chance"),
    )
    step = F.expr(f"floor(unix_seconds(received_at) / {60 * rule.step_minutes}) + 1")
    scored_df = model.score(add_features(label_delayed(messages_df)))
    return scored_df.select(
        "flight_id", step.alias("step"), "received_at", report.alias("report")
    )


def _get_latest_reports_per_step(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("flight_id", "step").agg(
        *(F.max(name).alias(name) for name in ("received_at", "report"))
    )


def _assess_airports(reports_df: DataFrame, rule: AlertRule) -> DataFrame:
    """Compute flight counts and a tail bound on the delay count (Hoeffding, 1963) per airport and step.

    A report counts until it expires or is superseded, so one that arrives after a higher-precedence report never
    counts. The step after its last active step is also evaluated, since an alert may clear there.
    """
    precedence_window = Window.partitionBy("flight_id").orderBy(
        F.desc("report"), "step"
    )
    preceding_window = precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals_df = reports_df.withColumn(
        "until",
        F.least(
            F.col("step") + rule.lookback_steps, F.min("step").over(preceding_window)
        ),
    )
    steps_df = intervals_df.filter(
        "until > step AND report.origin IS NOT NULL"
    ).selectExpr("report.*", "until", "explode(sequence(step, until)) AS step")
    measures = {
        "flights": "1",
        "delayed_flights": "is_delayed",
        "expected_delays": "chance",
    }
    active_measures = {
        name: f"if(step < until, {expr}, 0)" for name, expr in measures.items()
    }
    totals_df = sum_by(steps_df, ["origin", "step"], active_measures)
    on_time = "(flights - delayed_flights)"
    log_bound = f"""delayed_flights * ln(expected_delays / delayed_flights)
                    + if({on_time} > 0, {on_time} * ln((flights - expected_delays) / {on_time}), 0)"""
    return totals_df.selectExpr(
        "*",
        f"if(delayed_flights > expected_delays, coalesce(exp({log_bound}), 0), 1) AS p_value",
    )


def _compute_alerts(reports_df: DataFrame, rule: AlertRule) -> DataFrame:
    is_on_alert = F.col("p_value") <= rule.false_alarm_rate
    was_on_alert = F.lag(is_on_alert, default=False).over(
        Window.partitionBy("origin").orderBy("step")
    )
    return (
        _assess_airports(reports_df, rule)
        .withColumns({"is_on_alert": is_on_alert, "was_on_alert": was_on_alert})
        .filter("is_on_alert OR was_on_alert")
        .selectExpr(
            "origin",
            f"timestamp_seconds(step * {60 * rule.step_minutes}) AS assessed_at",
            "CASE WHEN NOT is_on_alert THEN 'cleared' WHEN was_on_alert THEN 'ongoing' ELSE 'raised' END AS status",
            "flights",
            "delayed_flights",
            "expected_delays",
            "p_value",
        )
    )


def airport_alerts(
    messages_df: DataFrame, model: DelayModel, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute alerts in batch mode: one row per airport and step with a 'raised', 'ongoing' or 'cleared' alert."""
    return _compute_alerts(
        _get_latest_reports_per_step(_build_reports(messages_df, model, rule)), rule
    )


def _assess_batch(tables: TableSet, reports_df: DataFrame, rule: AlertRule) -> None:
    """Re-evaluate all open steps and finalize those up to the watermark (latest message time minus `wait_minutes`)."""
    step_seconds = 60 * rule.step_minutes
    watermark = tables.facts.get("final_until", -math.inf)
    if _REPORTS in tables:
        # Live reports for one departure can be up to twice the maximum report age apart, and the earlier one may
        # take precedence.
        retention_seconds = (
            60 * 2 * rule.report_age_minutes + step_seconds * rule.lookback_steps
        )
        is_recent = F.unix_seconds("received_at") >= watermark - retention_seconds
        reports_df = reports_df.unionByName(tables.read(_REPORTS).filter(is_recent))
    recent_df = tables.write(_REPORTS, _get_latest_reports_per_step(reports_df))
    assessed_at = F.unix_seconds("assessed_at")
    alerts_df = tables.write(
        _OPEN, _compute_alerts(recent_df, rule).filter(assessed_at > watermark)
    )

    max_received_at = recent_df.agg(F.unix_seconds(F.max("received_at"))).first()[0]
    if (
        max_received_at is not None
        and (
            new_watermark := (max_received_at - 60 * rule.wait_minutes)
            // step_seconds
            * step_seconds
        )
        > watermark
    ):
        tables.append(_FINAL, alerts_df.filter(assessed_at <= new_watermark))
        tables.facts["final_until"] = new_watermark
    tables.commit()


def start_alerts(
    lake: Lake, arrivals: FileStreamSource, rule: AlertRule = DEFAULT_RULE
) -> list[StreamingQuery]:
    """Evaluate airports after each micro-batch of the status feed, retaining only recent reports. See `read_alerts`."""
    model = load_fixed_model(lake)
    if model.calibration is None:
        logger.warning(
            "The saved model is not calibrated, so its expectations will be overconfident"
        )

    def process_batch(messages_df: DataFrame) -> None:
        _assess_batch(
            lake.table_set(ALERTS), _build_reports(messages_df, model, rule), rule
        )

    return [
        arrivals.for_each_batch(
            lake, ALERTS, arrivals.read(lake.spark, "flight_feed"), process_batch
        )
    ]


def read_alerts(lake: Lake) -> DataFrame:
    """Read the alerts computed so far, with the columns of `airport_alerts` plus an `is_final` flag.

    Non-final rows are provisional and may change as more messages arrive. Including them lets an alert appear as
    soon as the data supports it, and clear on time even if the feed goes idle.
    """
    tables = lake.table_set(ALERTS)
    is_open = F.unix_seconds("assessed_at") > tables.facts.get("final_until", -math.inf)
    alerts_df = tables.read(_OPEN).filter(is_open)
    if _FINAL in tables:
        alerts_df = tables.read(_FINAL).unionByName(alerts_df)
    return alerts_df.withColumn("is_final", ~is_open)
