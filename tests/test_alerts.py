import random
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from itertools import count, product

import pytest
from pyspark.sql import functions as F

from pushback.model.features import add_features
from pushback.model.log_odds import Calibration, fit
from pushback.operators.cleaning import clean
from pushback.streaming.alerts import (
    DEFAULT_RULE,
    AlertRule,
    airport_alerts,
    start_alerts,
)
from tests.rows import corrected, flights, messages, values

# At AAA, two delays in two flights have a probability of 0.011, which triggers an alert under this rule.
RULE = AlertRule(false_alarm_rate=0.02)

_message_ids = count(1)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model that predicts a delay rate of about 10% at AAA and 90% at SLOW."""
    delayed = {"dep_delay": 60}
    slow_origin = {"origin": "SLOW"}
    train_df = flights(
        spark, *[delayed, *[{}] * 9, slow_origin, *[delayed | slow_origin] * 9] * 10
    )
    return replace(
        fit(add_features(clean(train_df)), {"origin": ["origin"]}, strength=1),
        calibration=Calibration(),
    )


def report(flight_id, hour, **overrides):
    """Build a feed message, received at half past `hour`, for a flight that just departed late."""
    received_at = datetime(2024, 3, 1, hour, 30, tzinfo=timezone.utc)
    message = {
        "message_id": next(_message_ids),
        "flight_id": flight_id,
        "received_at": received_at,
    }
    return {
        **message,
        "crs_dep_time": hour * 100,
        "dep_delay": 25,
        "arr_delay": None,
        **overrides,
    }


def collect_alert_timeline(alerts_df):
    hour = F.expr("unix_seconds(assessed_at) div 3600 % 24")
    return sorted(values(alerts_df.select(hour, "origin", "status", "delayed_flights")))


def test_alert_is_raised_at_next_step_and_cleared_when_delays_leave_window(
    spark, model
):
    anomalous_delays = [report(1, 9), report(2, 9)]
    typical_delays = [report(flight_id, 9, origin="SLOW") for flight_id in (3, 4, 5)]
    assert collect_alert_timeline(
        airport_alerts(messages(spark, *anomalous_delays, *typical_delays), model, RULE)
    ) == [
        (10, "AAA", "raised", 2),
        (11, "AAA", "ongoing", 2),
        (12, "AAA", "ongoing", 2),
        (13, "AAA", "cleared", 0),
    ]


@pytest.mark.parametrize(
    "change", [{"dep_delay": 0}, {"withdrawn": True, "origin": None}, {"origin": "BBB"}]
)
def test_correction_clears_alert(spark, model, change):
    feed_df = messages(
        spark, report(1, 9), report(2, 9), report(2, 10, revision=2, **change)
    )
    assert collect_alert_timeline(airport_alerts(feed_df, model, RULE)) == [
        (10, "AAA", "raised", 2),
        (11, "AAA", "cleared", 1),
    ]


def test_duplicate_and_historical_messages_raise_no_alerts(spark, model):
    same_flight_messages = [report(1, 9)] * 3 + [report(1, 10, revision=2)]
    historical_messages = [
        report(flight_id, 9, fl_date=date(2024, 1, 1)) for flight_id in (2, 3, 4)
    ]
    assert airport_alerts(
        messages(spark, *same_flight_messages, *historical_messages), model, RULE
    ).isEmpty()


def test_alerts_match_hourly_reference_on_random_feed(spark, model):
    rng = random.Random(7)
    feed = [
        report(
            rng.randrange(150),
            rng.randrange(18),
            revision=rng.randint(1, 3),
            origin=rng.choice(["AAA", "AAA", "SLOW", "NEW", None]),
            dep_delay=rng.choice([0, 0, 15, 25, 25, None]),
            withdrawn=rng.random() < 0.1,
        )
        for _ in range(400)
    ]
    predicted_rates = {"AAA": 10.5 / 101, "SLOW": 90.5 / 101, "NEW": 0.5}
    expected, alerting_origins = [], set()
    for hour, (origin, predicted_rate) in product(range(24), predicted_rates.items()):
        latest_records = corrected(
            [], [message for message in feed if message["received_at"].hour < hour]
        )
        window_rows = [
            row for row in latest_records if row["received_at"].hour >= hour - 3
        ]
        delay_flags = [
            row["dep_delay"] > 15
            for row in window_rows
            if row["origin"] == origin and row["dep_delay"] is not None
        ]
        n_delayed, n_on_time, observed_rate = (
            sum(delay_flags),
            len(delay_flags) - sum(delay_flags),
            sum(delay_flags) / max(len(delay_flags), 1),
        )
        model_likelihood, max_likelihood = (
            rate**n_delayed * (1 - rate) ** n_on_time
            for rate in (predicted_rate, observed_rate)
        )
        if (
            observed_rate > predicted_rate
            and model_likelihood <= RULE.false_alarm_rate * max_likelihood
        ):
            expected.append(
                (
                    hour,
                    origin,
                    "ongoing" if origin in alerting_origins else "raised",
                    sum(delay_flags),
                )
            )
            alerting_origins.add(origin)
        elif origin in alerting_origins:
            expected.append((hour, origin, "cleared", sum(delay_flags)))
            alerting_origins.remove(origin)

    assert {status for _, _, status, _ in expected} == {"raised", "ongoing", "cleared"}
    assert collect_alert_timeline(
        airport_alerts(messages(spark, *feed, *feed[:30]), model, RULE)
    ) == sorted(expected)


def test_delays_sampled_from_model_stay_within_false_alarm_rate(spark, model):
    rng, feed, n_days = random.Random(3), [], 3000
    for day in (date(2020, 1, 1) + timedelta(offset) for offset in range(n_days)):
        time_fields = {
            "fl_date": day,
            "received_at": datetime(
                day.year, day.month, day.day, 9, 30, tzinfo=timezone.utc
            ),
        }
        for _ in range(rng.randint(2, 6)):
            feed.append(
                report(
                    len(feed),
                    9,
                    dep_delay=25 * (rng.random() < 10.5 / 101),
                    **time_fields
                )
            )
    raised_df = airport_alerts(messages(spark, *feed), model).filter(
        "status = 'raised'"
    )
    assert raised_df.count() <= DEFAULT_RULE.false_alarm_rate * n_days
