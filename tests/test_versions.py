import random
from datetime import datetime, timedelta, timezone

import pytest

from pushback.jobs import record_history
from pushback.operators.versions import build_version_history, get_records_as_of
from pushback.schema import FLIGHT_COLUMNS
from pushback.settings import HOT_KEY_ROWS
from tests.comparison import assert_same_rows
from tests.rows import (
    corrected,
    flights,
    messages,
    random_flights,
    random_messages,
    values,
)


def at(seconds: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_timestamped_feed() -> list[dict]:
    feed = random_messages(400, flight_ids=range(45, 60))
    return [
        row
        | {"received_at": at(random.Random(row["message_id"]).randrange(-200, 200, 10))}
        for row in feed
    ]


@pytest.mark.parametrize("hot_rows", [1, HOT_KEY_ROWS.default])
def test_history_includes_only_records_that_take_effect(spark, configure, hot_rows):
    configure(HOT_KEY_ROWS.key, hot_rows)
    feed = [
        {"flight_id": 1, "revision": 2, "received_at": at(10)},
        {"flight_id": 1, "revision": 1, "received_at": at(70)},
        {"flight_id": 1, "revision": 2, "received_at": at(130)},
        {"flight_id": 1, "revision": 4, "received_at": at(140), "withdrawn": True},
        {"flight_id": 1, "revision": 3, "received_at": at(140)},
        *[{"flight_id": 3, "message_id": 9, "received_at": at(5)}] * 2,
    ]
    versions_df = build_version_history(
        flights(spark, {}, {}, {"flight_id": 2}), messages(spark, *feed)
    )
    validity_exprs = ("unix_seconds(valid_from)", "unix_seconds(valid_to)")
    assert sorted(
        values(
            versions_df.selectExpr(
                "flight_id", "version", "message_id", *validity_exprs, "withdrawn"
            )
        )
    ) == [
        (1, 1, None, None, 10, False),
        (1, 2, 1, 10, 130, False),
        (1, 3, 3, 130, 140, False),
        (1, 4, 4, 140, None, True),
        (2, 1, None, None, None, False),
        (3, 1, 9, 5, None, False),
    ]


def test_saved_versions_reproduce_point_in_time_state(spark, lake):
    history = list({row["flight_id"]: row for row in random_flights(50)}.values())
    feed = make_timestamped_feed()
    versions_df = record_history.run(
        lake, flights(spark, *history), messages(spark, *feed)
    )
    for as_of in (at(-999), at(-150), at(0), at(999)):
        expected = corrected(
            history, [row for row in feed if row["received_at"] <= as_of]
        )
        assert_same_rows(
            get_records_as_of(versions_df, as_of),
            flights(spark, *expected).select("flight_id", *FLIGHT_COLUMNS),
        )


def test_hot_key_handling_does_not_change_version_history(spark, configure):
    input_dfs = flights(spark, *random_flights(50)), messages(
        spark, *make_timestamped_feed()
    )
    expected = build_version_history(*input_dfs).toArrow()
    configure(HOT_KEY_ROWS.key, 28)
    assert_same_rows(build_version_history(*input_dfs), expected)


def test_empty_tables_have_no_versions(spark):
    assert values(build_version_history(flights(spark), messages(spark))) == []
