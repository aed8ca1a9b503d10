from datetime import date

import pytest

from pushback.model.features import add_features
from pushback.operators.cleaning import (
    attribute_cause,
    clean,
    filter_by_month,
    label_delayed,
    with_scheduled_minute,
)
from pushback.schema import REQUIRED_COLUMNS
from tests.rows import flights, values


def test_drops_only_flights_with_nulls_in_required_columns(spark):
    valid_rows = [
        {"fl_date": None, "crs_dep_time": None, "distance": None},
        {"airline_code": "NA"},
        {"flight_id": 2},
    ]
    invalid_rows = [{column: None} for column in REQUIRED_COLUMNS]
    assert values(clean(flights(spark, *valid_rows, *invalid_rows)), "flight_id") == [
        1,
        2,
        2,
    ]


def test_delay_label_treats_fifteen_minutes_as_on_time_and_ignores_arrival_delay(spark):
    flights_df = flights(
        spark, {"dep_delay": 15, "arr_delay": 90}, {"dep_delay": 16}, {"dep_delay": -30}
    )
    assert values(label_delayed(flights_df), "is_delayed") == [0, 1, 0]
    assert values(label_delayed(flights_df, grace_minutes=5), "is_delayed") == [1, 1, 0]


def test_attributes_delay_to_first_positive_cause_not_largest(spark):
    flights_df = flights(
        spark,
        {"delay_due_carrier": 1, "delay_due_weather": 90},
        {"delay_due_carrier": -4, "delay_due_weather": 0, "delay_due_nas": 3},
        {"delay_due_security": 5, "delay_due_late_aircraft": 25},
        {"delay_due_late_aircraft": 25},
        {"dep_delay": 200},
    )
    assert values(attribute_cause(flights_df), "delay_cause") == [
        "Carrier",
        "NAS",
        "Security",
        "Late Aircraft",
        "No Delay",
    ]
    assert (
        values(
            attribute_cause(flights_df, {"Storm": "delay_due_weather"}), "delay_cause"
        )
        == ["Storm"] + ["No Delay"] * 4
    )


@pytest.mark.parametrize(
    ("source", "feature", "expected"),
    [
        (
            "crs_dep_time",
            "dep_hour",
            {5: 0, 1259: 12, 2400: 24, -1: 0, -150: -1, 9999: 99, None: None},
        ),
        (
            "distance",
            "dist_bucket",
            {-1: 0, 0: 0, 500: 0, 501: 1, 1000: 1, 1001: 2, None: None},
        ),
        ("fl_date", "fl_dow", {date(2023, 1, 1): 1, date(2022, 1, 1): 7, None: None}),
        (
            "fl_date",
            "fl_month",
            {date(2024, 2, 29): 2, date(2023, 12, 31): 12, None: None},
        ),
    ],
)
def test_add_features_handles_boundary_values(spark, source, feature, expected):
    features_df = add_features(flights(spark, *({source: value} for value in expected)))
    assert dict(values(features_df, source, feature)) == expected


def test_month_filter_spans_years_and_excludes_null_dates(spark):
    days = [date(2022, 7, 1), date(2024, 7, 31), date(2024, 8, 1), None]
    assert values(
        filter_by_month(flights(spark, *({"fl_date": day} for day in days)), 7),
        "flight_id",
    ) == [1, 2]


def test_scheduled_minute_rolls_2400_over_to_next_day_and_drops_invalid_times(spark):
    flights_df = flights(
        spark,
        *(
            {"fl_date": date(1970, 1, 2), "crs_dep_time": time}
            for time in (101, 2400, 2401, 975, -1)
        )
    )
    assert values(with_scheduled_minute(flights_df), "minute") == [1440 + 61, 2880]
