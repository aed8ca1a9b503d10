"""Tests for running totals, time windows and delay chains against pure-Python reference implementations."""

import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pushback.operators import trends
from pushback.operators.chains import find_delay_chains
from pushback.operators.cleaning import clean
from pushback.operators.ordering import add_running_totals
from pushback.settings import ROWS_PER_TASK
from pushback.sources.tables import create_literal_table
from tests.rows import flights, values


def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    rows = [("big", position, position % 7) for position in range(300)] + [
        ("small", 0, 5),
        ("tiny", 9, 1),
    ]
    df = create_literal_table(spark, rows, "kind string, position int, amount int")
    expected = [
        (
            *row,
            sum(
                amount
                for kind, position, amount in rows
                if kind == row[0] and position <= row[1]
            ),
            sum(amount for kind, _, amount in rows if kind == row[0]),
        )
        for row in rows
    ]
    assert (
        sorted(values(add_running_totals(df, ["position"], ["amount"], by=["kind"])))
        == expected
    )


@pytest.mark.parametrize("crowded_rows", [20, 10_000])
def test_recent_departure_window_spans_midnight_with_and_without_skew_handling(
    spark, crowded_rows
):
    rng = random.Random(3)
    rows = [
        {
            "flight_id": flight_id,
            "origin": rng.choice("AAB"),
            "fl_date": date(1969, 12, 28) + timedelta(rng.randrange(14)),
            "crs_dep_time": rng.choice(
                [0, 1, 59, 159, 200, 2159, 2200, 2201, 2359, 2400]
            ),
            "dep_delay": rng.randint(0, 30),
        }
        for flight_id in range(400)
    ]
    rows += rows[:20]

    def departure_minute(row):
        return (
            row["fl_date"].toordinal() * 1440
            + row["crs_dep_time"] // 100 * 60
            + row["crs_dep_time"] % 100
        )

    def compute_expected(row):
        same_airport = (other for other in rows if other["origin"] == row["origin"])
        delays = [
            other["dep_delay"]
            for other in same_airport
            if 1 <= departure_minute(row) - departure_minute(other) <= 120
        ]
        mean = sum(delays) / len(delays) if delays else None
        return row["flight_id"], len(delays), sum(delay > 15 for delay in delays), mean

    unscheduled = [{"crs_dep_time": 975}, {"crs_dep_time": None}, {"fl_date": None}]
    recent_df = trends.compute_recent_origin_delays(
        clean(flights(spark, *rows, *unscheduled)), crowded_rows=crowded_rows
    )
    assert sorted(values(recent_df)) == sorted(map(compute_expected, rows))


def test_trailing_window_uses_calendar_days(spark):
    delays = [(0, 30), (0, 0), (27, 0), (28, 20)]
    rows = [
        {"fl_date": date(2024, 2, 1) + timedelta(day), "dep_delay": delay}
        for day, delay in delays
    ]
    rates_df = trends.compute_route_trailing_rates(
        clean(flights(spark, *rows))
    ).orderBy("fl_date")
    assert values(rates_df, "day_flights", "period_flights", "period_avg_delay") == [
        (2, 2, 15),
        (1, 3, 10),
        (1, 2, 10),
    ]


def test_disruption_streak_ends_at_date_gap_and_includes_exactly_twice_baseline_rate(
    spark,
):
    rows = [{"fl_date": date(2024, 3, day), "dep_delay": 60} for day in (1, 2, 4)] + [
        {"fl_date": date(2024, 3, 5)}
    ] * 3
    streaks_df = trends.find_disruption_streaks(
        clean(flights(spark, *rows, {"origin": "CALM"}))
    )
    assert sorted(values(streaks_df, "first_date", "day_count")) == [
        (date(2024, 3, 1), 2),
        (date(2024, 3, 4), 1),
    ]


def expected_chain_stats(rows):
    chains = {}
    sorted_rows = sorted(
        rows, key=lambda row: (row["tail_num"], row["crs_dep_time"], row["flight_id"])
    )
    for _, legs in groupby(sorted_rows, key=lambda row: row["tail_num"]):
        root = previous = None
        for leg in legs:
            late_aircraft_delay = leg["delay_due_late_aircraft"] or 0
            if (
                previous
                and late_aircraft_delay > 0
                and previous["dest"] == leg["origin"]
                and previous["arr_delay"] > 0
            ):
                chains.setdefault(root["flight_id"], []).append(late_aircraft_delay)
            else:
                root = leg
            previous = leg
    return sorted((root, len(delays), sum(delays)) for root, delays in chains.items())


@pytest.mark.parametrize("crowded_rows", [20, 10_000])
def test_delay_chains_are_independent_of_skew_threshold(spark, crowded_rows):
    rng = random.Random(4)
    random_legs = [
        {
            "flight_id": flight_id,
            "tail_num": rng.choice(["UNKNOWN", f"T{rng.randrange(40)}"]),
            "crs_dep_time": rng.choice([600, 900, 1200]),
            "origin": rng.choice("AAAAAB"),
            "dest": rng.choice("AAAAAB"),
            "arr_delay": rng.choice([0, 5, 20, 30, 40]),
            "delay_due_late_aircraft": rng.choice([None, 0, 7, 11, 13, 17, 19]),
        }
        for flight_id in range(500)
    ]
    delayed_leg = {
        "tail_num": "LONG",
        "origin": "A",
        "dest": "A",
        "arr_delay": 9,
        "delay_due_late_aircraft": 2,
    }
    long_chain = [
        {"flight_id": flight_id, "crs_dep_time": 900, **delayed_leg}
        for flight_id in range(1000, 1200)
    ]
    clean_df = clean(
        flights(spark, *random_legs, *long_chain, *random_legs[:50], {"tail_num": None})
    )

    chains_df = find_delay_chains(clean_df, crowded_rows)

    actual = values(chains_df, "root_flight_id", "later_flights", "knock_on_minutes")
    assert sorted(actual) == expected_chain_stats(random_legs + long_chain)


@pytest.mark.parametrize("aircraft", [1000, 4000])
def test_partition_size_stays_bounded_as_aircraft_count_grows(
    spark, configure, aircraft
):
    configure(ROWS_PER_TASK.key, 200)
    delayed_leg = {
        "origin": "A",
        "dest": "A",
        "arr_delay": 9,
        "delay_due_late_aircraft": 2,
    }
    df = flights(spark, delayed_leg, delayed_leg).selectExpr(
        "*", f"explode(sequence(1, {aircraft})) AS n"
    )
    df = df.withColumns(
        {"flight_id": 2 * df.n + df.flight_id, "tail_num": df.n.cast("string")}
    )

    chains_df = find_delay_chains(clean(df), crowded_rows=50)

    partition_sizes = values(chains_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == aircraft and max(partition_sizes) < 150
