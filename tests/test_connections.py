import random
import re
from collections import Counter
from datetime import date
from itertools import product

import pytest

from pushback.operators.connections import compute_connection_outcomes
from tests.rows import flights, values

INBOUND = {"origin": "AAA", "dest": "HUB", "crs_dep_time": 2200, "crs_elapsed_time": 60}
OUTBOUND = {"origin": "HUB", "dest": "CCC", "crs_dep_time": 2330}
OUTCOMES = ("broken", "unmeasured", "missed", "made")


def outcomes(spark, *rows) -> list[tuple]:
    return sorted(values(compute_connection_outcomes(flights(spark, *rows))))


def expected_connection_counts(rows: list[dict]) -> list[tuple]:
    def departure_minute(row: dict) -> int:
        return (
            row["fl_date"].toordinal() * 1440
            + row["crs_dep_time"] // 100 * 60
            + row["crs_dep_time"] % 100
        )

    counts = {}
    for inbound, outbound in product(rows, rows):
        keys_match = (inbound["airline_code"], inbound["dest"]) == (
            outbound["airline_code"],
            outbound["origin"],
        )
        layover = (
            departure_minute(outbound)
            - departure_minute(inbound)
            - inbound["crs_elapsed_time"]
        )
        if not (
            keys_match
            and outbound["dest"] != inbound["origin"]
            and inbound["crs_elapsed_time"] > 0
            and 30 <= layover < 180
        ):
            continue
        if inbound["cancelled"] or outbound["cancelled"] or inbound["diverted"]:
            outcome = "broken"
        elif inbound["arr_delay"] is None or outbound["dep_delay"] is None:
            outcome = "unmeasured"
        else:
            outcome = (
                "missed"
                if layover + outbound["dep_delay"] - inbound["arr_delay"] < 30
                else "made"
            )
        counts.setdefault(
            (inbound["dest"], inbound["airline_code"], layover // 30 * 30), Counter()
        )[outcome] += 1
    return sorted(
        (*key, count.total(), *(count[name] for name in OUTCOMES))
        for key, count in counts.items()
    )


def test_dense_timetable_counts_match_pairwise_reference(spark):
    rng = random.Random(3)
    rows = [
        {
            "fl_date": rng.choice([date(1969, 12, 31), date(1970, 1, 1)]),
            "airline_code": rng.choice(["A1", "a1"]),
            "origin": rng.choice(["HUB", "HUB", "AAA", "BBB"]),
            "dest": rng.choice(["HUB", "HUB", "AAA", "BBB"]),
            "crs_dep_time": rng.choice([0, 1, 2, 3, 22, 23]) * 100 + rng.randrange(60),
            "crs_elapsed_time": rng.randint(-2, 70),
            "dep_delay": rng.choice([None, *range(-40, 90, 7)]),
            "arr_delay": rng.choice([None, 3000, *range(-20, 200, 9)]),
            "cancelled": rng.choice([True, None, *[False] * 9]),
            "diverted": rng.choice([True, None, *[False] * 9]),
        }
        for _ in range(700)
    ]
    assert outcomes(spark, *rows) == expected_connection_counts(rows)


def test_layover_bounds_apply_across_midnight(spark):
    next_day = [
        {"fl_date": date(2024, 3, 2), "crs_dep_time": time} for time in (159, 200)
    ]
    onward = [
        {"crs_dep_time": 2329},
        {},
        {"dep_delay": -1},
        {"crs_dep_time": 2400},
        {"dest": "AAA"},
        *next_day,
    ]
    assert outcomes(spark, INBOUND, *(OUTBOUND | row for row in onward)) == [
        ("HUB", "A1", 30, 2, 0, 0, 1, 1),
        ("HUB", "A1", 60, 1, 0, 0, 0, 1),
        ("HUB", "A1", 150, 1, 0, 0, 0, 1),
    ]


def test_deduplicates_flights_and_excludes_invalid_schedules(spark):
    invalid_rows = [
        {"crs_dep_time": 2375},
        {"fl_date": None},
        {"dest": None},
        {"airline_code": None},
    ]
    rows = [INBOUND | {"flight_id": 99}] * 3 + [
        OUTBOUND,
        *(OUTBOUND | row for row in invalid_rows),
    ]
    assert outcomes(spark, *rows) == [("HUB", "A1", 30, 1, 0, 0, 0, 1)]
    assert outcomes(spark) == []


def test_slot_windows_share_shuffle_and_sort(spark):
    plan = (
        compute_connection_outcomes(flights(spark, INBOUND, OUTBOUND))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Window ["),
        plan.count("Sort ["),
        plan.count("hashpartitioning(key_hash"),
    ) == (3, 2, 2)


def test_scales_to_forty_billion_connections(spark):
    exploded_df = flights(spark, INBOUND | {"arr_delay": 1}, OUTBOUND).selectExpr(
        "*", "explode(sequence(1, 200000)) AS n"
    )
    flights_df = exploded_df.withColumn(
        "flight_id", 2 * exploded_df.n + exploded_df.flight_id
    )
    assert values(compute_connection_outcomes(flights_df), "connections", "missed") == [
        (200_000**2, 200_000**2)
    ]


def test_events_are_shuffled_once_before_replication_by_scope_and_slot(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", False)
    plan = (
        compute_connection_outcomes(flights(spark, INBOUND, OUTBOUND))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"- Exchange hashpartitioning\((\w+)", plan) == [
        "airport",
        "key_hash",
        "flight_id",
    ]
    (shuffled_columns,) = re.findall(r"ReusedExchange \[(.*?)\]", plan)
    assert "far_end" not in shuffled_columns and "slot" not in shuffled_columns


@pytest.mark.parametrize("crowded_rows", [0, 50, 10_000])
def test_counts_are_independent_of_skew_threshold(spark, crowded_rows):
    rng = random.Random(5)
    day_hours = [
        (1, 22),
        (1, 23),
        *[(2, 0), (2, 1), (2, 21), (2, 23)] * 5,
        (3, 0),
        (3, 1),
    ]
    rows = [
        {
            "flight_id": flight_id,
            "fl_date": date(2024, 3, day),
            "airline_code": "A1",
            "origin": rng.choice(["HUB", "HUB", "HUB", "AAA", "BBB"]),
            "dest": rng.choice(["HUB", "HUB", "HUB", "AAA", "BBB"]),
            "crs_dep_time": hour * 100 + rng.randrange(60),
            "crs_elapsed_time": rng.randint(1, 70),
            "dep_delay": rng.choice([None, *range(-40, 90, 7)]),
            "arr_delay": rng.choice([None, 3000, *range(-20, 200, 9)]),
            "cancelled": rng.random() < 0.1,
            "diverted": rng.random() < 0.1,
        }
        for flight_id, (day, hour) in enumerate(rng.choices(day_hours, k=400))
    ]
    rows += [row | {"flight_id": 1000 + row["flight_id"]} for row in rows[:40]]
    actual_df = compute_connection_outcomes(
        flights(spark, *rows, *rows[:20]), crowded_rows=crowded_rows
    )
    assert sorted(values(actual_df)) == expected_connection_counts(rows)
