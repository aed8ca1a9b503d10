from datetime import date
from pushback.operators import breakdowns, quality, reports
from pushback.operators.cleaning import clean
from tests.rows import flights, table, values


def test_averages_round_decimal_value_half_away_from_zero(spark):
    rows = [{"dep_delay": 201, "arr_delay": -201}] + [{}] * 199
    assert values(reports.BY_AIRLINE.compute(clean(flights(spark, *rows)))) == [
        ("A1", 1.01, -1.01, 200)
    ]


def test_top_routes_break_ties_by_code_point(spark):
    rows = [{"origin": origin, "dest": dest} for origin in "baBA" for dest in "zZé"] + [
        {"origin": "x", "dep_delay": 1}
    ]
    routes = values(
        reports.TOP_ROUTES.compute(clean(flights(spark, *rows))), "origin", "dest"
    )
    assert ["".join(route) for route in routes] == [
        "xBBB",
        "AZ",
        "Az",
        "Aé",
        "BZ",
        "Bz",
        "Bé",
        "aZ",
        "az",
        "aé",
    ]


def test_every_stage_has_zero_count_for_empty_input(spark):
    counts = dict(values(quality.count_rows_by_stage(flights(spark))))
    assert len(counts) == 17 and set(counts.values()) == {0}


def test_duplicates_with_null_and_non_null_delays_conflict(spark):
    duplicates = [{"flight_id": 7, "arr_delay": None}] * 3
    conflicting = [{"fl_number": 2, "arr_delay": None}, {"fl_number": 2}]
    null_keys = [{"fl_number": None}] * 2
    audit_df = quality.find_duplicate_flights(
        flights(spark, *duplicates, *conflicting, *null_keys, {"fl_number": 3})
    )
    actual = values(
        audit_df,
        "fl_number",
        "row_count",
        "record_count",
        "first_flight_id",
        "conflicting",
    )
    assert sorted(actual) == [(1, 3, 1, 7, False), (2, 2, 2, 4, True)]


def test_rules_ignore_nulls_but_flag_unattributed_delay_minutes(spark):
    null_row = dict.fromkeys(
        ["airline_code", "origin", "dest", "crs_dep_time", "distance", "arr_delay"]
    )
    flights_df = flights(
        spark,
        null_row,
        {"arr_delay": 15},
        {"origin": "aaa", "dest": "aaa", "crs_dep_time": 2400},
    )
    airports_df = table(
        spark, "airports", [{"airport_code": "AAA"}, {"airport_code": "BBB"}]
    )
    violations_df = quality.find_rule_violations(
        flights_df, table(spark, "airlines", [{}]), airports_df
    )
    assert sorted(values(violations_df)) == [
        (2, "cause_sum"),
        (3, "same_airport"),
        (3, "unknown_airport"),
    ]


def test_scorecard_ties_share_rank_and_prior_year_rate_uses_same_month(spark):
    rows = [
        {"fl_date": date(2023, 3, 9), "dep_delay": 30},
        {"fl_date": date(2023, 4, 9), "airline_code": "B2"},
        {},
        {"airline_code": "B2"},
        {"airline_code": "C3", "dep_delay": 30},
    ]
    scorecard_df = breakdowns.airline_scorecard(
        clean(flights(spark, *rows)), table(spark, "airlines", [])
    )
    march = values(
        scorecard_df.filter("month_start = DATE '2024-03-01'"),
        "airline_code",
        "place",
        "prior_year_rate",
    )
    assert sorted(march) == [("A1", 1, 100.0), ("B2", 1, None), ("C3", 3, None)]
