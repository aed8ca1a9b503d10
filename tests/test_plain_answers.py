"""Compare built-in queries with pure-Python reference implementations on data with ties, duplicates and null keys."""

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter
from statistics import fmean

import pyarrow as pa
import pytest

from pushback.plans import (
    evaluation,
    improvement,
    network,
    quality,
    reports,
    timetable,
    training,
)
from tests import plain
from tests.comparison import assert_same_rows
from tests.plain import (
    DELAY_CAUSE_COLUMNS,
    REQUIRED_COLUMNS,
    ReferenceModel,
    complete,
    count_late,
    group_rows,
    is_late,
    keys,
)
from tests.rows import (
    DEFAULT_FLIGHT,
    corrected,
    append_parquet_file,
    random_flights,
    random_messages,
    table,
)

DEFAULTS = {
    **dict.fromkeys([*DELAY_CAUSE_COLUMNS.values(), "cancelled", "diverted"]),
    **DEFAULT_FLIGHT,
}
NEAR_DUPLICATE_FLIGHTS = [
    {"flight_id": 2000 + i, "dep_delay": 15 + i % 2} for i in range(60)
]
EDGE_CASE_FLIGHTS = [
    *(
        {"flight_id": 3000 + i, "dest": "TIE", "airline_code": code}
        for i, code in enumerate("ZZbB")
    ),
    {
        "flight_id": 3010,
        "delay_due_carrier": 9,
        "delay_due_nas": 9,
        "delay_due_security": 4,
    },
    {
        "flight_id": 3011,
        "dep_delay": None,
        "arr_delay": None,
        "cancelled": True,
        "diverted": False,
    },
    {"flight_id": 3012, "arr_delay": None, "diverted": True},
]
FLIGHTS = [
    DEFAULTS | row
    for row in random_flights(1200, seed=5) + NEAR_DUPLICATE_FLIGHTS + EDGE_CASE_FLIGHTS
]
PLANNED_FLIGHTS = [
    DEFAULTS | row | {"plan_id": -i}
    for i, row in enumerate(
        [
            *random_flights(150, seed=6),
            *[{}] * 5,
            {"dest": "NEW"},
            {"airline_code": "N0"},
        ]
    )
]
FEED = random_messages(12, flight_ids=range(1, 9))
REGIONS = {"AAA": "Bay", "BBB": "Bay", "CCC": "Hills", "DDD": None}

CLEAN_FLIGHTS = complete(FLIGHTS)
DATED_FLIGHTS = [row for row in CLEAN_FLIGHTS if row["fl_date"]]
TRAIN, VALIDATION, TEST = itemgetter("train", "validation", "test")(
    group_rows(CLEAN_FLIGHTS, plain.split)
)
FEATURES = list(keys(DEFAULTS))
MODEL = ReferenceModel(TRAIN)


def safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def cross_validation():
    for fold, held_out in group_rows(
        CLEAN_FLIGHTS, lambda row: plain.bucket(row) % 5
    ).items():
        train_rows = [row for row in CLEAN_FLIGHTS if plain.bucket(row) % 5 != fold]
        yield fold, len(train_rows), len(held_out), *ReferenceModel(train_rows).quality(
            held_out
        )


def monthly_backtest():
    for month_start, held_out in group_rows(
        DATED_FLIGHTS, lambda row: row["fl_date"].replace(day=1)
    ).items():
        train_rows = [row for row in DATED_FLIGHTS if row["fl_date"] < month_start]
        if 0 < count_late(train_rows) < len(train_rows):
            yield month_start, len(train_rows), len(held_out), *ReferenceModel(
                train_rows
            ).quality(held_out)


def feature_ablation():
    for excluded_feature in ["none", *FEATURES]:
        yield excluded_feature, *MODEL.quality(VALIDATION, excluded_feature)


def smoothing_search():
    results = {
        strength: ReferenceModel(TRAIN, strength).quality(VALIDATION)
        for strength in (1, 10, 25, 50, 100, 250, 1000)
    }
    best_strength = max(results, key=lambda strength: round(results[strength][0], 9))
    for strength, metrics in results.items():
        yield strength, *metrics, strength == best_strength


def feature_drift():
    baseline, current = itemgetter(2023, 2024)(
        group_rows(DATED_FLIGHTS, lambda row: row["fl_date"].year)
    )
    for feature in FEATURES:
        old, new = (
            group_rows(rows, lambda row, name=feature: keys(row)[name])
            for rows in (baseline, current)
        )
        l1_distance = sum(
            abs(
                len(old.get(key, [])) / len(baseline)
                - len(new.get(key, [])) / len(current)
            )
            for key in old | new
        )
        shared_keys = old.keys() & new.keys()
        rate_diffs = [
            abs(fmean(map(is_late, old[key])) - fmean(map(is_late, new[key])))
            for key in shared_keys
            for _ in new[key]
        ]
        yield feature, 2024, len(shared_keys), l1_distance / 2, fmean(rate_diffs)


def roc_curve():
    scored = [(round(MODEL.score(row) * 1e6), is_late(row)) for row in TEST]
    positive_count = count_late(TEST)
    for threshold in {score for score, _ in scored}:
        labels_above_threshold = [label for score, label in scored if score > threshold]
        tp = labels_above_threshold.count(True)
        fp = labels_above_threshold.count(False)
        yield threshold, tp, fp, tp / positive_count, fp / (
            len(TEST) - positive_count
        ), safe_divide(tp, tp + fp)


def metrics_by_segment():
    threshold = MODEL.best_threshold(VALIDATION)
    for dimension in ("airline", "origin", "hour", "month"):
        for (segment,), rows in group_rows(
            TEST, lambda row, name=dimension: keys(row)[name]
        ).items():
            tp, fp, fn, tn = MODEL.confusion(rows, threshold)
            name = None if segment is None else str(segment)
            yield dimension, name, tp, fp, fn, tn, safe_divide(
                100 * tp, tp + fp
            ), safe_divide(100 * tp, tp + fn)


def involved_causes(row: dict) -> dict[str, float]:
    return {
        cause: row[column]
        for cause, column in DELAY_CAUSE_COLUMNS.items()
        if (row[column] or 0) > 0
    }


def missed_delays():
    threshold = MODEL.best_threshold(VALIDATION)
    for row in TEST:
        if is_late(row) and MODEL.score(row) <= threshold:
            details = itemgetter(
                "flight_id", "fl_date", "airline_code", "origin", "dest", "dep_delay"
            )(row)
            yield *details, next(iter(involved_causes(row)), "No Delay"), MODEL.score(
                row
            )


def score_explanations():
    for row in PLANNED_FLIGHTS:
        positive_terms = [
            (name, value)
            for name, value in MODEL.contributions(row).items()
            if value > 1e-9
        ]
        for rank, term in enumerate(
            sorted(positive_terms, key=lambda term: (-round(term[1], 9), term[0]))[:3],
            1,
        ):
            yield row["plan_id"], rank, *term


def riskiest_planned_departures():
    for airport_day, rows in group_rows(
        PLANNED_FLIGHTS, itemgetter("origin", "fl_date")
    ).items():
        riskiest = sorted(
            rows, key=lambda row: (-round(MODEL.score(row), 6), row["plan_id"])
        )[:3]
        for rank, row in enumerate([] if None in airport_day else riskiest, 1):
            details = itemgetter("plan_id", "airline_code", "dest", "crs_dep_time")(row)
            yield *airport_day, rank, *details, MODEL.score(row)


def unseen_key_coverage():
    for feature in FEATURES:
        train_counts = Counter(keys(row)[feature] for row in TRAIN)
        non_null = [
            key for row in PLANNED_FLIGHTS if None not in (key := keys(row)[feature])
        ]
        unseen = [key for key in non_null if not train_counts[key]]
        frequent_count = sum(train_counts[key] >= 50 for key in non_null)
        yield feature, len(PLANNED_FLIGHTS) - len(non_null), len(unseen), len(
            non_null
        ) - len(unseen) - frequent_count, frequent_count, len(set(unseen))


def delay_rollup_by_region():
    def hierarchy_path(row: dict) -> tuple:
        return REGIONS.get(row["origin"]), row["origin"], row["airline_code"]

    for depth, level in enumerate(["all", "region", "airport", "airline"]):
        for path, rows in group_rows(
            CLEAN_FLIGHTS, lambda row, length=depth: hierarchy_path(row)[:length]
        ).items():
            means = (
                fmean(row[column] for row in rows)
                for column in ("dep_delay", "arr_delay")
            )
            yield level, *path, *[None] * (3 - depth), len(rows), count_late(
                rows
            ), *means


def cause_minutes_by_airline():
    for airline, rows in group_rows(CLEAN_FLIGHTS, itemgetter("airline_code")).items():
        flight_causes = list(filter(None, map(involved_causes, rows)))
        total = sum(sum(causes.values()) for causes in flight_causes)
        first = Counter(next(iter(causes)) for causes in flight_causes)
        largest = Counter(max(causes, key=causes.get) for causes in flight_causes)
        for cause in DELAY_CAUSE_COLUMNS:
            if minutes := [
                causes[cause] for causes in flight_causes if cause in causes
            ]:
                yield airline, cause, len(minutes), sum(minutes), sum(
                    minutes
                ) / total, first[cause], largest[cause]


def route_airline_ranking():
    for route, flights in group_rows(
        CLEAN_FLIGHTS, itemgetter("origin", "dest")
    ).items():
        route_rate = count_late(flights) / len(flights)
        airline_stats = [
            (
                airline,
                len(rows),
                count_late(rows),
                (count_late(rows) + 50 * route_rate) / (len(rows) + 50),
            )
            for airline, rows in group_rows(flights, itemgetter("airline_code")).items()
        ]
        for rank, stats in enumerate(
            sorted(airline_stats, key=lambda x: (round(x[3], 9), -x[1], x[0])), 1
        ):
            yield *route, *stats, rank


def route_delay_percentiles():
    routes = group_rows(
        CLEAN_FLIGHTS, lambda row: ("route", row["origin"], row["dest"])
    )
    for group, rows in (
        routes | group_rows(CLEAN_FLIGHTS, lambda row: ("origin", row["origin"], None))
    ).items():
        delays = sorted(row["dep_delay"] for row in rows)
        yield *group, len(rows), *(
            delays[math.ceil(percentile * len(rows) / 100) - 1]
            for percentile in (50, 90, 99)
        )


def raw_column_profile():
    numeric_columns = [
        "crs_dep_time",
        "dep_delay",
        "arr_delay",
        "distance",
        *DELAY_CAUSE_COLUMNS.values(),
    ]
    for year, rows in group_rows(
        FLIGHTS, lambda row: row["fl_date"] and row["fl_date"].year
    ).items():
        for column in ["fl_date", "airline_code", "origin", "dest", *numeric_columns]:
            non_null = [row[column] for row in rows if row[column] is not None]
            min_max = (
                (min(non_null), max(non_null))
                if non_null and column in numeric_columns
                else (None, None)
            )
            yield year, column, len(rows), len(rows) - len(non_null), len(
                set(non_null)
            ), *min_max


def dropped_flight_audit():
    groups = group_rows(
        FLIGHTS,
        lambda row: (
            row["airline_code"],
            ",".join(name for name in REQUIRED_COLUMNS if row[name] is None),
        ),
    )
    for (airline, missing_columns), rows in groups.items():
        if missing_columns:
            flags = [(bool(row["cancelled"]), bool(row["diverted"])) for row in rows]
            yield airline, missing_columns, len(rows), *map(
                sum, zip(*flags)
            ), flags.count((False, False))


def airline_disruption_rates():
    for airline, rows in group_rows(FLIGHTS, itemgetter("airline_code")).items():
        clean = len(complete(rows))
        delayed = count_late(complete(rows))
        disrupted = sum(
            bool(is_late(row) or row["cancelled"] or row["diverted"]) for row in rows
        )
        if airline:
            yield airline, len(
                rows
            ), clean, delayed, disrupted, 100 * delayed / clean, 100 * disrupted / len(
                rows
            )


def rounded_mean(total: int, count: int) -> float:
    return float((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP))


def month_folder_reload():
    partitions = {}
    for source, records in [("flights", FLIGHTS), ("flight_feed", corrected([], FEED))]:
        months = group_rows(
            (row for row in complete(records) if row["fl_date"]),
            lambda row: row["fl_date"].month,
        )
        partitions |= {month: (source, rows) for month, rows in months.items()}
    assert {source for source, _ in partitions.values()} == {"flights", "flight_feed"}
    for month, (source, rows) in partitions.items():
        dates = [row["fl_date"] for row in rows]
        total_delay = sum(row["dep_delay"] for row in rows)
        yield month, source, len(rows), min(dates), max(dates), rounded_mean(
            total_delay, len(rows)
        )


REFERENCE_IMPLEMENTATIONS = {
    evaluation.cross_validation: cross_validation,
    evaluation.monthly_backtest: monthly_backtest,
    evaluation.feature_drift: feature_drift,
    evaluation.roc_curve: roc_curve,
    evaluation.metrics_by_segment: metrics_by_segment,
    improvement.feature_ablation: feature_ablation,
    improvement.smoothing_search: smoothing_search,
    training.missed_delays: missed_delays,
    timetable.score_explanations: score_explanations,
    timetable.riskiest_planned_departures: riskiest_planned_departures,
    timetable.unseen_key_coverage: unseen_key_coverage,
    network.delay_rollup_by_region: delay_rollup_by_region,
    network.cause_minutes_by_airline: cause_minutes_by_airline,
    network.route_airline_ranking: route_airline_ranking,
    network.route_delay_percentiles: route_delay_percentiles,
    quality.raw_column_profile: raw_column_profile,
    quality.dropped_flight_audit: dropped_flight_audit,
    quality.airline_disruption_rates: airline_disruption_rates,
    reports.month_folder_reload: month_folder_reload,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    airports = [
        {"airport_code": code, "region_name": region}
        for code, region in REGIONS.items()
    ]
    rows_by_table = {
        "flights": FLIGHTS,
        "planned_flights": PLANNED_FLIGHTS,
        "flight_feed": FEED,
        "airports": airports,
    }
    for name, rows in rows_by_table.items():
        append_parquet_file(table(spark, name, rows), tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(spark, tables, query):
    actual = query(spark, tables).toArrow()
    expected = [
        dict(zip(actual.column_names, row, strict=True))
        for row in REFERENCE_IMPLEMENTATIONS[query]()
    ]
    assert expected
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))
