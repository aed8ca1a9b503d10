"""Tests for incremental table updates with out-of-order batches, replays and crash recovery."""

from collections import Counter
from datetime import date, datetime, timezone
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from pushback.errors import IncompleteDatasetError
from pushback.incremental import clean_layer, route_report, weights
from pushback.incremental.history import History
from pushback.model.log_odds import fit
from pushback.model.training import make_examples
from pushback.operators.cleaning import clean
from pushback.operators.feed import split_backlog_by_day, compute_feed_latency
from pushback.operators.reports import BY_ROUTE
from pushback.operators.splits import TRAIN, filter_by_split
from pushback.schema import FLIGHT_COLUMNS
from pushback.settings import MAX_ROWS_PER_PART
from pushback.sources.table_set import TableSet
from tests.comparison import assert_same_rows
from tests.rows import (
    SimulatedCrash,
    corrected,
    flights,
    messages,
    random_flights,
    random_messages,
    stop,
    values,
)

HISTORY = random_flights(300)
FEED = random_messages(300, flight_ids=range(200, 400))


@pytest.fixture(autouse=True)
def several_parts(configure):
    configure(MAX_ROWS_PER_PART.key, 100)


@pytest.fixture
def history(spark):
    return History(clean(flights(spark, *HISTORY)))


@pytest.fixture
def expected_flights(spark):
    return clean(flights(spark, *corrected(HISTORY, FEED)))


@pytest.fixture
def apply_feed(spark, monkeypatch):
    def run(apply_batch):
        first_batch = messages(spark, *FEED[::2])
        second_batch = messages(spark, *FEED[1::2])
        apply_batch(first_batch)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(TableSet, "commit", stop)
            apply_batch(second_batch)
        apply_batch(second_batch)
        apply_batch(first_batch)

    return run


def fit_on_train_split(clean_flights):
    return fit(filter_by_split(make_examples(clean_flights), TRAIN))


def test_merged_clean_layer_matches_full_recompute(
    lake, history, expected_flights, apply_feed
):
    clean_layer.start(lake, history.flights)
    apply_feed(lambda batch: clean_layer.apply(lake, batch))
    columns = ["flight_id", *FLIGHT_COLUMNS, "is_delayed", "delay_cause"]
    assert_same_rows(
        clean_layer.read(lake).select(columns), expected_flights.select(columns)
    )


@pytest.mark.parametrize(
    "flight_id", ["id", "xxhash64(id)", "if(id = 0, 9000000000000000000, id)"]
)
def test_single_upsert_rewrites_bounded_rows_and_preserves_columns_of_other_rows(
    spark, lake, flight_id
):
    def count_rows_by_file() -> dict[str, int]:
        return {
            file: pq.read_metadata(urlparse(file).path).num_rows
            for file in clean_layer.read(lake).inputFiles()
        }

    ids = values(spark.range(1500).selectExpr(f"{flight_id} AS id"), "id")
    history_df = flights(
        spark, *({"flight_id": row_id, "remarks": "kept"} for row_id in ids[:1000])
    )
    clean_layer.start(lake, clean(history_df))
    clean_layer.apply(
        lake, messages(spark, *({"flight_id": row_id} for row_id in ids[1000:]))
    )
    for corrected_id in (ids[500], ids[1400]):
        files_before = count_rows_by_file()
        clean_layer.apply(
            lake, messages(spark, {"flight_id": corrected_id, "revision": 2})
        )
        rewritten_count = sum(
            count
            for file, count in count_rows_by_file().items()
            if file not in files_before
        )
        assert 0 < rewritten_count <= MAX_ROWS_PER_PART.get(spark)
    merged_counts = Counter(
        values(clean_layer.read(lake), "revision", "tail_num", "remarks")
    )
    assert merged_counts == {
        (None, "T1", "kept"): 999,
        (1, None, None): 499,
        (2, None, None): 2,
    }


def test_withdrawn_flight_ignores_stale_message_and_is_restored_by_newer_message(
    spark, lake
):
    clean_layer.start(lake, clean(flights(spark, {"flight_id": 1}, {"flight_id": 1})))
    revisions_seen = []
    for message_id, revision, withdrawn in [(2, 2, True), (9, 1, False), (3, 2, None)]:
        message = {
            "message_id": message_id,
            "revision": revision,
            "withdrawn": withdrawn,
        }
        clean_layer.apply(lake, messages(spark, message))
        revisions_seen.append(values(clean_layer.read(lake), "revision", "tail_num"))
    assert revisions_seen == [[], [], [(2, None)]]


def test_incremental_route_report_matches_full_recompute(
    lake, history, expected_flights, apply_feed
):
    route_report.start(lake, history)
    apply_feed(lambda batch: route_report.apply(lake, batch, history))
    assert_same_rows(
        lake.read(route_report.ROUTE_REPORT), BY_ROUTE.compute(expected_flights)
    )


def test_route_without_flights_is_removed_from_report(spark, lake):
    history = History(clean(flights(spark, {"flight_id": 1}, {"flight_id": 1})))
    route_report.start(lake, history)
    route_report.apply(lake, messages(spark, {"dest": "CCC", "dep_delay": 7}), history)
    route_report.apply(lake, messages(spark), history)
    assert values(lake.read(route_report.ROUTE_REPORT)) == [("AAA", "CCC", 7.0, 1)]


def test_apply_before_initialization_raises(spark, lake, history):
    with pytest.raises(IncompleteDatasetError):
        clean_layer.apply(lake, messages(spark, {}))
    with pytest.raises(IncompleteDatasetError):
        route_report.apply(lake, messages(spark, {}), history)


def test_latency_uses_timetable_time_zone_and_first_message_per_new_flight(spark):
    evening = datetime(2024, 3, 1, 20, tzinfo=timezone.utc)
    later_update = {"flight_id": 1, "received_at": evening, "dep_delay": 700}
    correction = {"flight_id": 77, "fl_date": date(2023, 12, 1)}
    feed_df = messages(
        spark,
        {"dep_delay": 10},
        later_update,
        {"crs_dep_time": 975},
        correction,
        {"dep_delay": 200},
    )
    latency_df = compute_feed_latency(
        feed_df, flights(spark, {"flight_id": 77}), "Europe/Berlin"
    )
    assert values(latency_df) == [("A1", 2, 40.0, 230.0, 230.0)]


def test_backlog_is_split_by_utc_day_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    times = [(1, 0, 0), (1, 23, 59), (2, 0, 0), (3, 23, 59)]
    feed_df = messages(
        spark,
        *(
            {"received_at": datetime(2025, 1, *time, tzinfo=timezone.utc)}
            for time in times
        ),
    )
    assert [
        values(batch, "message_id") for batch in split_backlog_by_day(feed_df, 3)
    ] == [[1, 2], [3], [4]]
    assert list(split_backlog_by_day(feed_df.limit(0), 3)) == []
