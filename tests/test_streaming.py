"""Check that each stream matches its batch equivalent, even after a crash between writing and checkpointing."""

import os
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pushback.model.features import add_features
from pushback.model.log_odds import fit
from pushback.operators import reports
from pushback.operators.cleaning import clean, with_month
from pushback.schema import FLIGHT_COLUMNS, to_ddl
from pushback.settings import MAX_ROWS_PER_PART, STATE_PARTITIONS
from pushback.sources.lake import Lake
from pushback.streaming import departure_board, feed, timetable
from pushback.streaming import flights as flight_streams
from pushback.streaming.arrivals import FileStreamSource, await_queries
from tests.comparison import assert_same_rows
from tests.rows import (
    corrected,
    append_parquet_file,
    flights,
    messages,
    random_flights,
    random_messages,
    stop,
    table,
    values,
)

FLIGHTS = random_flights(300)
FEED = random_messages(300, flight_ids=range(150))


@pytest.fixture(autouse=True)
def small_layout(configure):
    configure(MAX_ROWS_PER_PART.key, 100)
    configure(STATE_PARTITIONS.key, 2)


@pytest.fixture(scope="module")
def model(spark):
    return fit(add_features(clean(flights(spark, *FLIGHTS))))


def uncommit_last_batch(lake: Lake) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after writing, so the last batch is replayed."""
    for commits_dir in Path(lake.root, "checkpoints").glob("*/commits"):
        latest_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def run_on(spark, lake, tmp_path):
    """Append rows to the source folder and run a stream until all available input is processed."""

    def run(start_stream, table_name, rows):
        append_parquet_file(table(spark, table_name, rows), tmp_path / "arrivals")
        await_queries(
            start_stream(
                lake, FileStreamSource(str(tmp_path / "arrivals"), files_per_batch=1)
            )
        )

    return run


@pytest.fixture
def run_with_crash(lake, run_on):
    """Process alternating rows in two batches with a crash between, so duplicates and corrections span the restart."""

    def run(start_stream, table_name, rows):
        run_on(start_stream, table_name, rows[::2])
        uncommit_last_batch(lake)
        run_on(start_stream, table_name, rows[1::2])

    return run


def test_monthly_partitions_and_summary_match_batch(spark, lake, run_with_crash):
    run_with_crash(flight_streams.start_monthly_job, "flights", FLIGHTS)
    expected_df = with_month(clean(flights(spark, *FLIGHTS)))
    assert_same_rows(lake.read(flight_streams.MONTH_FOLDERS), expected_df)
    assert_same_rows(
        lake.read(flight_streams.SUMMARY), reports.MONTHLY_SUMMARY.compute(expected_df)
    )


def test_running_stream_uses_declared_schema_and_drops_malformed_lines(
    spark, lake, tmp_path
):
    folder = tmp_path / "arrivals"
    columns = {"SEATS": "int", **FLIGHT_COLUMNS}
    folder.mkdir()
    assert (
        FileStreamSource(str(folder), file_format="csv").read(spark, "flights").dtypes
        == flights(spark).dtypes
    )
    source = FileStreamSource(
        str(folder),
        poll_interval="0.2 seconds",
        file_format="csv",
        schema=to_ddl(columns),
    )
    queries = flight_streams.start_monthly_job(lake, source)
    try:
        # The truncated line is synthetic test data.
        lines = [
            ",".join(columns),
            "180,2024-03-01,A1,AAA,BBB,900,20,5,300,,,,,",
            "180,2024-03-01,A1,AAA,BBB,900,2,5",
        ]
        (tmp_path / "new.csv").write_text("\n".join(lines))
        os.link(tmp_path / "new.csv", folder / "new.csv")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(lake.read(flight_streams.MONTH_FOLDERS), "SEATS", "month") == [
        (180, 3)
    ]
    assert values(lake.read(flight_streams.SUMMARY)) == [(3, 20.0, 5.0, 1)]


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, lake, run_on, configure
):
    configure("spark.sql.shuffle.partitions", 5000)
    run_on(flight_streams.start_top_routes, "flights", [{}])
    assert len(
        list(Path(lake.root, "checkpoints").glob("*/state/0/[0-9]*"))
    ) == STATE_PARTITIONS.get(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_new_file_is_processed_regardless_of_modification_time(
    spark, lake, run_on, tmp_path
):
    run_on(flight_streams.start_monthly_job, "flights", [{}])
    append_parquet_file(flights(spark, {}), tmp_path / "arrivals" / "restored")
    os.utime(tmp_path / "arrivals" / "restored" / "delivery-0.parquet", (1e9, 1e9))
    run_on(flight_streams.start_monthly_job, "flights", [{}])
    assert values(lake.read(flight_streams.SUMMARY), "total_flights") == [3]


def test_query_failure_stops_sibling_query(spark, lake, tmp_path, monkeypatch):
    append_parquet_file(flights(spark, {}), tmp_path / "arrivals")
    monkeypatch.setattr(Lake, "write", stop)
    with pytest.raises(StreamingQueryException):
        await_queries(
            flight_streams.start_monthly_job(
                lake,
                FileStreamSource(str(tmp_path / "arrivals"), poll_interval="1 second"),
            )
        )
    assert spark.streams.active == []


def test_route_reenters_top_routes_with_full_history(lake, run_on):
    def run_top_routes(*rows):
        run_on(flight_streams.start_top_routes, "flights", rows)
        return {row.dest: row for row in lake.read(flight_streams.TOP_ROUTES).collect()}

    assert list(run_top_routes({"dep_delay": 1})) == ["BBB"]
    assert "BBB" not in run_top_routes(
        *({"dest": f"P{index}", "dep_delay": 5} for index in range(10))
    )
    uncommit_last_batch(lake)
    assert tuple(run_top_routes({"dep_delay": 100})["BBB"]) == (
        1,
        "AAA",
        "BBB",
        50.5,
        2,
    )


def test_departure_board_counts_each_flight_once_in_three_sliding_windows(
    spark, lake, run_with_crash
):
    midnights = [
        {"flight_id": 900 + time, "fl_date": date(2023, 12, 31), "crs_dep_time": time}
        for time in (0, 2400)
    ]
    rows = FLIGHTS + midnights
    delays_by_window = defaultdict(list)
    for flight in set(clean(flights(spark, *rows)).collect()):
        if flight.fl_date and flight.crs_dep_time not in (None, -1, 975):
            for hours_earlier in range(3):
                midnight = datetime.fromordinal(flight.fl_date.toordinal())
                window_start = midnight + timedelta(
                    hours=flight.crs_dep_time // 100 - hours_earlier
                )
                delays_by_window[
                    flight.origin, window_start.date(), window_start.hour
                ].append(flight.dep_delay)

    run_with_crash(departure_board.start_board, "flights", rows)

    assert sorted(values(departure_board.read_board(lake))) == sorted(
        (
            *window_key,
            len(delays),
            sum(delay > 15 for delay in delays),
            sum(delays) / len(delays),
        )
        for window_key, delays in delays_by_window.items()
    )


def test_current_flights_match_batch(spark, lake, run_with_crash):
    run_with_crash(feed.start_current_flights, "flight_feed", FEED)
    current_df = feed.read_current_flights(lake)
    assert_same_rows(
        current_df, messages(spark, *corrected([], FEED)).select(current_df.columns)
    )


def test_corrected_summary_matches_batch(spark, lake, run_with_crash):
    run_with_crash(feed.start_corrected_summary, "flight_feed", FEED)
    expected_df = reports.MONTHLY_SUMMARY.compute(
        with_month(clean(flights(spark, *corrected([], FEED))))
    )
    assert_same_rows(lake.read(feed.CORRECTED_SUMMARY), expected_df)


def test_summary_drops_month_with_no_remaining_flights(lake, run_on):
    months = []
    for revision, change in enumerate(
        [{}, {"fl_date": date(2024, 4, 1)}, {"withdrawn": True}]
    ):
        run_on(
            feed.start_corrected_summary,
            "flight_feed",
            [{"message_id": revision, "revision": revision, **change}],
        )
        months.append(values(lake.read(feed.CORRECTED_SUMMARY), "month"))
    assert months == [[3], [4], []]
