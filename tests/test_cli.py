import pytest

from pushback.cli import main
from pushback.incremental.route_report import ROUTE_REPORT
from pushback.jobs import archive, record_history
from pushback.operators.cleaning import clean
from pushback.sources.csv_files import CSV_OPTIONS
from pushback.sources.lake import CLEAN_FLIGHTS
from pushback.streaming.flights import TOP_ROUTES
from tests.rows import append_parquet_file, flights, messages, table, values


def test_raw_files_are_cleaned_corrected_and_archived(spark, lake, tmp_path, capsys):
    raw_dir = str(tmp_path / "raw")
    feed_dir = tmp_path / "load"
    flights(spark, {}, {"dep_delay": None}).coalesce(1).write.options(
        **CSV_OPTIONS
    ).csv(raw_dir)
    append_parquet_file(messages(spark, {"flight_id": 2, "dep_delay": 40}), feed_dir)

    main(["clean", lake.root, raw_dir, "--format", "csv"])
    assert "No Delay" in capsys.readouterr().out
    main(["update-routes", lake.root, str(feed_dir), "--start"])
    main(["merge", lake.root, str(feed_dir), "--start", "--promote"])
    main(["backfill", lake.root, raw_dir])
    main(["type-exports", lake.root, raw_dir])
    assert "fl_number" in capsys.readouterr().out

    assert values(lake.read(ROUTE_REPORT)) == [("AAA", "BBB", 20.0, 2)]
    assert sorted(values(lake.read(CLEAN_FLIGHTS), "flight_id", "is_delayed")) == [
        (1, 0),
        (2, 1),
    ]
    assert values(
        archive.read_archive(lake, archive.LEDGER), "incomplete", "loaded"
    ) == [(1, 1)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_stream_processes_available_files_and_terminates(
    spark, lake, tmp_path, file_format
):
    input_dir = str(tmp_path / "arrivals")
    flights(spark, {"dest": "BBB "}).write.options(**CSV_OPTIONS).save(
        input_dir, file_format
    )
    main(
        ["stream", lake.root, "top-routes", input_dir, "--arrivals-format", file_format]
    )
    assert values(lake.read(TOP_ROUTES)) == [(1, "AAA", "BBB ", 0.0, 1)]


def test_repair_and_history_commands_process_raw_flights(lake, data_dir, capsys):
    def get_table_paths(*tables: str) -> list[str]:
        return [f"{data_dir}/{name}.parquet" for name in tables]

    main(["repair", lake.root, *get_table_paths("flights", "airlines", "airports")])
    assert "repaired" in capsys.readouterr().out
    main(["history", lake.root, *get_table_paths("flights", "flight_feed")])
    assert not lake.read(record_history.RECORD_HISTORY).filter("version > 1").isEmpty()


def test_query_command_resolves_query_by_name(spark, data_dir, tmp_path, capsys):
    main(
        ["query", "reports.top_routes", data_dir, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
    with pytest.raises(SystemExit):
        main(["query", "reports.no_such_query", data_dir])
    assert "has no query" in capsys.readouterr().err
