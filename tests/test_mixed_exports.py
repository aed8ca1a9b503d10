"""Tests for batch and streaming ingestion of CSV files with differing headers. The malformed lines are synthetic."""

import logging
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from pushback.jobs import typed_exports
from pushback.operators.cleaning import clean, with_month
from pushback.operators.csv_lines import EXTRAS_MAP_SQL, CsvLines
from pushback.operators.extra_columns import infer_types
from pushback.schema import FLIGHT_COLUMNS, LABEL_COLUMNS
from pushback.sources.csv_files import CSV_OPTIONS
from pushback.sources.table_set import TableSet
from pushback.streaming import exports
from pushback.streaming.arrivals import FileStreamSource, await_queries
from tests.comparison import assert_same_rows
from tests.rows import make_csv_lines_df, flights, random_flights, stop, values

HEADER = "FL_DATE,AIRLINE_CODE,ORIGIN,DEST,DEP_DELAY,ARR_DELAY"
FLIGHT = "2021-03-01,NA,AAA,BBB,20,5"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


def add_csv_file(folder, *lines: str) -> None:
    (folder / f"{len(list(folder.iterdir()))}.csv").write_text(
        "\n".join(lines), encoding="utf-8"
    )


def ingest_available_files(lake, folder) -> None:
    await_queries(exports.start_mixed_csv(lake, FileStreamSource(str(folder))))


def test_special_character_and_reserved_column_names_stay_distinct(spark, lake):
    names = [
        "É",
        "é",
        "é_",
        "a.b",
        "`x` y",
        "it's",
        "extras",
        "file_id",
        "count",
        "${env:x}",
    ]
    lines = [
        ",".join([HEADER, *names]),
        ",".join([FLIGHT, *map(str, range(len(names)))]),
    ]
    typed_exports.save_layer(lake, make_csv_lines_df(spark, {1: lines}))
    assert (
        values(
            typed_exports.describe_extra_columns(lake).orderBy("total"), "column_name"
        )
        == names
    )


def test_exceeding_extra_column_limit_raises(spark):
    parsed_lines = CsvLines.split(make_csv_lines_df(spark, {1: ["a,b,c"]}))
    with pytest.raises(ValueError, match="more than 2"):
        infer_types(
            parsed_lines.headers, parsed_lines.outcomes(EXTRAS_MAP_SQL), max_columns=2
        )


def test_schema_evolution_preserves_existing_rows_across_crash_and_restart(
    lake, folder, monkeypatch, caplog
):
    def read_stored_rows() -> list[tuple]:
        return sorted(
            values(
                exports.read_flights(lake, "gate", "note"),
                "month",
                "dep_delay",
                "gate",
                "note",
            )
        )

    add_csv_file(folder, f"{HEADER},Gate", f'{FLIGHT}," B, ""7"""')
    ingest_available_files(lake, folder)
    new_header = "note,arr_delay,dep_delay,dest,origin,airline_code,fl_date,Month"
    add_csv_file(
        folder,
        new_header,
        "é,1,30,B,A,X,2020-03-09,x",
        ",2,0,B,A,X,2021-04-01,",
        ",2,0,B,A,X,,",
        'a"b',
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableSet, "commit", stop)
        ingest_available_files(lake, folder)
    assert read_stored_rows() == [(3, 20, ' B, "7"', None)]

    with caplog.at_level(logging.INFO, exports.logger.name):
        ingest_available_files(lake, folder)
    assert read_stored_rows() == [
        (3, 20, ' B, "7"', None),
        (3, 30, None, "é"),
        (4, 0, None, None),
    ]
    assert sorted(values(exports.read_summary(lake))) == [
        (3, 25.0, 3.0, 2),
        (4, 0.0, 2.0, 1),
    ]
    assert values(exports.read_rejected(lake), "file_name", "line_no", "reason") == [
        ("1.csv", 5, "bad_quoting")
    ]
    assert "set aside 1 unreadable" in caplog.text


def test_clean_layer_round_trips_through_csv_read_in_splits(
    spark, lake, folder, configure
):
    clean_df = clean(
        flights(spark, *random_flights(300), {"dep_delay": 2e7, "distance": 1e-4})
    )
    clean_df.coalesce(1).write.options(**CSV_OPTIONS).csv(str(folder / "clean"))
    add_csv_file(folder, HEADER, "2021-03-01,NA,AAA,BBB,2.0E7,5")
    configure("spark.sql.files.maxPartitionBytes", 4000)
    ingest_available_files(lake, folder)
    columns = [
        "bigint(flight_id)",
        *FLIGHT_COLUMNS,
        *LABEL_COLUMNS,
        "tail_num",
        "month",
    ]
    stored_df = exports.read_flights(lake, "flight_id", "tail_num")
    assert_same_rows(
        stored_df.selectExpr(columns), with_month(clean_df).selectExpr(columns)
    )


def test_header_only_file_produces_readable_empty_tables(lake, folder):
    add_csv_file(folder, HEADER)
    ingest_available_files(lake, folder)
    for read_table in (
        exports.read_flights,
        exports.read_rejected,
        exports.read_summary,
    ):
        assert values(read_table(lake)) == []
