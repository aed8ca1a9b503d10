import pytest

from pushback.errors import MissingColumnsError
from pushback.jobs import repair
from pushback.settings import BROADCAST_BYTES
from tests.rows import append_parquet_file, flights, table, values


@pytest.fixture
def run(spark, lake, tmp_path):
    def run_repair(raw_df):
        append_parquet_file(raw_df, tmp_path / "raw")
        airlines_df = table(
            spark,
            "airlines",
            [{"airline_code": code} for code in ("A1", "b2", "B2", "SS")],
        )
        airports_df = table(
            spark, "airports", [{"airport_code": code} for code in ("AAA", "BBB")]
        )
        return repair.run(
            lake, str(tmp_path / "raw"), airlines_df, airports_df
        ).orderBy("flight_id")

    return run_repair


def make_distinct_flights(spark, *rows):
    return flights(
        spark, *({"fl_number": number, **row} for number, row in enumerate(rows))
    )


def test_repairs_only_invalid_times_and_unknown_codes_with_normalized_match(spark, run):
    code_rows = [{"airline_code": code} for code in (" a1 ", "b2", "zz", "ß", None)]
    raw_df = make_distinct_flights(
        spark,
        *code_rows,
        {"origin": "aaa"},
        {"crs_dep_time": 975},
        {"crs_dep_time": 2400}
    )
    assert values(
        run(raw_df), "airline_code", "origin", "crs_dep_time", "repaired"
    ) == [
        ("A1", "AAA", 900, True),
        ("b2", "AAA", 900, False),
        ("zz", "AAA", 900, False),
        ("ß", "AAA", 900, False),
        (None, "AAA", 900, False),
        ("A1", "AAA", 900, True),
        ("A1", "AAA", None, True),
        ("A1", "AAA", 2400, False),
    ]


def test_deduplication_keeps_latest_record_per_flight(spark, run):
    null_date_rows = [
        {"flight_id": flight_id, "fl_date": None} for flight_id in (7, 7, 8)
    ]
    raw_df = flights(
        spark,
        {"airline_code": "a1"},
        {},
        {"flight_id": 2},
        {"dep_delay": None},
        *null_date_rows
    )
    assert values(run(raw_df), "flight_id", "dep_delay", "repaired", "source_rows") == [
        (4, None, False, 4),
        (7, 0, False, 2),
        (8, 0, False, 1),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES.default])
def test_imputes_distances_from_deduplicated_rows_of_same_route(
    spark, run, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    duplicates = [{"fl_number": 50, "distance": 900}] * 2
    unknown = [
        {"dest": "CCC", "distance": 0},
        {"dest": "CCC", "distance": None},
        {"dest": None, "distance": -1},
    ]
    raw_df = make_distinct_flights(
        spark,
        *duplicates,
        {"distance": 310},
        {"dest": "bbb", "distance": None},
        *unknown
    )
    expected = [
        (900, False),
        (310, False),
        (310, True),
        (None, True),
        (None, False),
        (None, True),
    ]
    assert values(run(raw_df), "distance", "repaired") == expected


def test_preserves_input_columns_and_their_order(spark, run):
    raw_df = flights(spark, {"remarks": "é, x"}).selectExpr(
        "*", "'B7' AS `Gate.No`", "2 AS count", "3 AS latest"
    )
    repaired_df = run(raw_df)
    assert repaired_df.columns == [*raw_df.columns, "repaired", "source_rows"]
    assert values(repaired_df) == [(*values(raw_df)[0], False, 1)]


def test_empty_input_produces_empty_output(spark, run):
    assert values(run(flights(spark))) == []


def test_missing_column_error_includes_column_name(spark, run):
    with pytest.raises(MissingColumnsError, match="fl_number"):
        run(flights(spark, {}).drop("fl_number"))
