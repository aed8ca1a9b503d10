"""Tests for reading CSV files and parsing lines. The malformed lines are synthetic test data."""

import csv
import re
from datetime import date
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pushback.errors import MissingColumnsError
from pushback.functions.csv_text import field_count, outline, split_record, typed_value
from pushback.operators.csv_lines import CsvLines
from pushback.schema import FLIGHT_COLUMNS
from pushback.sources.csv_files import read_lines, read_raw_flights
from pushback.sources.tables import create_literal_table
from tests.rows import make_csv_lines_df, values

HEADER = ",".join(FLIGHT_COLUMNS).upper()


def test_line_validation_and_splitting_match_strict_csv_parser(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('é,"', repeat=length)
    ]
    lines += ['a\\,"b\\"', ' "a"', '"' + 'x"",' * 50_000 + '",y']
    field = r'("([^"]|"")*"|[^",]*)'
    csv.field_size_limit(10**6)
    expected = {
        line: next(csv.reader([line]))
        for line in lines
        if re.fullmatch(f"{field}(,{field})*", line)
    }

    df = create_literal_table(spark, zip(lines), "line string").withColumn(
        "outline", outline("line")
    )
    well_formed_df = df.withColumn("count", field_count("outline")).filter(
        "count IS NOT NULL"
    )

    assert (
        dict(values(well_formed_df.select("line", split_record("line", "count"))))
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "int",
            {" 0615 ": 615, "-1": -1},
            ["", "+1", "1.0", "07:45", "1234567890", "١٢", "\t1"],
        ),
        (
            "double",
            {"-3.50": -3.5, " 7": 7.0},
            ["NaN", "NA", "1,204", "1e3", ".5", "5.", "12 min", "1d"],
        ),
        (
            "date",
            {" 2020-02-29 ": date(2020, 2, 29)},
            ["2021-02-30", "2021-2-3", "2/19/2021", "2021-01-01T00"],
        ),
        ("string", {"NA": "NA", " q1 ": " q1 "}, [""]),
    ],
)
def test_casts_valid_values_and_returns_null_for_invalid_values(
    spark, kind, valid, invalid
):
    df = create_literal_table(spark, zip([*valid, *invalid]), "text string")
    assert dict(
        values(df.select("text", typed_value("text", kind)))
    ) == valid | dict.fromkeys(invalid)


def test_rejected_line_reports_first_matching_reason(spark):
    lines_df = make_csv_lines_df(
        spark,
        {
            1: ["a,b", "  ", "a,b", '"a,b', "1,2,3", "1", "not a number,2"],
            2: ['a,"b', ""],
            3: ["", "1"],
            4: ["dropped below", "1"],
        },
    ).filter("line != 'dropped below'")
    reasons = values(
        CsvLines.split(lines_df).rejected().orderBy("file_id", "line_no"), "reason"
    )
    assert (
        reasons
        == ["blank", "repeated_header", "bad_quoting", "field_count", "field_count"]
        + ["no_header"] * 3
    )


def test_resolves_columns_by_name_and_preserves_extras(spark):
    header = '\N{BYTE ORDER MARK}"Dest",note,ORIGIN,origin,D\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}STANCE'
    (flight,) = (
        CsvLines.split(
            make_csv_lines_df(spark, {1: [header, '"","say ""hi"", go",AAA,BBB,5']})
        )
        .flights()
        .collect()
    )
    assert (flight.origin, flight.dest, flight.distance) == ("AAA", None, None)
    assert [tuple(extra) for extra in flight.extras] == [
        ("note", 'say "hi", go'),
        ("origin", "BBB"),
        ("DİSTANCE", "5"),
    ]


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    files = {
        1: ["a,b,c,d,e,f", "1,1,2021-01-01,1,,1", '2, 2.5,"",NA,, ', "cut off"],
        2: ["only_header"],
    }
    inferred_df = (
        CsvLines.split(make_csv_lines_df(spark, files))
        .column_types()
        .orderBy("file_id", "column_no")
    )
    assert values(inferred_df, "inferred_type") == [
        "int",
        "double",
        "date",
        "string",
        "string",
        "string",
        "string",
    ]
    assert values(inferred_df, "filled") == [2, 2, 1, 2, 0, 2, 0]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    for name, count in [("long.csv", 400), ("short.csv", 2)]:
        (tmp_path / name).write_text(
            "".join(f"{name},{number}\r\n" for number in range(1, count + 1))
        )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 402 and len({line.file_id for line in lines}) == 2
    assert all(
        line.line == f"{line.file_name.rsplit('/', 1)[-1]},{line.line_no}"
        for line in lines
    )


def test_read_raw_flights_casts_by_name_and_preserves_extra_columns(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(
        f'Gate.No,{HEADER}\n07,2023-01-01,NA,"A ",1E,0005.0,NA,NaN,500,,,,,\n'
    )
    (flight,) = read_raw_flights(spark, str(tmp_path)).collect()
    assert flight[:9] == (
        "07",
        date(2023, 1, 1),
        "NA",
        "A ",
        "1E",
        5,
        None,
        None,
        500.0,
    )
    assert read_raw_flights(spark, str(tmp_path), infer_extra_types=True).dtypes == [
        ("Gate.No", "int"),
        *FLIGHT_COLUMNS.items(),
    ]


def test_read_raw_flights_includes_subdirectories(spark, tmp_path):
    (tmp_path / "2023").mkdir()
    for name in ("latest.csv", "2023/january.csv"):
        (tmp_path / name).write_text(
            f"{HEADER}\n2023-01-01,A1,AAA,BBB,900,0,0,500,,,,,\n"
        )
    assert values(read_raw_flights(spark, str(tmp_path)), "origin") == ["AAA", "AAA"]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(HEADER.replace("ARR_DELAY,", "") + "\n")
    with pytest.raises(MissingColumnsError, match="arr_delay"):
        read_raw_flights(spark, str(tmp_path))


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    for name, header in [
        ("a.csv", HEADER),
        ("b.csv", HEADER.replace("ORIGIN,DEST", "DEST,ORIGIN")),
    ]:
        (tmp_path / name).write_text(
            f"{header}\n2023-01-01,A1,AAA,BBB,900,0,0,500,,,,,\n"
        )
    with pytest.raises((Py4JJavaError, PySparkException), match="header"):
        read_raw_flights(spark, str(tmp_path)).collect()
