"""Builders for small test input tables. All airlines, airports and flights are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pushback.schema import TABLE_SCHEMAS, to_ddl
from pushback.sources.tables import create_literal_table

DEFAULT_FLIGHT = {
    "fl_date": date(2024, 3, 1),
    "airline_code": "A1",
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": 900,
    "dep_delay": 0,
    "arr_delay": 0,
    "distance": 300,
    "fl_number": 1,
    "tail_num": "T1",
    "revision": 1,
    "received_at": datetime(2024, 3, 1, 12, tzinfo=timezone.utc),
}


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build an input table where each row overrides the default flight values. IDs count from 1 by default."""
    schema = TABLE_SCHEMAS[name]
    records = (
        {
            "flight_id": row_id,
            "message_id": row_id,
            "plan_id": row_id,
            **DEFAULT_FLIGHT,
            **row,
        }
        for row_id, row in enumerate(rows, start=1)
    )
    return create_literal_table(
        spark,
        ([row.get(column) for column in schema] for row in records),
        to_ddl(schema),
    )


def flights(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "flights", rows)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "flight_feed", rows)


def make_csv_lines_df(spark: SparkSession, files: dict[int, list[str]]) -> DataFrame:
    rows = (
        {
            "file_id": file_id,
            "line_no": line_no,
            "file_name": f"{file_id}.csv",
            "line": line,
        }
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )
    return table(spark, "flight_csv_lines", rows)


def random_flights(count: int, seed: int = 1, null_share: float = 0.02) -> list[dict]:
    """Generate flights with nulls, edge-case values and exact duplicates. Delays depend on hour, origin and season."""
    rng = random.Random(seed)
    airports = ["AAA", "BBB", "CCC", "DDD", "aaa", "AAA "]
    rows = []
    for flight_id in range(1, count + 1):
        flight_date = date(2023, 1, 1) + timedelta(rng.randrange(730))
        hour = rng.choice([0, 6, 12, 18, 23])
        origin = rng.choices(airports, [8, 4, 4, 2, 1, 1])[0]
        delay_probability = (
            0.03
            + hour / 100
            + 0.25 * (origin == "BBB")
            + 0.2 * (flight_date.month in (6, 7, 12))
        )
        delay = (
            rng.randint(16, 120)
            if rng.random() < delay_probability
            else rng.randint(-10, 15)
        )
        row = {
            "fl_date": flight_date,
            "airline_code": rng.choice(["A1", "a1", "NA", "1E"]),
            "origin": origin,
            "dest": rng.choice(airports[:4]),
            "crs_dep_time": rng.choices(
                [hour * 100 + rng.randrange(60), 2400, -1, 975], [60, 1, 1, 1]
            )[0],
            "dep_delay": delay,
            "arr_delay": delay + rng.randint(-9, 9),
            "distance": rng.choice([0, 500, 501, 1800]),
            "delay_due_weather": rng.choice([None, 0, -3, 12]),
            "delay_due_late_aircraft": rng.choice([None, 0, 12, 20]),
        }
        row = {
            name: None if rng.random() < null_share else value
            for name, value in row.items()
        }
        rows += [{"flight_id": flight_id, **row}] * rng.choices([1, 3], [30, 1])[0]
    return rows


def random_messages(count: int, flight_ids: range, seed: int = 2) -> list[dict]:
    """Generate a shuffled feed with tied revisions, withdrawals, incomplete records and redeliveries."""
    rng = random.Random(seed)
    rows = []
    for message_id, record in enumerate(
        random_flights(count, seed, null_share=0.04), start=1
    ):
        withdrawn = rng.choices([True, False, None], [1, 6, 1])[0]
        message = {
            **(dict.fromkeys(record) if withdrawn else record),
            "message_id": message_id,
            "flight_id": rng.choice(flight_ids),
            "revision": rng.randint(1, 3),
            "withdrawn": withdrawn,
        }
        rows += [message] * rng.choices([1, 2], [8, 1])[0]
    rng.shuffle(rows)
    return rows


def corrected(history: list[dict], feed: list[dict]) -> list[dict]:
    """Return the expected flights after upserting each flight's latest message and dropping withdrawn flights."""
    latest_by_id = {
        row["flight_id"]: row
        for row in sorted(feed, key=lambda row: (row["revision"], row["message_id"]))
    }
    unchanged_rows = [row for row in history if row["flight_id"] not in latest_by_id]
    return unchanged_rows + [
        row for row in latest_by_id.values() if not row["withdrawn"]
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples, or as scalars if exactly one column is specified."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def append_parquet_file(df: DataFrame, output_dir: Path) -> None:
    """Append the DataFrame to a directory as a single new Parquet file."""
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        df.toArrow(), output_dir / f"delivery-{len(list(output_dir.iterdir()))}.parquet"
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*args, **kwargs):
    raise SimulatedCrash
