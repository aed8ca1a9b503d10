"""Check every built-in query against its reference SQL."""

import importlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pkgutil import iter_modules

import pytest

from pushback import plans
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    make_csv_lines_df,
    append_parquet_file,
    flights,
    messages,
    random_flights,
    random_messages,
    table,
)


def _get_sql_by_query() -> dict[Callable, str]:
    modules = (
        importlib.import_module(f"{plans.__name__}.{info.name}")
        for info in iter_modules(plans.__path__)
    )
    return {
        getattr(module, name.removesuffix("_SQL").lower()): sql
        for module in modules
        for name, sql in vars(module).items()
        if name.endswith("_SQL")
    }


SQL_BY_QUERY = _get_sql_by_query()


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write tables with nulls, duplicates and extreme values. The codes and malformed CSV lines are synthetic."""
    codes = [
        "a,b",
        '"',
        "#1",
        " ",
        "\\",
        "null",
        "é",
        "😀",
        "\uffff",
        "007",
        "airline_code",
    ]
    edge_cases = [
        *(
            {"airline_code": code, "origin": code, "dest": code, "dep_delay": 5000}
            for code in codes
        ),
        *(
            {"fl_date": day}
            for day in (date(1582, 10, 10), date(1969, 12, 31), date(9999, 12, 30))
        ),
        *({"crs_dep_time": time} for time in (-(2**31), -100, 2**31 - 1)),
        {
            "origin": "CCC",
            "dest": "AAA",
            "crs_dep_time": 700,
            "crs_elapsed_time": 60,
            "arr_delay": 45,
        },
        {"origin": "AAA", "dest": "DDD", "crs_dep_time": 900},
    ]
    history = random_flights(1500) + [
        {"flight_id": -index, **row} for index, row in enumerate(edge_cases)
    ]
    lines = [
        'fl_date,"ORIGIN",dep_delay',
        '2021-02-30,"A,""B""", 7 ',
        "",
        'a,"b',
        "2021-01-01,NA,NaN",
        "1,2",
    ]
    wide = [
        "airline_code,origin,dest,dep_delay,arr_delay,Gate,,GATE,Seats",
        "NA,A,B,1,2, 7,,y,1.0",
        "NA,A,B,1,2,z,,,1",
    ]
    tables = {
        "flights": flights(spark, *history, *[history[7]] * 500),
        "flight_feed": messages(
            spark, *random_messages(400, flight_ids=range(1400, 1600))
        ),
        "planned_flights": table(
            spark,
            "planned_flights",
            [*random_flights(200, seed=9), *edge_cases, {"dest": "NEW"}],
        ),
        "flight_csv_lines": make_csv_lines_df(
            spark, {1: lines, 2: lines[:1], 3: lines[2:], 4: wide}
        ),
        "airports": table(
            spark,
            "airports",
            [{"airport_code": "AAA", "region_name": "Bay"}, {"airport_code": "BBB"}],
        ),
        "airlines": table(
            spark, "airlines", [{"airline_name": "First, Ltd."}, {"airline_code": "NA"}]
        ),
    }
    input_dir = tmp_path_factory.mktemp("awkward")
    for name, df in tables.items():
        append_parquet_file(df, input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = [
        (case["query"], request.getfixturevalue(case["tables"]))
        for case in selected_cases
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            run: pool.submit(
                lambda query, input_dir: query(spark, input_dir).toArrow(), *run
            )
            for run in runs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(request, results, query, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_QUERY[query], input_dir)
    assert len(expected) > 0
    assert_same_rows(results[query, input_dir].result(), expected)
