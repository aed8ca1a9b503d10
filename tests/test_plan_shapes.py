"""Properties of the physical plans that the library relies on at scale."""

import re
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from pushback.operators.feed import winning_messages
from pushback.operators.lookup import KeyTotals, lookup
from pushback.plans import network, quality, reports, timetable, training
from pushback.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from pushback.sources.scratch import materialize
from pushback.sources.tables import read_table
from tests.rows import flights, messages, random_flights, random_messages, values


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_columns_and_pushes_down_null_filters(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(reports.delay_by_route(spark, data_dir))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "airline_code",
        "origin",
        "dest",
        "dep_delay",
        "arr_delay",
    ]
    assert "PushedFilters: [IsNotNull(dep_delay)" in plan


def test_scoring_avoids_shuffles_and_python_udfs(spark, data_dir):
    plan = get_physical_plan(training.score_flights(spark, data_dir))
    assert plan.count("BroadcastHashJoin") == 12
    assert plan.count("md5(") == 1
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    for df in (
        timetable.riskiest_planned_departures(spark, data_dir),
        winning_messages(read_table(spark, data_dir, "flight_feed")),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial",
            get_physical_plan(df),
        )


@pytest.mark.parametrize(
    "query, shuffles",
    [(network.knock_on_delay_chains, 1), (quality.repeated_flight_audit, 2)],
)
def test_delay_chains_and_duplicate_audit_limit_shuffles_and_avoid_explode(
    spark, data_dir, configure, query, shuffles
):
    configure(BROADCAST_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "explode" not in plan


def test_model_tables_share_one_broadcast_budget(spark, configure):
    df = spark.range(100).selectExpr("id % 10 AS few", "id % 20 AS more", "id AS most")
    totals = KeyTotals.compute(
        df, {name: [name] for name in df.columns}, {"flights": "1"}
    )
    configure(BROADCAST_BYTES.key, totals.sizes["most"])
    joined_df = totals.attach(df, F.col("flights"), "with_{}")
    assert get_physical_plan(joined_df).count("BroadcastHashJoin") == 2
    assert values(joined_df, "with_few", "with_more", "with_most") == [(10, 5, 1)] * 100


@pytest.fixture
def hot_key_join(spark, configure) -> DataFrame:
    """Return a join to a lookup table too large to broadcast, where a third of the rows share one join key."""
    configure(BROADCAST_BYTES.key, 1000)
    configure(HOT_KEY_ROWS.key, 25_000)
    configure("spark.sql.shuffle.partitions", 400)
    lookup_df = materialize(
        spark.range(1000).selectExpr("id AS key", "2 * id AS twice")
    )
    skewed_df = spark.range(0, 600_000, 1, 32).withColumn(
        "key", F.expr("if(id % 3 = 0, 7, id % 1000)")
    )
    return lookup(skewed_df, lookup_df, ["key"])


def test_large_lookup_uses_sort_merge_join_with_salted_hot_keys(
    hot_key_join, configure
):
    configure("spark.sql.adaptive.enabled", False)
    partition_sizes = values(
        hot_key_join.filter("twice = 2 * key").groupBy(F.spark_partition_id()).count(),
        "count",
    )
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 60_000
    assert get_physical_plan(hot_key_join).count("SortMergeJoin") == 1


def test_large_lookup_replicates_only_hot_keys(hot_key_join, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 4)
    execution = hot_key_join._jdf.queryExecution()
    assert execution.toRdd().count() == 600_000
    node = execution.executedPlan()
    while node.nodeName() != "Generate":
        node = node.children().last()
    assert 1000 < node.metrics().apply("numOutputRows").value() < 1020


def test_aqe_splits_skewed_partitions_despite_downstream_group_by_on_join_key(
    hot_key_join, configure
):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    grouped_df = hot_key_join.groupBy("key", "twice").max("id")
    assert [row.twice == 2 * row.key for row in grouped_df.collect()] == [True] * 1000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(grouped_df)


def assert_months_are_written_unsorted(
    spark, tmp_path, monkeypatch, query, writes: int
) -> None:
    flights(spark, *random_flights(100)).write.parquet(
        str(tmp_path / "flights.parquet")
    )
    messages(spark, *random_messages(50, range(100))).write.parquet(
        str(tmp_path / "flight_feed.parquet")
    )
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    skip_execution = (
        spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    )
    recorded_writes = []
    original_save = DataFrameWriter.save

    def save_and_record_plan(writer: DataFrameWriter, path: str, **options) -> None:
        original_save(writer, path, **options)
        if path.endswith("curated/streaming"):
            command = writer._jwrite.saveCommand(spark._jvm.scala.Option.apply(path))
            plan = (
                spark._jsparkSession.sessionState()
                .executePlan(command, skip_execution)
                .executedPlan()
            )
            recorded_writes.append(
                (plan.toString(), int(spark.conf.get(max_writers_key)))
            )

    monkeypatch.setattr(DataFrameWriter, "save", save_and_record_plan)
    query(spark, str(tmp_path))
    assert len(recorded_writes) == writes
    for plan, max_writers in recorded_writes:
        assert "WriteFiles" in plan and not re.search(
            r"Sort \[month|partitioning\(month", plan
        )
        assert max_writers > 12
    assert spark.conf.get(max_writers_key, None) is None


def test_reload_does_not_sort_either_write_by_month(spark, tmp_path, monkeypatch):
    assert_months_are_written_unsorted(
        spark, tmp_path, monkeypatch, reports.month_folder_reload, writes=2
    )


def test_slice_is_written_without_sorting_by_month(spark, tmp_path, monkeypatch):
    assert_months_are_written_unsorted(
        spark, tmp_path, monkeypatch, reports.month_slice, writes=1
    )


def test_monthly_job_does_not_sort_clean_layer_by_month(spark, tmp_path, monkeypatch):
    assert_months_are_written_unsorted(
        spark, tmp_path, monkeypatch, reports.monthly_extract_job, writes=1
    )


@pytest.mark.parametrize("own_limit", ["0", "4", "40"])
def test_slice_is_written_unsorted_with_any_concurrent_writer_limit(
    spark, tmp_path, monkeypatch, configure, own_limit
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"

    def run_slice_with_writer_limit(spark, input_dir: str) -> None:
        configure(max_writers_key, own_limit)
        reports.month_slice(spark, input_dir)
        assert spark.conf.get(max_writers_key, None) == own_limit
        spark.conf.unset(max_writers_key)

    assert_months_are_written_unsorted(
        spark, tmp_path, monkeypatch, run_slice_with_writer_limit, writes=1
    )


def test_monthly_job_writes_unsorted_when_concurrent_job_finishes_first(
    spark, tmp_path, monkeypatch
):
    first_saving = Event()
    second_saving = Event()
    first_done = Event()

    def run_concurrent_jobs(spark, input_dir: str) -> None:
        original_save = DataFrameWriter.save

        def synchronized_save(writer: DataFrameWriter, path: str, **options) -> None:
            if path.endswith("curated/streaming"):
                ready, resume = (
                    (second_saving, first_done)
                    if first_saving.is_set()
                    else (first_saving, second_saving)
                )
                ready.set()
                assert resume.wait(300)
            original_save(writer, path, **options)

        monkeypatch.setattr(DataFrameWriter, "save", synchronized_save)
        with ThreadPoolExecutor() as pool:
            first_future = pool.submit(reports.monthly_extract_job, spark, input_dir)
            first_future.add_done_callback(lambda _: first_done.set())
            assert first_saving.wait(300)
            second_df = reports.monthly_extract_job(spark, input_dir)
        assert sorted(second_df.collect()) == sorted(first_future.result().collect())

    assert_months_are_written_unsorted(
        spark, tmp_path, monkeypatch, run_concurrent_jobs, writes=2
    )
