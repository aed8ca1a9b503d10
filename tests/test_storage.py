"""Tests for the data lake, updatable tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pushback.errors import IncompleteDatasetError
from pushback.operators.cleaning import clean
from pushback.sources import files, scratch
from pushback.sources.lake import CLEAN_FLIGHTS, Dataset, Lake
from pushback.sources.table_set import TableSet
from tests.comparison import assert_same_rows
from tests.rows import SimulatedCrash, flights, random_flights, stop, values


@pytest.mark.parametrize("detail_format", ["parquet", "csv"])
def test_dataset_round_trips_after_repeated_writes(spark, lake, detail_format):
    edge_case_row = {"remarks": ' said "go", left\\ 雷 ' * 2000, "cancelled": False}
    df = clean(flights(spark, edge_case_row, *random_flights(60)))
    for _ in range(2):
        replace(lake, detail_format=detail_format).write(CLEAN_FLIGHTS, df)
    assert_same_rows(lake.read(CLEAN_FLIGHTS), df)


def test_read_rejects_missing_or_partially_overwritten_dataset(
    spark, lake, monkeypatch
):
    with pytest.raises(IncompleteDatasetError):
        lake.read(CLEAN_FLIGHTS)
    lake.write_partitions(CLEAN_FLIGHTS, flights(spark, {}), "fl_number")
    monkeypatch.setattr(Lake, "declare", stop)
    with pytest.raises(SimulatedCrash):
        lake.write_partitions(CLEAN_FLIGHTS, flights(spark, {}), "fl_number")
    with pytest.raises(IncompleteDatasetError):
        lake.read(CLEAN_FLIGHTS)


def test_write_partitions_rejects_mixed_file_formats(spark, lake):
    lake.write_partitions(CLEAN_FLIGHTS, flights(spark, {}), "fl_number")
    with pytest.raises(ValueError, match="another format"):
        replace(lake, detail_format="csv").write_partitions(
            CLEAN_FLIGHTS, flights(spark, {}), "fl_number"
        )
    assert lake.read(CLEAN_FLIGHTS).count() == 1


def test_live_report_stays_readable_during_overwrite(spark, lake, monkeypatch):
    report = Dataset("live", "report", stays_readable=True)
    lake.write(report, spark.range(1))
    snapshot_df = lake.read(report)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableSet, "commit", stop)
        lake.write(report, spark.range(2))
    assert lake.read(report).count() == 1
    lake.write(report, spark.range(3))
    assert (snapshot_df.count(), lake.read(report).count()) == (1, 3)


def add_ids(tables: TableSet, *ids: int) -> None:
    df = tables.spark.range(1000).filter(F.col("id").isin(list(ids)))
    partitions = {row_id // 10 for row_id in ids}
    if "ids" in tables:
        df = df.union(tables.read("ids", partitions))
    tables.write_parts("ids", df.withColumn("part", F.expr("id div 10")), partitions)
    tables.write("total", tables.read("ids").agg(F.sum("id").alias("total")))


def read_ids_and_total(spark, root: Path) -> tuple:
    tables = TableSet(spark, str(root))
    return sorted(values(tables.read("ids"), "id")), values(
        tables.read("total"), "total"
    )


def test_commit_is_atomic_across_tables(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    add_ids(tables, 1, 11)
    tables.commit()

    add_ids(TableSet(spark, str(tmp_path)), 2, 22)
    (tmp_path / "_commit_0.json").write_text('{"version": 2, "tab')
    assert read_ids_and_total(spark, tmp_path) == ([1, 11], [12])

    for ids in [(3,), (), (4, *range(100, 200, 10))]:
        tables = TableSet(spark, str(tmp_path))
        add_ids(tables, *ids)
        tables.commit()
    assert read_ids_and_total(spark, tmp_path) == (
        [1, 3, 4, 11, *range(100, 200, 10)],
        [1469],
    )


def test_update_rewrites_only_affected_partitions(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    add_ids(tables, 1, 11)
    tables.commit()
    files_before = {
        partition: tables.read("ids", [partition]).inputFiles() for partition in (0, 1)
    }
    add_ids(tables, 12)
    tables.commit()
    assert tables.read("ids", [0]).inputFiles() == files_before[0]
    assert not set(tables.read("ids", [1]).inputFiles()) & set(files_before[1])


def test_materialized_tables_use_shared_folder_and_are_cleaned_up(spark):
    with scratch.materialized(spark.range(3)) as materialized_df:
        assert sorted(values(materialized_df, "id")) == [0, 1, 2]
        folder = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    assert folder.parent == Path(urlparse(scratch.get_shared_folder(spark)).path)
    assert not folder.exists()


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(SimulatedCrash), files.TemporaryFolder(
        spark, str(tmp_path)
    ) as folder:
        Path(folder, "scrap").touch()
        stop()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_local_mode_falls_back_to_temporary_checkpoint_dir():
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        scratch.get_shared_folder(session)
        == scratch.get_shared_folder(session)
        == folders[1]
    )
    assert Path(folders[1]).is_dir()


def test_cluster_requires_explicit_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
