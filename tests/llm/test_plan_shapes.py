"""Tests for the physical plan properties that the corpus operators rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from pushback.llm import queries
from pushback.sources import scratch


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        queries.sentence_piece_digests,
        queries.document_token_counts,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
    ],
)
def test_plan_has_single_map_in_arrow_and_no_shuffle_or_join(
    spark, data_dir, library, query
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan and "Join" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_license_scan_reads_documents_once_without_python_udfs(
    spark, data_dir, monkeypatch
):
    plans, original_store = [], scratch._store

    def store_spy(df: DataFrame, path: str) -> DataFrame:
        plans.append(get_executed_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    plans.append(get_executed_plan(queries.license_matches(spark, data_dir)))
    assert sum("struct<doc_id:bigint,text:string>" in plan for plan in plans) == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
