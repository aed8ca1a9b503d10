"""Shared contract tests for document operators: empty tables, edge-case rows and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.llm.decontamination import find_contamination
from pushback.llm.licenses import scan_licenses
from pushback.llm.line_dedup import drop_common_lines
from pushback.llm.near_dedup import find_near_duplicates
from pushback.llm.quality import QualityModel
from pushback.llm.secret_scan import scan_secrets
from pushback.llm.sentence_pieces import round_trip
from pushback.llm.sharding import assign_shards
from pushback.llm.token_counts import count_tokens
from pushback.sources.tables import create_literal_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, prose(40, 1) + " All rights reserved.")] * 2,
    (20, prose(40, 2)),
    (None, "no id"),
]
INTERNAL_COLUMN_NAMES = [
    "text_key",
    "count",
    "node",
    "slot",
    "address",
    "row",
    "words",
    "shingle",
    "_0",
    "dotted.name",
]


def contamination(docs: DataFrame) -> DataFrame:
    return find_contamination(
        docs,
        create_literal_table(
            docs.sparkSession, [(1, "no id")], "item_id long, text string"
        ),
    )


def quality(docs: DataFrame) -> DataFrame:
    return QualityModel.fit(docs).score(docs)


COLUMN_ADDING_OPERATORS = [
    round_trip,
    count_tokens,
    assign_shards,
    quality,
    drop_common_lines,
    contamination,
    scan_secrets,
]
REPORT_OPERATORS = [scan_licenses, find_near_duplicates]


@pytest.mark.parametrize("operator", COLUMN_ADDING_OPERATORS + REPORT_OPERATORS)
def test_operator_handles_extra_columns_and_empty_input(spark, library, operator):
    docs = documents(spark, ROWS)
    baseline_df = operator(docs)
    output_columns = [name for name in baseline_df.columns if name not in docs.columns]
    colliding_columns = [
        name.upper() for name in output_columns
    ] + INTERNAL_COLUMN_NAMES
    result_df = operator(
        docs.select("*", *(F.lit(name).alias(name) for name in colliding_columns))
    )
    rows = result_df.collect()

    def comparison_key(row) -> str:
        return str([row[name] for name in baseline_df.columns])

    assert rows and Counter(map(comparison_key, rows)) == Counter(
        map(comparison_key, baseline_df.collect())
    )
    if operator in COLUMN_ADDING_OPERATORS:
        assert (
            result_df.columns == docs.columns + INTERNAL_COLUMN_NAMES + output_columns
        )
        assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
        assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)

    empty_df = operator(documents(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []
