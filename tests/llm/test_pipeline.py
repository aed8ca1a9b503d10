from collections import Counter

import pytest

import corpus_pipeline
from pushback.sources.tables import create_literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_corrupted_text,
    prose,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Share this page with a friend."
QUESTION = prose(25, 5000)


def make_corpus(spark, rows):
    full_rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows]
    return create_literal_table(spark, full_rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("tables")
    create_literal_table(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(str(tables_dir / "benchmark.parquet"))
    return str(tables_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, library, tables
):
    clean_texts = {doc_id: prose(150 + doc_id, doc_id) for doc_id in range(100)}
    rows = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 12 else text)
        for doc_id, text in clean_texts.items()
    ]
    rows += [(100 + i, generate_corrupted_text(80, i)) for i in range(24)]
    rows += [
        (200, clean_texts[0]),
        (201, clean_texts[50]),
        (202, clean_texts[51] + " The end."),
        (203, FOOTER),
        (204, None),
    ]
    rows += [(205, f"{prose(60, 205)} {QUESTION} {prose(60, 206)}")]
    make_corpus(spark, rows).write.parquet(f"{tables}/documents.parquet")
    result = collect_by_doc_id(
        corpus_pipeline.run(spark, tables), "doc_id", "token_ids", "is_lossless"
    )
    assert result == [
        (doc_id, library.encode(text), True) for doc_id, text in clean_texts.items()
    ]


def test_remove_common_lines_updates_character_count(spark, tables):
    docs = make_corpus(
        spark, [(doc_id, f"{FOOTER}\né{doc_id}") for doc_id in range(10)]
    )
    result_df = corpus_pipeline.remove_common_lines(spark, docs, tables)
    assert collect_by_doc_id(result_df, "text", "n_chars") == [
        (f"é{doc_id}", 2) for doc_id in range(10)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, library, tables, name, stage
):
    clean_rows = [
        (None, prose(80, 1)),
        (20, prose(30_000, 2)),
        *[(21, prose(80, 3))] * 2,
    ]
    extra_columns = [
        "kept",
        "kept_text",
        "n_hit",
        "text_key",
        "leader",
        "row",
        "token_ids",
    ]
    docs = make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS), *clean_rows]).selectExpr(
        "*", *(f"'mine' AS {column}" for column in extra_columns)
    )
    result_df = stage(spark, docs, tables)
    rows = result_df.collect()
    id_counts = Counter(row.doc_id for row in rows)
    assert (id_counts[None], id_counts[20], id_counts[21]) == (
        1,
        1,
        1 if name == "near_dedup" else 2,
    )
    assert [id_counts[blank_id] for blank_id in range(4)] == [
        0 if name == "quality_classifier" else 1
    ] * 4
    if stage is not corpus_pipeline.encode_pieces:
        assert result_df.dtypes == docs.dtypes
        assert set(rows) <= set(docs.collect())
    empty_df = stage(spark, docs.limit(0), tables)
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []
