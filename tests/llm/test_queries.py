"""Test the predefined queries on the provided tables against reference implementations and manual labels."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from pushback.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import hex_digest


def read_sorted_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple[int, str]]:
    return [
        (doc_id, text or "")
        for doc_id, text in read_sorted_rows(data_dir, "documents", "doc_id", "text")
    ]


@pytest.fixture
def run(spark, data_dir):
    """Provide a function that runs a query, asserts its schema and returns its sorted rows."""

    def run_query(query, expected_schema: str) -> list[tuple]:
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == expected_schema
        return sorted(map(tuple, result_df.collect()))

    return run_query


def test_sentence_piece_digests(run, docs, library):
    encoded = [(doc_id, library.encode(text)) for doc_id, text in docs]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert run(queries.sentence_piece_digests, schema) == [
        (
            doc_id,
            len(ids),
            hex_digest(",".join(map(str, ids))),
            hex_digest(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]


def test_document_token_counts(run, docs, library):
    expected_counts = [
        (doc_id, len(text.encode()), len(library.encode(text))) for doc_id, text in docs
    ]
    actual = run(
        queries.document_token_counts,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    )
    assert actual == [(*row, row[2] > 4096) for row in expected_counts]


def test_document_shards(run, docs):
    actual = run(
        queries.document_shards,
        "doc_id bigint, shard_id bigint, hash_prefix string, n_bytes bigint",
    )
    assert actual == [(doc_id, 1, "", len(text.encode())) for doc_id, text in docs]


def test_quality_scores_agree_with_held_out_labels(run, docs, data_dir):
    actual = run(
        queries.quality_scores, "doc_id bigint, quality_score double, kept boolean"
    )
    predictions = {doc_id: is_kept for doc_id, _, is_kept in actual}
    non_blank_ids = {doc_id for doc_id, text in docs if text.strip()}
    labels = read_sorted_rows(data_dir, "labels", "doc_id", "quality")
    confusion = Counter(
        (label, predictions[doc_id])
        for doc_id, label in labels
        if doc_id in non_blank_ids
    )
    assert len(actual) == len(docs)
    assert (
        confusion[1, True] >= 99 * confusion[1, False]
        and confusion[0, False] > 19 * confusion[0, True]
    )


def test_license_matches(spark, data_dir, docs):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    expected = [
        (doc_id, name)
        for doc_id, text in docs
        for name, notice in notices.items()
        if notice in text
    ]
    actual = (
        queries.license_matches(spark, data_dir).select("doc_id", "license").collect()
    )
    assert expected and sorted(map(tuple, actual)) == sorted(expected)


def test_deduplicated_lines(run, docs):
    ids, texts = zip(*docs)
    expected = zip(ids, brute_force.remove_common_lines(texts, 10))
    actual = run(
        queries.deduplicated_lines,
        "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    )
    assert actual == [
        (doc_id, n_lines, n_dropped, hex_digest(text))
        for doc_id, (n_lines, n_dropped, text) in expected
    ]


def test_benchmark_contamination(run, docs, data_dir):
    ids, texts = zip(*docs)
    expected = zip(
        ids,
        brute_force.measure_contamination(
            texts, read_sorted_rows(data_dir, "benchmark", "item_id", "text")
        ),
    )
    schema = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    assert run(queries.benchmark_contamination, schema) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hex_digest(",".join(item_ids)),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in expected
    ]


def test_near_duplicate_groups(run, docs):
    actual = run(
        queries.near_duplicate_groups,
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    )
    assert actual == brute_force.find_near_duplicate_groups(docs, 3, 85)


def test_embedding_neighbours(run, data_dir):
    vectors = read_sorted_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force.nearest(
        vectors, [row for row in vectors if row[0] % 20 == 0], 20
    )
    actual = run(
        queries.embedding_neighbours,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    pairs, expected_pairs = (
        {(row[0], row[2], round(row[3], 9)) for row in rows}
        for rows in (actual, expected)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(pairs & expected_pairs) >= 0.9 * len(expected)


def test_secret_findings(run, docs):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    for row, (doc_id, text) in zip(
        run(queries.secret_findings, schema), docs, strict=True
    ):
        spans = brute_force.find_secret_spans(text)
        counts = Counter(span[0] for span in spans)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[:5] == (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            hex_digest(",".join(span_strings)),
        )
        assert set(span_strings) <= set(row[5].split(","))
