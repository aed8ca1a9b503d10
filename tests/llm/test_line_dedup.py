import random

import numpy as np
import pytest

from pushback.llm import line_dedup
from pushback.llm.line_dedup import LineIndex, drop_common_lines
from pushback.llm.perfect_hash import PerfectHash
from pushback.settings import BROADCAST_BYTES
from tests.llm.brute_force import remove_common_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    make_numbered_documents,
)

RESULT_COLUMNS = "n_lines", "n_dropped", "kept_text"


@pytest.mark.parametrize("count", [0, 1, 2, 64, 50_000])
def test_perfect_hash_assigns_unique_slot_to_each_key(count):
    keys = np.column_stack([np.arange(count) // 3, np.arange(count) % 3]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes <= 4 * count + 256
    assert perfect_hash.slots(keys + np.uint64(5)).max(initial=-1) < count


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_drops_lines_occurring_in_at_least_ten_documents(spark):
    texts = [f"own {i}\n nine\nnine\n\n\tTEN É \r" for i in range(9)] + [
        "ten É\n\nten é"
    ]
    result = collect_by_doc_id(
        drop_common_lines(make_numbered_documents(spark, texts)), *RESULT_COLUMNS
    )
    assert result[0] == (5, 1, "own 0\n nine\nnine\n")
    assert result[9] == (3, 1, "\nten é")


def test_duplicate_rows_count_as_separate_documents(spark):
    docs = documents(spark, [(1, "same")] * 10 + [(2, None)] * 10)
    assert (
        collect_by_doc_id(drop_common_lines(docs), *RESULT_COLUMNS)
        == [(1, 1, "")] * 10 + [(1, 0, None)] * 10
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_sharded_index_matches_brute_force_with_and_without_broadcast(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 100)
    rng = random.Random(0)
    lines = [*generate_words(300, 0), "", "  "]
    texts = [
        "\n".join(["Menu", *rng.choices(lines, k=rng.randint(0, 9))])
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS[1:], *texts[:3], "\n".join(lines * 100)]
    docs = make_numbered_documents(spark, texts)
    index = LineIndex.build(docs, lines_per_shard=50)
    assert index.n_shards > 3
    assert collect_by_doc_id(
        drop_common_lines(docs, 5, index), *RESULT_COLUMNS
    ) == remove_common_lines(texts, 5)


def test_rejects_threshold_below_index_min_count(spark):
    docs = make_numbered_documents(spark, ["a"])
    with pytest.raises(ValueError):
        drop_common_lines(
            docs, min_docs=2, index=LineIndex(docs, n_shards=1, min_count=3)
        )
