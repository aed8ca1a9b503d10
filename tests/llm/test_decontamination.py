import random

import numpy as np
import pyarrow as pa
import pytest

from pushback.llm import decontamination
from pushback.llm.decontamination import (
    NgramIndex,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from pushback.llm.words import ALPHANUMERIC, Words
from pushback.settings import BROADCAST_BYTES
from pushback.sources.tables import create_literal_table
from tests.llm.brute_force import measure_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_numbered_documents,
    prose,
)

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return create_literal_table(spark, items, "item_id long, text string")


def test_removes_contaminated_spans_and_documents(spark):
    items = benchmark(spark, [(9, TWELVE_WORDS), (10, "Très court!")])
    texts = [
        "Start: ONE, two-three four five six seven\neight nine ten eleven. Middle très COURT (end)",
        "two three four five six seven eight nine ten",
        "eleven twelve, très",
        "court TRÈS court",
        None,
    ]
    docs = make_numbered_documents(spark, texts)
    actual = collect_by_doc_id(
        find_contamination(docs, items),
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
        "kept_text",
    )
    assert actual[0] == (
        16,
        13,
        [(1, 12), (13, 15)],
        ["10", "9"],
        "Start: . Middle  (end)",
    )
    assert actual[1:] == [
        (count, 0, [], [], text) for count, text in zip([9, 3, 3, 0], texts[1:])
    ]
    assert collect_by_doc_id(drop_contaminated(docs, items), "text") == [
        (text,) for text in texts[1:]
    ]
    assert collect_by_doc_id(cut_contamination(docs, items), "text") == [
        row[-1:] for row in actual
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 20_000])
def test_matches_brute_force_with_single_or_sharded_index(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    monkeypatch.setattr(decontamination, "_SMALLEST_PART_BYTES", 1)
    rng = random.Random(0)
    items = [(item_id, prose(1 + item_id, item_id)) for item_id in range(30)]
    items += [items[5], (29, TWELVE_WORDS), (30, items[20][1]), (None, "no id here")]
    items += [(31, None), (32, " .. "), (33, "la " * 12)]
    passages = [text for _, text in items if text]
    texts = [
        " ".join(
            passage[rng.choice([0, 0, 9]) :] for passage in rng.sample(passages, 3)
        )
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        "la " * 40,
        f"{prose(30_000, 99)} {TWELVE_WORDS}",
    ]
    actual = find_contamination(
        make_numbered_documents(spark, texts), benchmark(spark, items)
    )
    assert collect_by_doc_id(
        actual, "n_words", "n_hit", "item_ids"
    ) == measure_contamination(texts, items)


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_by_doc_id(
        find_contamination(
            make_numbered_documents(spark, [TWELVE_WORDS]), benchmark(spark, [])
        ),
        "n_words",
        "n_hit",
    ) == [(12, 0)]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words.starts), np.uint64))
    )
    index = NgramIndex(
        pa.table({"item_id": ["a", "b", "c"], "text": ["red fox", "red hen", "owl"]}),
        width=10,
    )
    matches = index.occurrences(
        Words([b"a red hen and an owl, red", b"fox"], ALPHANUMERIC)
    )
    assert matches[:, :2].tolist() == [[1, 3], [5, 6]]
    assert index.item_ids(matches[:, 2]) == ["b", "c"]
