import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from pushback.llm.components import connected_components
from pushback.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from pushback.llm.similarity import Similarity
from pushback.llm.superminhash import draw_slot_candidates, compute_signatures
from pushback.settings import BROADCAST_BYTES
from pushback.sources.tables import create_literal_table
from tests.llm.brute_force import find_near_duplicate_groups, find_connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, prose

TRIGRAM_SIMILARITY = Similarity(shingle_words=3, percent=85)


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_adversarial_corpus() -> list[tuple[int, str | None]]:
    """Generate a large cluster with outliers, a long chain, shared boilerplate, borderline pairs and edge cases."""
    base_words, chain_words, boilerplate, short_words = (
        generate_words(count, count) for count in (100, 300, 60, 22)
    )
    word_lists = [
        replace_random_words(base_words, 1 + seed % 3, seed) for seed in range(90)
    ]
    word_lists += [chain_words[start : start + 60] for start in range(0, 200, 4)]
    word_lists += [
        boilerplate + generate_words(3 + seed % 25, 1000 + seed) for seed in range(70)
    ]
    word_lists += [short_words, short_words[:19], short_words[4:]]
    long_text = prose(30_000, 7)
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\nWORDS ",
        long_text,
        long_text + " More.",
    ]
    texts += [long_text[: len(long_text) // 2] + prose(15_000, 8)] + [texts[0]] * 100
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def test_early_termination_preserves_signatures():
    n_slots = 16
    sizes = np.array([1, 0, 2, 5, 30, 400])
    elements = (
        np.random.default_rng(0).integers(2**63, size=sizes.sum()).astype(np.uint64)
    )
    expected = np.full((len(sizes), n_slots), 2**64 - 1, np.uint64)
    for set_index, element in zip(np.repeat(np.arange(len(sizes)), sizes), elements):
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            (candidate,), (swap_index,) = draw_slot_candidates(
                np.array([element]), rank, n_slots
            )
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_index, permutation[rank]] = min(
                expected[set_index, permutation[rank]], candidate
            )
    assert np.array_equal(compute_signatures(elements, sizes, n_slots), expected)


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**63, size=(2000, 40)).astype(np.uint64)
    left, right = (
        compute_signatures(subsets.ravel(), np.full(2000, 30), 120)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 120)


def test_pairs_at_threshold_share_lsh_bucket():
    word_lists = [generate_words(102, seed) for seed in range(2000)]
    full_buckets, truncated_buckets = (
        TRIGRAM_SIMILARITY.sketch(
            [" ".join(words[:end]).encode() for words in word_lists]
        )[1]
        for end in (102, 87)
    )
    assert (full_buckets == truncated_buckets).any(axis=1).all()


def test_single_tile_groups_match_brute_force():
    texts = [text or "" for _, text in make_adversarial_corpus()]
    expected = [
        component_id
        for _, _, component_id, _ in find_near_duplicate_groups(
            list(enumerate(texts)), 3, 85
        )
    ]
    assert (
        TRIGRAM_SIMILARITY.group([text.encode() for text in texts]).tolist() == expected
    )


@pytest.mark.parametrize(("block_texts", "broadcast_bytes"), [(500, 2**24), (4, 0)])
def test_groups_match_brute_force_across_block_sizes_and_join_strategies(
    spark, configure, block_texts, broadcast_bytes
):
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    rows = make_adversarial_corpus()
    actual = find_near_duplicates(
        documents(spark, rows), TRIGRAM_SIMILARITY, block_texts
    )
    assert sorted(map(tuple, actual.collect())) == find_near_duplicate_groups(
        rows, 3, 85
    )


def test_merges_connected_components_across_tasks(spark):
    nodes = random.Random(0).sample(range(10_000), 150)
    edges = [
        *pairwise(nodes[:90]),
        *((nodes[90], leaf) for leaf in nodes[91:140]),
        *zip(nodes[140::2], nodes[141::2]),
    ]
    actual = connected_components(
        create_literal_table(spark, edges + edges[:5], "node long, other long"),
        links_per_task=25,
    )
    assert dict(map(tuple, actual.collect())) == find_connected_components(nodes, edges)


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(100, seed) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (6, text_a + " End"),
        (6, text_c),
        *[(None, text_b), (7, "")] * 2,
    ]
    docs = documents(spark, rows)
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in find_near_duplicates(docs).collect()
    )
    assert actual == {
        (None, 5, False): 1,
        (5, 5, True): 2,
        (6, 5, False): 1,
        (None, None, True): 2,
        (6, 6, True): 1,
        (7, 7, True): 2,
    }
    deduplicated = Counter(map(tuple, drop_near_duplicates(docs).collect()))
    assert deduplicated == {
        (5, text_a): 1,
        (None, text_b): 1,
        (6, text_c): 1,
        (7, ""): 2,
    }
