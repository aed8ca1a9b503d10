"""Brute-force reference implementations that share no code with the corpus operators they verify."""

import math
import re
import string
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def hex_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def remove_common_lines(
    texts: list[str | None], min_docs: int
) -> list[tuple[int, int, str]]:
    """Return (line count, dropped line count, remaining text) for each text."""

    def normalize(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        line_key for lines in doc_lines for line_key in set(map(normalize, lines))
    )
    filtered_docs = [
        [
            line
            for line in lines
            if not normalize(line) or doc_freq[normalize(line)] < min_docs
        ]
        for lines in doc_lines
    ]
    return [
        (len(lines), len(lines) - len(remaining), "\n".join(remaining))
        for lines, remaining in zip(doc_lines, filtered_docs)
    ]


def measure_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[tuple[int, int, list[str]]]:
    """Return (word count, contaminated word count, matching benchmark item IDs) for each text."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    results = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                len(matched_positions),
                sorted(str(item_id) for item_id in matched_ids - {None}),
            )
        )
    return results


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(
    docs: list[tuple[int, str | None]], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in its component, whether the two IDs match) for each document."""
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in docs}
    edges = []
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles.items(), 2
    ):
        n_shared = len(left_shingles & right_shingles)
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(left_shingles) + len(right_shingles) - n_shared
        ):
            edges.append((left_id, right_id))
    component_ids = find_connected_components(list(shingles), edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def nearest(
    vectors: list[tuple[int, list[float]]],
    queries: list[tuple[int, list[float]]],
    k: int,
) -> list[tuple]:
    """Return (query ID, rank, vector ID, inner product) for the top `k` neighbours of each query."""
    rows = []
    for query_id, query in queries:
        scores = [
            (math.fsum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each match of the fixed secret detection rules."""
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text.translate(_LOWER))
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])
