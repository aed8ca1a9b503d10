"""Near-duplicate criteria and exact Jaccard comparison for a bounded number of texts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pushback.llm.arrays import parent_indices
from pushback.llm.components import union_find
from pushback.llm.superminhash import band_buckets, compute_signatures
from pushback.llm.words import NON_SPACE, Words

# Elements found in more than this fraction of the sets are counted by matrix multiplication, the rest pairwise.
_DENSITY_THRESHOLD = 1 / 16


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix whose upper triangle holds the pairwise set intersection sizes."""
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_ids = parent_indices(sizes)[order]
    frequencies = np.unique(elements, return_counts=True)[1]

    is_dense = frequencies > max(_DENSITY_THRESHOLD * len(sizes), 1)
    exact_dtype = np.float32 if is_dense.sum() < 2**24 else np.float64
    incidence = np.zeros((len(sizes), is_dense.sum()), exact_dtype)
    incidence[
        set_ids[np.repeat(is_dense, frequencies)], parent_indices(frequencies[is_dense])
    ] = 1
    overlaps = (incidence @ incidence.T).astype(np.int64)

    is_sparse = np.repeat(~is_dense & (frequencies > 1), frequencies)
    elements = elements[is_sparse]
    set_ids = set_ids[is_sparse]
    for offset in range(1, frequencies[~is_dense].max(initial=0)):
        matches = np.flatnonzero(elements[offset:] == elements[:-offset])
        np.add.at(
            overlaps.ravel(),
            set_ids[matches] * len(sizes) + set_ids[matches + offset],
            1,
        )
    return overlaps


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: texts match if their word shingle sets have a Jaccard similarity of at least `percent`.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. The number of
    LSH bands is chosen so that a pair exactly at the threshold is missed with probability at most `miss_probability`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        all_positive = (
            min(self.shingle_words, self.percent, self.band_rows, self.miss_probability)
            > 0
        )
        if not all_positive or self.percent > 100 or self.miss_probability >= 1:
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return Words(texts, NON_SPACE).shingle_sets(self.shingle_words)

    def sketch(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and its LSH bucket for every band."""
        shingles, sizes = self.shingle_sets(texts)
        return sizes, band_buckets(
            compute_signatures(shingles, sizes, self.bands * self.band_rows),
            self.band_rows,
        )

    def group(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the lowest index in each text's connected component. Matches are verified on the full shingle sets."""
        shingles, sizes = self.shingle_sets(texts)
        overlaps = _intersection_sizes(shingles, sizes)
        is_match = (
            100 * overlaps >= self.percent * (sizes[:, None] + sizes - overlaps)
        ) & (overlaps > 0)
        return union_find(len(texts), *np.nonzero(np.triu(is_match, 1)))
