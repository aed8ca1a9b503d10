"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pushback.llm.arrays import mix64, lengths_to_offsets, concat_ranges, window_hashes

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_CHUNK_BYTES + 1)], np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching the regex to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Byte classes that define word characters. Both include all bytes of non-ASCII characters.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across texts. Comparisons ignore ASCII case.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` begins at `data[text_starts[t]]` and contains `counts[t]` words,
    starting at word index `first[t]`.
    """

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes):
        self.data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES])
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = self.mask(word_bytes)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that belong to the given `byte_class`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    @cached_property
    def _lowered(self) -> bytes:
        return self.data.lower()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word: the sum of its 8-byte chunk hashes, each mixed with its offset from the word's end."""
        chunks = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self._lowered, strides=(1,)
        )

        def hash_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - offsets
            return mix64(
                mix64(
                    chunks[offsets] & _CHUNK_MASKS[np.minimum(remaining, _CHUNK_BYTES)]
                )
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.ends)
        n_extra_chunks = (self.ends - self.starts - 1) // _CHUNK_BYTES
        long_words = np.flatnonzero(n_extra_chunks)
        word_indices = np.repeat(long_words, n_extra_chunks[long_words])
        offsets = self.starts[word_indices] + _CHUNK_BYTES * concat_ranges(
            np.ones_like(long_words), n_extra_chunks[long_words]
        )
        np.add.at(hashes, word_indices, hash_chunks(offsets, self.ends[word_indices]))
        return hashes

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the lowercased words at the given indices as a binary array."""
        offsets = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._lowered)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * word_indices)

    def shingle_counts(self, width: int) -> np.ndarray:
        """Count the shingles of `width` words in each text. A shorter text counts as one, unless it has no words."""
        return np.maximum(self.counts - width + 1, self.counts > 0)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated in text order, and the count per text."""
        padded_offsets = lengths_to_offsets(self.counts + width - 1)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes
        counts = self.shingle_counts(width)
        shingles = window_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles), bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return shingles[is_first_occurrence], np.diff(
            lengths_to_offsets(is_first_occurrence)[offsets]
        )
