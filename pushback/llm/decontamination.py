"""Find and remove passages in training documents that also occur in a benchmark.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The benchmark's n-grams are broadcast
as a hash set. Every sliding window of every document is looked up in it, and each match is verified word by word.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.llm.arrays import parent_indices, concat_ranges, window_hashes
from pushback.llm.batches import add_columns, string_array, utf8_bytes
from pushback.llm.packing import pack_columns, unpack_columns
from pushback.llm.text_keys import join_by_text_key, text_key
from pushback.llm.words import ALPHANUMERIC, Words
from pushback.settings import BROADCAST_BYTES
from pushback.sources.scratch import materialize

DEFAULT_WINDOW_WORDS = 10

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>, kept_text string"
# Index overhead per benchmark word, excluding the four bytes per word of the n-gram that starts at it.
_INDEX_BYTES_PER_WORD = 64
# Each benchmark part requires a pass over the documents, so this minimum applies even when broadcasts are disabled.
_SMALLEST_PART_BYTES = 1024 * 1024


class NgramIndex:
    """An index of distinct benchmark n-grams, sorted by hash, storing the words and source items of each."""

    def __init__(self, items: pa.Table, width: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = Words(utf8_bytes(items["text"]), ALPHANUMERIC)
        encoded = words.spelled(np.arange(len(words.starts))).dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()

        counts = words.shingle_counts(width)
        item_indices = parent_indices(counts)
        starts = concat_ranges(words.first[:-1], counts)
        lengths = np.minimum(words.counts, width)[item_indices]
        self._lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(starts), np.uint64)
        ngrams = np.full((len(starts), width), -1, np.int32)
        for length in self._lengths:
            rows = np.flatnonzero(lengths == length)
            hashes[rows] = window_hashes(words.hashes, length)[starts[rows]]
            for offset in range(length):
                ngrams[rows, offset] = word_ids[starts[rows] + offset]

        order = np.argsort(hashes)
        hashes = hashes[order]
        ngrams = ngrams[order]
        self._items = item_indices[order]
        unique = np.flatnonzero(
            np.diff(ngrams, axis=0, prepend=np.int32(-2)).any(axis=1)
        )
        self._hashes = hashes[unique]
        self._grams = ngrams[unique]
        self._first_item = np.append(unique, len(order))
        prefix_bits = len(unique).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def occurrences(self, words: Words) -> np.ndarray:
        """Return one row (start word, end word, n-gram id) per match, sorted by start word."""
        matches = np.concatenate(
            [
                np.zeros((0, 3), np.int64),
                *(self._find(words, length) for length in self._lengths),
            ]
        )
        return matches[np.argsort(matches[:, 0])]

    def _find(self, words: Words, length: int) -> np.ndarray:
        hashes = window_hashes(words.hashes, length)
        starts = np.flatnonzero(self._occupied[(hashes >> self._shift).view(np.int64)])
        low, high = (
            np.searchsorted(self._hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngram_ids = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )

        text_ends = words.first[np.searchsorted(words.first, starts, "right")]
        is_candidate = (starts + length <= text_ends) & (
            (self._grams[ngram_ids] >= 0).sum(axis=1) == length
        )
        starts, ngram_ids = starts[is_candidate], ngram_ids[is_candidate]
        for offset in range(length):
            is_match = pc.equal(
                words.spelled(starts + offset),
                self._vocabulary.take(self._grams[ngram_ids, offset]),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            starts, ngram_ids = starts[is_match], ngram_ids[is_match]
        return np.column_stack([starts, starts + length, ngram_ids])

    def item_ids(self, ngram_ids: np.ndarray) -> list[str]:
        """Return the ids of the benchmark items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        starts = self._first_item[ngram_ids]
        item_indices = self._items[
            concat_ranges(starts, self._first_item[ngram_ids + 1] - starts)
        ]
        return self._item_ids.take(np.unique(item_indices)).drop_null().to_pylist()


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (start, end) spans."""
    spans = spans[np.argsort(spans[:, 0])]
    max_ends = np.maximum.accumulate(spans[:, 1])
    has_gap = spans[1:, 0] > max_ends[:-1]
    return np.column_stack(
        [spans[np.append(True, has_gap), 0], max_ends[np.append(has_gap, True)]]
    )


def _remove_spans(words: Words, row: int, spans: np.ndarray) -> bytes:
    first_words, last_words = (words.first[row] + spans - [0, 1]).T
    starts = [words.text_starts[row], *words.ends[last_words]]
    ends = [*words.starts[first_words], words.text_starts[row + 1] - 1]
    return b"".join(words.data[start:end] for start, end in zip(starts, ends))


def _scan_batch(
    index: NgramIndex, texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
) -> list:
    """Compute the `_RESULT_SCHEMA` columns, merging matches from this index with those from previous passes."""
    output_texts = utf8_bytes(texts)
    words = Words(output_texts, ALPHANUMERIC)
    spans_by_row = defaultdict(list)
    items_by_row = defaultdict(set)
    matches = index.occurrences(words)
    bounds = np.searchsorted(matches[:, 0], words.first)
    for row in np.flatnonzero(np.diff(bounds)).tolist():
        row_matches = matches[bounds[row] : bounds[row + 1]]
        spans_by_row[row].append(row_matches[:, :2] - words.first[row])
        items_by_row[row].update(index.item_ids(row_matches[:, 2]))
    for row in pc.indices_nonzero(prior_spans.is_valid()).to_pylist():
        spans_by_row[row].append(np.column_stack(prior_spans[row].values.flatten()))
        items_by_row[row].update(prior_item_ids[row].as_py())

    n_hit = [0] * len(output_texts)
    hit_spans = [[]] * len(output_texts)
    item_ids = [[]] * len(output_texts)
    for row, span_arrays in spans_by_row.items():
        merged = _merge_spans(np.concatenate(span_arrays))
        n_hit[row], hit_spans[row] = np.diff(merged).sum(), list(
            map(tuple, merged.tolist())
        )
        item_ids[row], output_texts[row] = sorted(items_by_row[row]), _remove_spans(
            words, row, merged
        )
    return [words.counts, n_hit, hit_spans, item_ids, string_array(output_texts, texts)]


def _scan(
    docs: DataFrame, index: NgramIndex, prior_hits: DataFrame | None
) -> DataFrame:
    if prior_hits is None:
        null = F.lit(None)
        docs = docs.withColumns(
            {
                "hit_spans": null.cast(_SPANS_TYPE),
                "item_ids": null.cast("array<string>"),
            }
        )
    else:
        docs = join_by_text_key(docs, prior_hits)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    inputs = ["text", "hit_spans", "item_ids"]
    return add_columns(
        docs,
        inputs,
        _RESULT_SCHEMA,
        lambda *columns: _scan_batch(broadcast_index.value, *columns),
    )


def _split_benchmark(benchmark: DataFrame, width: int) -> Iterator[DataFrame]:
    """Hash-partition the benchmark items into enough parts for each part's index to fit the broadcast limit."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_words = F.regexp_count("text", F.lit(r"(?i)[0-9a-z\x{80}-\x{10FFFF}]+")).cast(
        "long"
    )
    n_bytes = (
        items.agg(
            F.sum(
                n_words * (_INDEX_BYTES_PER_WORD + 4 * width) + F.octet_length("text")
            )
        ).first()[0]
        or 1
    )
    n_parts = math.ceil(
        n_bytes / max(BROADCAST_BYTES.get(benchmark.sparkSession), _SMALLEST_PART_BYTES)
    )
    return (
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_parts) == part)
        for part in range(n_parts)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Flag the words in each document covered by an n-gram of `window_words` words from a benchmark item.

    `benchmark` has columns `item_id` and `text`. A shorter item must match in full, and one with no words never
    matches. Adds `n_words`, `n_hit`, `hit_spans` (zero-based word indices, end exclusive), `item_ids` (deduplicated
    and sorted as strings) and `kept_text` (the text with the spans removed; nulls are preserved). An item with a null
    id still matches, but is omitted from `item_ids`.

    The documents are scanned once without a shuffle, unless the benchmark's index would exceed
    `spark.pushback.broadcastBytes`. In that case the benchmark is split, and each part takes one pass.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    *first_parts, last_part = _split_benchmark(benchmark, window_words)
    prior_hits = None
    for part in first_parts:
        hits = _scan(
            docs.select("text"), NgramIndex(part.toArrow(), window_words), prior_hits
        ).filter("n_hit > 0")
        prior_hits = materialize(
            hits.select(text_key(), "hit_spans", "item_ids").distinct()
        )
    return _scan(docs, NgramIndex(last_part.toArrow(), window_words), prior_hits)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no `find_contamination` matches, keeping only the input columns."""
    return unpack_columns(
        find_contamination(pack_columns(docs), benchmark, window_words).filter(
            "n_hit = 0"
        )
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Remove the spans matched by `find_contamination` from `text`, keeping all rows and only the input columns."""
    return unpack_columns(
        find_contamination(pack_columns(docs), benchmark, window_words),
        text=F.col("kept_text"),
    )
