"""Count byte-pair encoding (BPE) tokens without building the token sequences."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pushback.llm.arrays import lengths_to_offsets
from pushback.llm.batches import add_columns, utf8_bytes
from pushback.llm.vocabulary import SegmentCache, Vocabulary, merge_symbols, read_model


class TokenCounter:
    """Counts tokens as the number of initial symbols minus the number of merges, using a heap over a linked list."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self._alphabet = frozenset(
            piece for piece in self.vocabulary.ranks if len(piece) == 1
        )
        self._counts = SegmentCache(self._count_segment)

    def _count_segment(self, segment: str) -> int:
        n_symbols = len(segment)
        if not self._alphabet.issuperset(segment):
            n_symbols = sum(
                1 if character in self._alphabet else len(character.encode())
                for character in segment
            )
        _, n_merges = merge_symbols(segment, self.vocabulary.ranks)
        return n_symbols - n_merges

    def count(self, texts: list[bytes]) -> np.ndarray:
        segments = self.vocabulary.segment(texts)
        counts = np.array(
            [self._counts[segment] for segment in segments.distinct], np.int64
        )
        return np.diff(lengths_to_offsets(counts[segments.order])[segments.first])


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> TokenCounter:
    """Return this Python worker's counter, which is reused across tasks along with its segment cache."""
    return TokenCounter(model)


def count_tokens(
    docs: DataFrame, model_path: str | None = None, check_every: int = 1000
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns for the full text, using a SentencePiece BPE model.

    Both are 0 for null or empty text. BOS and EOS tokens are not counted, strings such as `<s>` are treated as plain
    text, and out-of-vocabulary characters count as one token per byte. On rank ties, the leftmost pair merges first.
    One in every `check_every` texts per batch is validated against sentencepiece, so an unsupported model type fails
    the job.
    """
    model = read_model(model_path)

    def count_batch(texts: pa.Array) -> list:
        counter = _get_cached_counter(model)
        utf8_texts = utf8_bytes(texts)
        counts = counter.count(utf8_texts)
        counter.vocabulary.audit(
            utf8_texts,
            check_every,
            lambda row, token_ids: counts[row] == len(token_ids),
        )
        return [[len(text) for text in utf8_texts], counts]

    return add_columns(docs, ["text"], "n_bytes long, n_tokens long", count_batch)
