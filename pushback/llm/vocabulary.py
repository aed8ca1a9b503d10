"""SentencePiece BPE vocabularies and score-based symbol merging."""

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from pushback.llm.arrays import lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
# Maximum number of merged segments cached per Python worker, at about 200 bytes each.
_REMEMBERED_SEGMENTS = 340_000


class TokenizerMismatchError(RuntimeError):
    """Raised when tokenization differs from the sentencepiece library's, as it does for a model that is not plain BPE."""


def read_model(path: str | None = None) -> bytes:
    """Read a model file, by default `DEFAULT_MODEL` in $TOKENIZER_DIR. Executors don't need access to the file."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def merge_symbols(segment: str, ranks: Mapping[str, int]) -> tuple[list[int], int]:
    """Apply BPE: starting from single characters, repeatedly merge the lowest-ranked adjacent pair, leftmost first.

    Returns the symbols as a linked list, where the symbol starting at `i` ends at `ends[i]`, and the number of
    merges. Heap entries are encoded as `rank * length + start`; stale entries are skipped when popped.
    """
    length, get_rank = len(segment), ranks.get
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    pair_ranks = [*map(get_rank, map(add, segment, segment[1:])), None]
    heap = [
        rank * length + start
        for start, rank in enumerate(pair_ranks)
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, start = divmod(heappop(heap), length)
        if pair_ranks[start] != rank:
            continue
        n_merges += 1
        right_start = ends[start]
        end = ends[start] = ends[right_start]
        prev_starts[end], pair_ranks[right_start] = start, None
        rank = pair_ranks[start] = (
            get_rank(segment[start : ends[end]]) if end < length else None
        )
        if rank is not None:
            heappush(heap, rank * length + start)
        if start:
            prev_start = prev_starts[start]
            rank = pair_ranks[prev_start] = get_rank(segment[prev_start:end])
            if rank is not None:
                heappush(heap, rank * length + prev_start)
    return ends, n_merges


@dataclass(frozen=True)
class Segments:
    """Texts split into dictionary-encoded segments that can be tokenized independently.

    Text `t` consists of `distinct[i]` for `i` in `order[first[t]:first[t + 1]]`. The distinct segments are UTF-32
    encoded, so they can be used directly as `SegmentCache` keys.
    """

    distinct: list[bytes]
    order: np.ndarray
    first: np.ndarray


class SegmentCache(dict):
    """Caches `compute` results by segment. When full, evicts the newer half, since frequent segments are seen early."""

    def __init__(self, compute: Callable[[str], object]):
        self._compute = compute

    def __missing__(self, segment: bytes):
        if len(self) >= _REMEMBERED_SEGMENTS:
            for _ in range(_REMEMBERED_SEGMENTS // 2):
                self.popitem()
        result = self[segment] = self._compute(segment.decode("utf-32-le"))
        return result


class Vocabulary:
    """A model's pieces with their IDs and merge ranks. Rank 0 is the highest score, and equal scores share a rank.

    Model parsing and text normalization are delegated to the sentencepiece library.
    """

    def __init__(self, model: bytes):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self.pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        self.ids, self.byte_ids = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
            elif not (processor.is_control(piece_id) or processor.is_unknown(piece_id)):
                self.ids[piece] = piece_id
        if len(self.byte_ids) != 256:
            raise ValueError(
                "The model needs byte pieces for the characters outside its vocabulary"
            )
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in self.ids.values()]
        )
        self.ranks = dict(
            zip(self.ids, np.unique(-scores, return_inverse=True)[1].tolist())
        )

        bigrams = np.array(
            list({pair for piece in self.ids for pair in pairwise(map(ord, piece))}),
            int,
        )
        code_points = np.unique(bigrams)
        self._classes = np.zeros(0x110000, np.uint32)
        self._classes[code_points] = np.arange(1, len(code_points) + 1)
        self._apart = np.ones((len(code_points) + 1,) * 2, bool)
        self._apart[tuple(self._classes[bigrams.reshape(-1, 2).T])] = False

    def segment(self, texts: Sequence[bytes]) -> Segments:
        """Normalize the texts and split them at character bigrams found in no piece, which no merge can span."""
        normalized = [self.library.normalize(text).decode() for text in texts]
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        data = "".join(normalized).encode("utf-32-le")
        classes = self._classes.take(np.frombuffer(data, np.uint32))
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            classes[:-1] * len(self._apart) + classes[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return Segments(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_starts),
        )

    def audit(
        self,
        texts: Sequence[bytes],
        check_every: int,
        matches: Callable[[int, list[int]], bool],
    ) -> None:
        """Validate one in every `check_every` texts against sentencepiece; 0 disables the check.

        Raises `TokenizerMismatchError` if `matches(row, token_ids)` is false for the library's token IDs.
        """
        for row in range(0, len(texts), check_every) if check_every else ():
            if not matches(row, self.library.encode(texts[row])):
                raise TokenizerMismatchError(
                    "The model is not plain BPE: the library encodes a text differently"
                )
