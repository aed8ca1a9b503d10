"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Adjacent symbols are merged using a priority queue ordered by piece score. Each distinct segment (roughly a word) in a
batch is encoded once. By default, every text is re-encoded with the sentencepiece library to validate the result.
"""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pushback.llm.batches import add_columns, list_array, utf8_bytes
from pushback.llm.vocabulary import SegmentCache, Vocabulary, merge_symbols, read_model

_SPACE_MARK = "▁"
# Sentinel bytes that never occur in valid UTF-8. The first represents a control piece and prevents the bytes around it
# from decoding as one character; the second replaces a byte piece that would collide with the first.
_CONTROL_BYTE, _MALFORMED_BYTE = b"\xff", b"\xfe"
_ESCAPED_CONTROL = "\udcff"
_ESCAPED_BYTE = re.compile("[\udc80-\udcfe]")


class PieceCodec:
    """Encodes and decodes batches of texts with one SentencePiece model."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self._library = processor = self.vocabulary.library
        self._packed_ids = SegmentCache(self._encode_segment)
        surfaces = [_CONTROL_BYTE] * len(self.vocabulary.pieces)
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for piece, token_id in self.vocabulary.ids.items():
            surfaces[token_id] = piece.replace(_SPACE_MARK, " ").encode()
        for byte, token_id in self.vocabulary.byte_ids.items():
            surfaces[token_id] = bytes([byte]).replace(_CONTROL_BYTE, _MALFORMED_BYTE)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)

    def _encode_segment(self, segment: str) -> bytes:
        piece_ids = self.vocabulary.ids
        byte_ids = self.vocabulary.byte_ids
        ends, _ = merge_symbols(segment, self.vocabulary.ranks)
        ids, start = array("i"), 0
        while start < len(segment):
            symbol = segment[start : ends[start]]
            if symbol in piece_ids:
                ids.append(piece_ids[symbol])
            else:
                ids.extend(byte_ids[byte] for byte in symbol.encode())
            start = ends[start]
        return ids.tobytes()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        segments = self.vocabulary.segment(texts)
        packed = pa.array(
            [self._packed_ids[segment] for segment in segments.distinct],
            pa.large_binary(),
        )
        _, offsets, data = packed.take(segments.order).buffers()
        starts = np.frombuffer(offsets, np.int64)[segments.first] // 4
        return list_array(starts, np.frombuffer(data, np.int32, starts[-1]))

    def decode(self, ids: pa.ListArray) -> list[str]:
        starts = ids.offsets.to_numpy()
        flat_ids = (
            ids.values.slice(starts[0], starts[-1] - starts[0])
            .fill_null(self._library.unk_id())
            .to_numpy()
        )
        starts = starts - starts[0]
        joined = utf8_bytes(
            pc.binary_join(list_array(starts, self._surfaces.take(flat_ids)), b"")
        )
        return [
            self._finish(raw, flat_ids[start:end])
            for raw, start, end in zip(joined, starts, starts[1:])
        ]

    def _finish(self, raw: bytes, ids: np.ndarray) -> str:
        """Decode UTF-8, replacing each invalid byte with U+FFFD, and strip the dummy prefix space added by encoding."""
        try:
            text = raw.decode()
        except UnicodeDecodeError:
            text = _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape")).replace(
                _ESCAPED_CONTROL, ""
            )
        pieces = (
            self.vocabulary.pieces[token_id]
            for token_id in ids
            if not self._library.is_control(int(token_id))
        )
        return (
            text[1:]
            if self._adds_space and next(pieces, "").startswith(_SPACE_MARK)
            else text
        )


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """Return the codec, cached per Python worker so that it and its segment cache are reused across tasks."""
    return PieceCodec(model)


def encode(
    docs: DataFrame, model_path: str | None = None, check_every: int = 1
) -> DataFrame:
    """Add `token_ids`: the token ids of the whole text, without BOS or EOS tokens.

    A null or empty text has no tokens. Merges with equal scores are applied leftmost first, and out-of-vocabulary
    characters fall back to their UTF-8 bytes. One in every `check_every` texts per batch is validated against the
    sentencepiece library (1, the default: all; 0: none), and a mismatch fails the job.
    """
    model = read_model(model_path)

    def encode_batch(texts: pa.Array) -> list:
        codec, raw = _codec(model), utf8_bytes(texts)
        ids = codec.encode(raw)
        codec.vocabulary.audit(
            raw,
            check_every,
            lambda row, expected: np.array_equal(ids[row].values, expected),
        )
        return [ids]

    return add_columns(docs, ["text"], "token_ids array<int>", encode_batch)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `decoded`: the text decoded from the `token_ids` column.

    A null or empty list decodes to an empty string, and a null id is treated as the unknown token. As in sentencepiece,
    control ids produce no text, invalid UTF-8 bytes become U+FFFD, and an out-of-range id fails the job.
    """
    model = read_model(model_path)
    return add_columns(
        df, ["token_ids"], "decoded string", lambda ids: [_codec(model).decode(ids)]
    )


def round_trip(
    docs: DataFrame, model_path: str | None = None, check_every: int = 1
) -> DataFrame:
    """Apply `encode` and then `decode` in one pass, validating both against the sentencepiece library."""
    model = read_model(model_path)

    def round_trip_batch(texts: pa.Array) -> list:
        codec, raw = _codec(model), utf8_bytes(texts)
        ids = codec.encode(raw)
        decoded = codec.decode(ids)

        def matches_reference(row: int, expected: list[int]) -> bool:
            ids_match = np.array_equal(ids[row].values, expected)
            return ids_match and decoded[row] == codec.vocabulary.library.decode(
                expected
            )

        codec.vocabulary.audit(raw, check_every, matches_reference)
        return [ids, decoded]

    return add_columns(
        docs, ["text"], "token_ids array<int>, decoded string", round_trip_batch
    )
