"""Remove boilerplate lines that recur across many documents, such as menus, footers and notices.

Lines are normalised by trimming ASCII whitespace and lower-casing A-Z. Their 128-bit hashes are counted across all
documents and stored in a sharded index, where a minimal perfect hash maps each to a fingerprint and a count at 12.5
bytes per line. Documents then probe the index by hash, so line text is never shuffled.
"""

import math
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pushback.llm.arrays import lengths_to_offsets
from pushback.llm.batches import add_columns, string_array, utf8_bytes
from pushback.llm.packing import pack_columns, unpack_columns
from pushback.llm.perfect_hash import PerfectHash
from pushback.llm.text_keys import join_by_text_key, text_key
from pushback.operators.lookup import lookup, make_temp_column_name
from pushback.settings import BROADCAST_BYTES
from pushback.sources.scratch import materialize, materialized, workspace

_BLANK_LINE_HASH = xxh3_128_digest(b"")
_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, fingerprints binary, counts binary"
_RESULT_SCHEMA = "n_lines long, n_dropped long, kept_text string"
_PROBES_PER_TASK = 1_000_000


def _hash_lines(lines: Sequence[bytes]) -> list[bytes]:
    return [xxh3_128_digest(line.strip().lower()) for line in lines]


def _hashes_to_keys(hashes: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


def _with_distinct_lines(docs: DataFrame) -> DataFrame:
    """Replace `text` with `lines`, the distinct hashes of its non-blank lines."""

    def hash_batch(texts: pa.Array) -> list:
        return [
            [
                sorted(set(_hash_lines(text.split(b"\n"))) - {_BLANK_LINE_HASH})
                for text in utf8_bytes(texts)
            ]
        ]

    return add_columns(docs, ["text"], "lines array<binary>", hash_batch).drop("text")


def _line_shard_id(n_shards: int) -> Column:
    return F.crc32("line") % n_shards


@dataclass(frozen=True)
class _Shard:
    """Document frequencies for one shard's lines. Fingerprints reject unindexed lines that hash to an occupied slot."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @staticmethod
    def build_row(lines: pa.Table) -> pa.Table:
        keys = _hashes_to_keys(utf8_bytes(lines["line"]))
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        counts = np.minimum(lines["count"].to_numpy(), 2**32 - 1).astype("<u4")
        row = {
            "shard": lines["shard"][0].as_py(),
            "level_sizes": perfect_hash.level_sizes,
            "bits": perfect_hash.bits.tobytes(),
            "fingerprints": keys[slot_order, 1].tobytes(),
            "counts": counts[slot_order].tobytes(),
        }
        return pa.Table.from_pylist([row])

    @classmethod
    def from_row(cls, row: dict) -> "_Shard":
        perfect_hash = PerfectHash(
            row["level_sizes"], np.frombuffer(row["bits"], "<u8")
        )
        return cls(
            perfect_hash,
            np.frombuffer(row["fingerprints"], "<u8"),
            np.frombuffer(row["counts"], "<u4"),
        )

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the document frequency of each line, or 0 if the line is not indexed."""
        slots = self.function.slots(keys)
        return np.where(
            (slots >= 0) & (self.fingerprints[slots] == keys[:, 1]),
            self.counts[slots],
            0,
        )


@dataclass(frozen=True)
class LineIndex:
    """Sharded document frequency index of the lines that occur in at least `min_count` documents."""

    shards: DataFrame
    n_shards: int
    min_count: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_count: int = 2, lines_per_shard: int = 100_000
    ) -> "LineIndex":
        """Build the index from `docs`. Most lines occur once; by default they are omitted, so absent means unique."""
        lines = _with_distinct_lines(docs.select("text")).select(
            F.explode("lines").alias("line")
        )
        with materialized(
            lines.groupBy("line").count().filter(F.col("count") >= min_count)
        ) as line_counts:
            n_shards = max(math.ceil(line_counts.count() / lines_per_shard), 1)
            by_shard = line_counts.withColumn(
                "shard", _line_shard_id(n_shards)
            ).groupBy("shard")
            return cls(
                materialize(by_shard.applyInArrow(_Shard.build_row, _SHARD_SCHEMA)),
                n_shards,
                min_count,
            )

    def size_in_bytes(self) -> int:
        return (
            self.shards.selectExpr(
                "sum(2 * length(bits) + length(fingerprints) + length(counts))"
            ).first()[0]
            or 0
        )


def _filter_lines(
    texts: pa.Array, is_common: Callable[[list[bytes]], np.ndarray]
) -> list:
    """Drop the lines whose hashes satisfy `is_common` and return the `_RESULT_SCHEMA` columns."""
    doc_lines = [text.split(b"\n") for text in utf8_bytes(texts)]
    offsets = lengths_to_offsets([len(lines) for lines in doc_lines])
    drop_mask = is_common(_hash_lines(list(chain.from_iterable(doc_lines))))
    keep_mask = (~drop_mask).tolist()
    filtered_texts = [
        b"\n".join(compress(lines, keep_mask[start:end]))
        for lines, (start, end) in zip(doc_lines, pairwise(offsets))
    ]
    return [
        np.diff(offsets),
        np.diff(lengths_to_offsets(drop_mask)[offsets]),
        string_array(filtered_texts, texts),
    ]


def _probe_by_broadcast(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """Filter common lines by broadcasting the whole index and probing it on each executor."""
    shards_by_id = {
        row["shard"]: _Shard.from_row(row) for row in index.shards.toArrow().to_pylist()
    }
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards

    def is_common(hashes: list[bytes]) -> np.ndarray:
        keys = _hashes_to_keys(hashes)
        shard_ids = np.fromiter(map(zlib.crc32, hashes), np.int64) % n_shards
        common_mask = np.zeros(len(hashes), bool)
        for shard_id, shard in broadcast_shards.value.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            common_mask[indices] = shard.probe(keys[indices]) >= min_docs
        return common_mask

    return add_columns(
        docs, ["text"], _RESULT_SCHEMA, lambda texts: _filter_lines(texts, is_common)
    )


def _probe_by_shuffle(docs: DataFrame, index: LineIndex, min_docs: int) -> DataFrame:
    """Filter common lines by shuffling each distinct text's line hashes to their shards. Hot shards are salted."""

    def find_common_lines(probes: pa.Table, shard: pa.Table) -> pa.Table:
        counts = _Shard.from_row(shard.to_pylist()[0]).probe(
            _hashes_to_keys(utf8_bytes(probes["line"]))
        )
        return probes.select(["text_key", "line"]).filter(counts >= min_docs)

    def filter_batch(texts: pa.Array, hits: pa.ListArray) -> list:
        common_hashes = set(utf8_bytes(hits.flatten()))
        return _filter_lines(
            texts,
            lambda hashes: np.fromiter(map(common_hashes.__contains__, hashes), bool),
        )

    hits_col = make_temp_column_name()
    with workspace() as store:
        texts = _with_distinct_lines(docs.select(text_key(), "text")).dropDuplicates(
            ["text_key"]
        )
        probes = texts.select("text_key", F.explode("lines").alias("line"))
        probes = store(probes.withColumn("shard", _line_shard_id(index.n_shards)))
        task_counts = probes.groupBy("shard").agg(
            F.ceil(F.count("*") / _PROBES_PER_TASK).alias("tasks")
        )
        task_counts = store(task_counts.join(index.shards, "shard", "semi"))
        salted = lookup(probes, task_counts, ["shard"], "inner").selectExpr(
            "*", "pmod(xxhash64(text_key, line), tasks) salt"
        )
        replicas = lookup(index.shards, task_counts, ["shard"], "inner").selectExpr(
            "*", "explode(sequence(0, tasks - 1)) salt"
        )
        cogrouped = (
            salted.drop("tasks")
            .groupBy("shard", "salt")
            .cogroup(replicas.drop("tasks").groupBy("shard", "salt"))
        )
        common_lines = cogrouped.applyInArrow(
            find_common_lines, "text_key binary, line binary"
        )
        hits_by_text = materialize(
            common_lines.groupBy("text_key").agg(F.collect_list("line").alias(hits_col))
        )
    return add_columns(
        join_by_text_key(docs, hits_by_text),
        ["text", hits_col],
        _RESULT_SCHEMA,
        filter_batch,
    ).drop(hits_col)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, index: LineIndex | None = None
) -> DataFrame:
    """Add `kept_text`, the text without the lines whose normalised form occurs in at least `min_docs` documents.

    Also adds `n_lines` and `n_dropped`. Lines are split on `\\n`, and blank lines are always kept. A line is counted
    at most once per row; duplicate rows are counted separately. A null or empty text counts as one line and is left
    unchanged, and a text whose lines are all dropped becomes empty.

    `index` is built from `docs` by default. It is broadcast if its size is at most `spark.pushback.broadcastBytes`,
    and otherwise probed with a shuffle. Both strategies give the same result.
    """
    index = index or LineIndex.build(docs, min_count=min(min_docs, 2))
    if not 1 <= index.min_count <= min_docs:
        raise ValueError(
            "min_docs must be positive, and no less than the index's min_count"
        )
    can_broadcast = index.size_in_bytes() <= BROADCAST_BYTES.get(docs.sparkSession)
    return (
        _probe_by_broadcast(docs, index, min_docs)
        if can_broadcast
        else _probe_by_shuffle(docs, index, min_docs)
    )


def strip_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Remove common lines from `text` using `drop_common_lines`, keeping all rows and only the input columns."""
    return unpack_columns(
        drop_common_lines(pack_columns(docs), min_docs), text=F.col("kept_text")
    )
