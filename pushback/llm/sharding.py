"""Split a corpus into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

A row's address is the hash of its key, and a bucket holds all addresses that share a bit prefix. Starting from a
single bucket, only buckets over the size limit are split on the next bit. A bucket's ID is its prefix with a leading
1 bit: the root is 1, and bucket `b` splits into `2b` and `2b + 1`. As the corpus grows, shard IDs and row assignments
therefore stay stable until a shard splits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.operators.grouping import sum_by
from pushback.operators.lookup import (
    lookup,
    semi_join,
    anti_join,
    make_temp_column_name,
)
from pushback.sources.scratch import materialize, workspace

DEFAULT_SHARD_BYTES = 64 * 1024 * 1024

_ADDRESS_BITS = 62
# Bounds on the number of additional address bits resolved by each directory page.
_FEWEST_PAGE_BITS, _MOST_PAGE_BITS = 10, 20
# Maximum number of prefix bits used to pick a write task. Beyond that, a task writes several adjacent shards.
_MAX_TASK_BITS = 17


@dataclass(frozen=True)
class _DirectoryPage:
    """One page of the hash directory, mapping each `slot` (an address prefix of `depth` bits) to a `shard_id`."""

    depth: int
    slots: DataFrame
    n_shards: int


def _hash_address(*cols: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - _ADDRESS_BITS).bitwiseOR(
        1 << _ADDRESS_BITS
    )


def _address_prefix(address_col: str, depth: int) -> Column:
    return F.shiftright(address_col, _ADDRESS_BITS - depth)


def _split_buckets(
    address_sizes: DataFrame, depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each slot to the shallowest bucket, at most `bits` levels up, that does not need splitting.

    The result is materialized. `shard_id` is null if every candidate bucket needs splitting.
    """
    with workspace() as store:
        by_slot = address_sizes.groupBy(_address_prefix("address", depth).alias("slot"))
        slots = store(
            by_slot.agg(
                F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_addresses")
            )
        )
        ancestors = slots.selectExpr(
            "*",
            f"explode(transform(sequence(0, {bits}), up -> shiftright(slot, up))) AS bucket",
        )
        buckets = sum_by(ancestors, ["bucket"], ["n_bytes", "n_addresses"])
        eligible = buckets.filter(
            f"n_bytes <= {max_bytes} OR n_addresses = 1"
        ).selectExpr("bucket", "bucket AS shard_id")
        candidates = lookup(ancestors, store(eligible), ["bucket"])
        return materialize(
            candidates.groupBy("slot", "n_bytes").agg(
                F.min("shard_id").alias("shard_id")
            )
        )


def _build_directory(address_sizes: DataFrame, max_bytes: int) -> list[_DirectoryPage]:
    """Split buckets until all fit. Each page covers only the slots still oversized after the previous page."""
    pages, depth = [], 0
    largest_bytes = address_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while largest_bytes is not None:
        estimated_bits = math.ceil(math.log2(largest_bytes / max_bytes + 1)) + 1
        bits = min(
            max(estimated_bits, _FEWEST_PAGE_BITS),
            _MOST_PAGE_BITS,
            _ADDRESS_BITS - depth,
        )
        depth += bits
        slots = _split_buckets(address_sizes, depth, bits, max_bytes)
        n_shards, largest_bytes = slots.selectExpr(
            "count(DISTINCT shard_id)", "max(nvl2(shard_id, NULL, n_bytes))"
        ).first()
        pages.append(_DirectoryPage(depth, slots.select("slot", "shard_id"), n_shards))
        if largest_bytes is not None:
            oversized = slots.filter("shard_id IS NULL").select("slot")
            address_sizes = semi_join(
                address_sizes.withColumn("slot", _address_prefix("address", depth)),
                oversized,
            )
    return pages


def _assign_shard_ids(
    docs: DataFrame, max_bytes: int, key: Sequence[str], size: Column | None = None
) -> tuple[DataFrame, int]:
    """Return `docs` with a `shard_id` column, and the number of shards."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0))
    address_col = make_temp_column_name()

    def aggregate_by_address(df: DataFrame) -> DataFrame:
        by_address = df.groupBy(F.col(address_col).alias("address"))
        return by_address.agg(
            F.sum(size).alias("n_bytes"), F.count("*").alias("n_rows")
        )

    rows = docs.select(_hash_address(*key).alias(address_col), "*")
    with workspace() as store:
        address_sizes = store(aggregate_by_address(rows))
        skewed = address_sizes.filter(f"n_rows > 1 AND n_bytes > {max_bytes}").select(
            F.col("address").alias(address_col)
        )
        if not skewed.isEmpty():
            skewed = materialize(skewed)
            salted = semi_join(rows, skewed).withColumn(
                address_col, _hash_address(address_col, F.monotonically_increasing_id())
            )
            rows = anti_join(rows, skewed).union(materialize(salted))
            address_sizes = store(aggregate_by_address(rows))
        pages = _build_directory(address_sizes, max_bytes)

    shard_cols = [make_temp_column_name() for _ in pages]
    for page, shard_col in zip(pages, shard_cols):
        slot_col = make_temp_column_name()
        rows = lookup(
            rows.withColumn(slot_col, _address_prefix(address_col, page.depth)),
            page.slots.toDF(slot_col, shard_col),
            [slot_col],
        )
        rows = rows.drop(slot_col)
    assigned = (
        rows.drop("shard_id")
        .withColumn("shard_id", F.coalesce(*shard_cols))
        .drop(address_col, *shard_cols)
    )
    return assigned, sum(page.n_shards for page in pages)


def assign_shards(
    docs: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add a `shard_id` column such that the total `size` of each shard is at most `max_bytes`.

    `size` defaults to the UTF-8 byte length of the text, and null counts as 0. A row larger than the limit gets its
    own shard. Rows with equal keys (including null) are co-located if they fit in one shard; otherwise they are salted
    per row, materialized, and distributed nondeterministically. Only addresses and sizes are shuffled.
    """
    return _assign_shard_ids(docs, max_bytes, key, size)[0]


def _repartition_by_shard(assigned: DataFrame, n_shards: int) -> DataFrame:
    """Repartition by each shard's leading address bits. Hashing shard IDs would cause skew and leave tasks idle."""
    bits = min(max(n_shards - 1, 0).bit_length(), _MAX_TASK_BITS)
    first_address = f"shiftleft(shard_id, {_ADDRESS_BITS + 1} - length(bin(shard_id)))"
    return assigned.repartitionById(
        1 << bits, F.expr(f"int(shiftright({first_address}, {_ADDRESS_BITS - bits}))")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write each shard from `assign_shards` as one Parquet file in `path/shard_id=N`, and return the written rows.

    The limit applies to uncompressed text bytes. `path` must not already exist. The number of write tasks scales with
    the number of shards, regardless of the session's shuffle partition setting.
    """
    assigned, n_shards = _assign_shard_ids(docs, max_bytes, key)
    _repartition_by_shard(assigned, n_shards).write.partitionBy("shard_id").parquet(
        path
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def hash_prefix(shard_id: Column | str) -> Column:
    """Return the bit prefix shared by all addresses in a shard, such as `0110`. Its length is the shard's depth."""
    return F.substr(F.bin(shard_id), F.lit(2))
