"""Range partitioning by flight id, with a bounded row count per partition.

Ids are assigned at ingestion and corrections target recent flights, so a batch affects few partitions. Unlike a
date, the id is also stable across corrections. Boundaries depend on row counts rather than fixed id intervals: a
partition that exceeds `MAX_ROWS_PER_PART` is split into partitions of half that size.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.operators.lookup import semi_join, anti_join
from pushback.operators.ordering import add_running_totals
from pushback.settings import MAX_ROWS_PER_PART
from pushback.sources.scratch import materialized
from pushback.sources.table_set import TableSet

# [lower bound, partition id] pairs, sorted by lower bound. Rows with a null flight id belong to the first range.
_IdRanges = list[list[int]]
_MIN_ID = -(2**63)
# Above this partition count, new rows are shuffled by partition first to avoid one file per task per partition.
_SMALL_PARTITION_COUNT = 8


def _assign_partition(df: DataFrame, ranges: _IdRanges) -> DataFrame:
    """Add the `part` column by binary search. Arrays are passed as JSON, which Spark constant-folds at any length."""
    lower_bounds, partition_ids = (
        f"from_json('{json.dumps(values)}', 'array<long>')" for values in zip(*ranges)
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(ranges).bit_length()))
    )
    range_index = f"aggregate(array({steps}), 0, (at, step) -> if(get({lower_bounds}, at + step) <= flight_id, at + step, at))"
    return df.withColumn("part", F.expr(f"get({partition_ids}, {range_index})"))


def _compute_split_points(flight_ids: DataFrame, max_rows: int) -> list[int]:
    """Return the ids at which to split partitions that exceed `max_rows`. Rows with the same id stay together."""
    oversized_partitions = [
        partition_id
        for partition_id, _ in flight_ids.groupBy("part")
        .count()
        .filter(f"count > {max_rows}")
        .collect()
    ]
    if not oversized_partitions:
        return []
    id_counts = (
        flight_ids.filter(F.col("part").isin(oversized_partitions))
        .groupBy("part", "flight_id")
        .agg(F.count("*").alias("copies"))
    )
    running_counts = add_running_totals(
        id_counts, ["flight_id"], ["copies"], by=["part"]
    )
    splits = running_counts.withColumn(
        "piece", F.expr(f"(running_copies - copies) div {max(max_rows // 2, 1)}")
    )
    return sorted(
        lower_bound
        for *_, lower_bound in splits.filter("piece > 0")
        .groupBy("part", "piece")
        .min("flight_id")
        .collect()
    )


def _rewrite_partitions(
    tables: TableSet,
    table_name: str,
    ranges: _IdRanges,
    partition_ids: list[int],
    new: DataFrame,
    kept: DataFrame,
) -> None:
    """Overwrite the partitions with the `new` and `kept` rows. `kept` is already partitioned and needs no shuffle."""
    flight_ids = _assign_partition(
        new.select("flight_id").union(kept.select("flight_id")), ranges
    )
    new_ranges = [
        [lower_bound, partition_id]
        for partition_id, lower_bound in enumerate(
            _compute_split_points(flight_ids, MAX_ROWS_PER_PART.get(tables.spark)),
            len(ranges),
        )
    ]
    ranges = tables.facts[f"{table_name}_ranges"] = sorted(ranges + new_ranges)
    partition_ids = partition_ids + [partition_id for _, partition_id in new_ranges]
    new = _assign_partition(new, ranges)
    if len(partition_ids) > _SMALL_PARTITION_COUNT:
        new = new.hint("rebalance", "part")
    tables.write_parts(
        table_name, _assign_partition(kept, ranges).unionByName(new), partition_ids
    )


def _find_affected_partitions(
    tables: TableSet, table_name: str, df: DataFrame
) -> tuple[_IdRanges, list[int]]:
    """Return the table's id ranges and the partitions that the rows of `df` map to."""
    if table_name not in tables:
        return [[_MIN_ID, 0]], [] if df.isEmpty() else [0]
    ranges = tables.facts[f"{table_name}_ranges"]
    return ranges, [
        partition_id
        for (partition_id,) in _assign_partition(df, ranges)
        .select("part")
        .distinct()
        .collect()
    ]


def create_by_flight_id(tables: TableSet, table_name: str, df: DataFrame) -> None:
    """Create a range-partitioned table that `upsert_by_flight_id` can update."""
    _rewrite_partitions(
        tables,
        table_name,
        *_find_affected_partitions(tables, table_name, df),
        new=df,
        kept=df.limit(0),
    )


def upsert_by_flight_id(
    tables: TableSet,
    table_name: str,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the flights in `updates`, rewriting only the affected partitions.

    `merge_fn` receives the existing rows for those flights (for a new table, an empty DataFrame with the schema of
    `updates`) and must return at least one row per flight. Its result is returned, including any extra columns,
    which are not written to the target table.
    """
    with materialized(updates.select("flight_id").distinct()) as flight_ids:
        ranges, partition_ids = _find_affected_partitions(
            tables, table_name, flight_ids
        )
        if table_name in tables:
            existing_df = tables.read(table_name, partition_ids)
            matched_df, unchanged_df = semi_join(existing_df, flight_ids), anti_join(
                existing_df, flight_ids
            )
        else:
            existing_df = matched_df = unchanged_df = updates.limit(0)
        merged_df = tables.write(f"{table_name}_last_load", merge_fn(matched_df))
        _rewrite_partitions(
            tables,
            table_name,
            ranges,
            partition_ids,
            merged_df.to(existing_df.schema.toNullable()),
            unchanged_df.to(existing_df.schema),
        )
    return merged_df
