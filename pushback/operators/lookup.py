"""Many-to-one lookup joins that check a table's size before broadcasting it."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.operators.grouping import (
    Groupings,
    Measures,
    sum_by,
    aggregate_grouping_sets,
)
from pushback.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from pushback.sources.scratch import materialize

# Per-row memory overhead in a broadcast hash table.
_ROW_OVERHEAD_BYTES = 48
# Hot key detection samples about this many rows for a key right at the threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 1000
# Tables with one row per category, rather than per flight, are small enough to replicate every key for each salt.
_CATEGORY_SALTS = 8


def make_temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def _row_size_sql(df: DataFrame) -> str:
    """Build a SQL estimate of a row's size in memory: a fixed size per column plus variable-length data."""
    variable_columns = [
        f"string({name})"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or "<" in dtype
    ]
    variable_bytes = (
        f"octet_length(concat_ws('', {', '.join(variable_columns)}))"
        if variable_columns
        else "0"
    )
    return f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)} + 2L * {variable_bytes}"


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df.selectExpr(f"sum({_row_size_sql(df)})").first()[0] or 0
    return size_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def estimate_key_counts(
    df: DataFrame, keys: Sequence[str], hot_key_threshold: int, count_col: str
) -> DataFrame:
    """Estimate each key's row count from a sample as `count_col`, for choosing a query plan.

    The estimate is reliable for keys with about `hot_key_threshold` rows or more.
    """
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / max(hot_key_threshold, 1))
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias(count_col))
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
    """Return the most frequent keys with too many rows for one task, with each key's salt count in `salt_col`."""
    threshold = HOT_KEY_ROWS.get(df.sparkSession)
    hot_keys = estimate_key_counts(df, keys, threshold, salt_col).filter(
        F.col(salt_col) > threshold
    )
    num_salts = F.least(F.ceil(F.col(salt_col) / threshold), F.lit(_MAX_SALTS)).cast(
        "int"
    )
    return materialize(
        hot_keys.orderBy(F.desc(salt_col))
        .limit(_MAX_HOT_KEYS)
        .withColumn(salt_col, num_salts)
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, salt_col: str
) -> DataFrame:
    """Run a salted shuffle join. `salt_col` holds each key's salt count on both sides (null means one).

    Salting also stops downstream operators from reusing the join's partitioning, which would prevent adaptive
    execution from splitting partitions that are still skewed. The salt is derived from the partition ID, so it
    also distributes exact duplicates and is deterministic across task retries.
    """
    num_salts = F.coalesce(salt_col, F.lit(1))
    salted = df.withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def _skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast `lookup_df` if it is small enough. Otherwise use a salted join that replicates only hot keys."""
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salt_col = make_temp_column_name()
    hot_keys = F.broadcast(_find_hot_keys(df, keys, salt_col))
    return _salted_join(
        df.join(hot_keys, list(keys), "left"),
        lookup_df.join(hot_keys, list(keys), "left"),
        keys,
        how,
        salt_col,
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per join key. Null keys never match.

    With `how="inner"`, unmatched rows are dropped. `lookup_df` is scanned once to estimate its size, so it should be
    materialized.
    """
    return _skew_aware_join(df, lookup_df, keys, how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys_df` on all of its columns. `keys_df` should be materialized."""
    return _skew_aware_join(df, keys_df, keys_df.columns, "semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`: the complement of `semi_join`."""
    return _skew_aware_join(df, keys_df, keys_df.columns, "anti")


@dataclass(frozen=True)
class KeyTotals:
    """Materialized `aggregate_grouping_sets` output, with each grouping's byte size and each measure's grand total."""

    table: DataFrame
    groupings: Groupings
    sizes: Mapping[str, int]
    grand_totals: Mapping[str, float]
    by: Sequence[str] = ()

    @classmethod
    def compute(
        cls, df: DataFrame, groupings: Groupings, measures: Measures
    ) -> "KeyTotals":
        """Sum the measures per key, materialize the result and collect its statistics."""
        return cls.measure(
            materialize(aggregate_grouping_sets(df, groupings, measures)),
            groupings,
            list(measures),
        )

    @classmethod
    def measure(
        cls,
        totals: DataFrame,
        groupings: Groupings,
        measures: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> "KeyTotals":
        """Collect statistics for materialized totals. Every grouping covers all rows, so any gives the grand totals."""
        sums = {"bytes": _row_size_sql(totals), **{name: name for name in measures}}
        grouping_stats = sum_by(totals, ["feature"], sums).collect()
        sizes = dict.fromkeys(groupings, 0) | {
            row.feature: row.bytes for row in grouping_stats
        }
        grand_totals = {
            name: grouping_stats[0][name] if grouping_stats else 0 for name in measures
        }
        return cls(totals, groupings, sizes, grand_totals, by)

    def attach(
        self, df: DataFrame, value_expr: Column, name_template: str
    ) -> DataFrame:
        """Add one column per grouping to `df` by evaluating `value_expr` on the totals for each row's key.

        `name_template` names the new columns, with `{}` standing for the grouping. The value is null for a key that
        is unmatched or contains a null. The row count is preserved, and `df` may be a streaming DataFrame.
        """
        broadcast_groupings = self._smallest_within(
            BROADCAST_BYTES.get(df.sparkSession)
        )
        values_df = self.table.withColumn("value", value_expr)
        for name, keys in self.groupings.items():
            keys = [*self.by, *keys]
            lookup_df = values_df.filter(f"feature = {name!r}").selectExpr(
                *keys, f"value AS {name_template.format(name)}"
            )
            if name in broadcast_groupings:
                df = df.join(F.broadcast(lookup_df), keys, "left")
            else:
                salt_col = make_temp_column_name()
                join_sides = (
                    side.withColumn(salt_col, F.lit(_CATEGORY_SALTS))
                    for side in (df, lookup_df)
                )
                df = _salted_join(*join_sides, keys, "left", salt_col)
        return df

    def _smallest_within(self, max_bytes: int) -> set[str]:
        """Select groupings, smallest first, while their combined size fits within `max_bytes`."""
        names = sorted(self.groupings, key=self.sizes.get)
        cumulative_sizes = accumulate(self.sizes[name] for name in names)
        return {
            name
            for name, total_bytes in zip(names, cumulative_sizes)
            if total_bytes <= max_bytes
        }
