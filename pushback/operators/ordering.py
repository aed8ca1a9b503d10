"""Order-dependent operations that avoid sorting a whole table or group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pushback.functions import ColumnOrName
from pushback.operators.grouping import sum_by
from pushback.operators.lookup import lookup
from pushback.settings import ROWS_PER_TASK
from pushback.sources.scratch import materialize


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows in the given order. Each partition emits only its local top `n`."""
    return df.orderBy(*order_by).limit(n)


def top_n_with_rank(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the `top_n` rows with a 1-based rank in a leading `place` column."""
    return top_n(df, order_by, n).select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def estimate_partition_count(spark: SparkSession, row_count: float) -> int:
    """Estimate the partitions needed to sort `row_count` rows with bounded memory per task, at least one per core.

    Adaptive execution sizes partitions by compressed bytes, which greatly underestimates the memory a sort needs.
    """
    return max(
        math.ceil(row_count / ROWS_PER_TASK.get(spark)),
        spark.sparkContext.defaultParallelism,
    )


def assign_ranges(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_ranges: int | None = None
) -> DataFrame:
    """Range-partition `df` into similarly sized ranges (`num_ranges` if given) and add the partition ID as `range_no`.

    The result is materialized because recomputing it could produce different range boundaries.
    """
    ranged_df = (
        df.repartitionByRange(num_ranges, *order_by)
        if num_ranges
        else df.repartitionByRange(*order_by)
    )
    return materialize(ranged_df.withColumn("range_no", F.spark_partition_id()))


def repartition_by_range_no(
    ranged_df: DataFrame, num_ranges: int | None = None
) -> DataFrame:
    """Repartition `assign_ranges` output for a window over its ranges, avoiding the skew of hash collisions."""
    num_ranges = num_ranges or int(
        ranged_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return ranged_df.repartitionById(num_ranges, "range_no")


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<measure>` and the total `all_<measure>` within each `by` group.

    `order_by` must be unique within a group, and the `by` columns must not be null. Cumulative sums are
    computed per range and then offset by the totals of the preceding ranges.
    """
    ranged_df = assign_ranges(df, [*by, *order_by])
    range_key = [*by, "range_no"]

    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy("range_no")
    offsets = sum_by(ranged_df, range_key, measures).select(
        *range_key,
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"offset_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"all_{name}") for name in measures),
    )

    # Without groups there is one offset row per range, at most one per shuffle partition, so broadcasting is safe.
    joined_df = (
        lookup(ranged_df, materialize(offsets), range_key)
        if by
        else ranged_df.join(F.broadcast(offsets), range_key)
    )

    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return repartition_by_range_no(joined_df).select(
        *df.columns,
        *(
            (F.sum(name).over(running_window) + F.col(f"offset_{name}")).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(f"all_{name}" for name in measures),
    )


def compute_weighted_percentiles(
    counts: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute each group's `total_<count_col>` and nearest-rank percentiles `p<percentile>` from value counts.

    For whole minutes, even the largest group has only thousands of distinct values, so counting them is both exact
    and cheaper than a quantile sketch per group.
    """
    running_window = Window.partitionBy(*by).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_col = f"total_{count_col}"
    percentile_exprs = (
        F.expr(
            f"min({value_col}) FILTER (WHERE 100 * so_far >= {pct} * {total_col}) AS p{pct}"
        )
        for pct in percentiles
    )
    with_totals = counts.withColumns(
        {
            "so_far": F.sum(count_col).over(running_window),
            total_col: F.sum(count_col).over(group_window),
        }
    )
    return with_totals.groupBy(*by, total_col).agg(*percentile_exprs)


def sliding_sum(column: str, window: WindowSpec, start: int, end: int) -> Column:
    """Sum `column` over the range frame from offset `start` to `end` inclusive, returning 0 for an empty frame.

    This is the difference of two cumulative sums, which Spark computes incrementally. A sliding frame would be
    recomputed for every row.
    """

    def cumulative_sum(offset: int) -> Column:
        return F.zeroifnull(
            F.sum(column).over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    return cumulative_sum(end) - cumulative_sum(start - 1)
