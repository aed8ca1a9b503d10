"""Split flights into training, validation and test sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushback.functions import evaluate_once

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Default fractions and seed for split assignment.
SPLIT_FRACTIONS = (0.7, 0.15, 0.15)
SEED = 42

NUM_BUCKETS = 10_000


def _bucket_to_split(shares: Sequence[float]) -> Column:
    if len(shares) != len(SPLITS) or min(shares) < 0 or sum(shares) <= 0:
        raise ValueError(
            f"Expected a share for each of {SPLITS}, none negative, but got {shares}"
        )
    train_end, validation_end = (
        round(NUM_BUCKETS * sum(shares[:count]) / sum(shares)) for count in (1, 2)
    )
    return F.expr(
        f"CASE WHEN bucket < {train_end} THEN {TRAIN!r} "
        f"WHEN bucket < {validation_end} THEN {VALIDATION!r} ELSE {TEST!r} END"
    )


def keyed_split(
    flights: DataFrame,
    key: str = "flight_id",
    shares: Sequence[float] = SPLIT_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add `bucket` and `split` columns from an MD5 hash of the key, which must not be null.

    The assignment is deterministic across clusters and stable as the data grows. Duplicate keys get the same split.
    """
    key_sql = f"coalesce(string({key}), raise_error('Cannot split on a null {key}'))"
    bucket = F.expr(
        f"int(bigint(conv(left(md5(concat('{seed}:', {key_sql})), 8), 16, 10)) % {NUM_BUCKETS})"
    )
    return flights.withColumn("bucket", evaluate_once(bucket)).withColumn(
        "split", _bucket_to_split(shares)
    )


def random_split(
    flights: DataFrame, shares: Sequence[float] = SPLIT_FRACTIONS, seed: int = SEED
) -> DataFrame:
    """Add `bucket` and `split` columns from an independent random draw per row, for flights without a key.

    The assignment depends on the input partitioning. Materialize the result before reading it more than once.
    """
    bucket = F.expr(f"int(rand({seed}) * {NUM_BUCKETS})")
    return flights.withColumn("bucket", bucket).withColumn(
        "split", _bucket_to_split(shares)
    )


def filter_by_split(flights: DataFrame, *splits: str) -> DataFrame:
    """Return the flights in the given splits."""
    return flights.filter(f"split IN ({', '.join(map(repr, splits))})")
