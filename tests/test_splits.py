import math
from collections import Counter
from hashlib import md5

import pytest
from pyspark.errors import PySparkException

from pushback.operators.splits import SPLIT_FRACTIONS, SPLITS, keyed_split, random_split
from pushback.plans import training
from pushback.plans.inputs import read_clean
from tests.rows import flights, values


def test_bucket_depends_only_on_flight_id(spark):
    ids = [0, 1, 1, -5, 2**63 - 1, *range(100, 300)]
    df = flights(spark, *({"flight_id": flight_id} for flight_id in ids)).repartition(5)

    def get_expected_row(flight_id):
        bucket = int(md5(f"42:{flight_id}".encode()).hexdigest()[:8], 16) % 10000
        return flight_id, bucket, SPLITS[(bucket >= 7000) + (bucket >= 8500)]

    assert sorted(values(keyed_split(df), "flight_id", "bucket", "split")) == sorted(
        map(get_expected_row, ids)
    )


def test_keyed_split_rejects_null_key_and_invalid_fractions(spark):
    with pytest.raises(PySparkException, match="null flight_id"):
        keyed_split(flights(spark, {"flight_id": None})).collect()
    with pytest.raises(ValueError, match="share"):
        keyed_split(flights(spark), shares=(0.5, 0.5))


def test_random_split_fractions_hold_within_groups_of_identical_rows(spark):
    group_size = 20_000
    counts_df = (
        random_split(spark.range(3 * group_size).selectExpr("id % 3 AS kind"))
        .groupBy("kind", "split")
        .count()
    )
    assert counts_df.count() == 9
    for _, split, count in values(counts_df):
        fraction = SPLIT_FRACTIONS[SPLITS.index(split)]
        assert abs(count - group_size * fraction) < 5 * math.sqrt(
            group_size * fraction * (1 - fraction)
        )


def test_random_split_is_deterministic_and_preserves_all_rows(spark, data_dir):
    first, second = (values(training.random_split(spark, data_dir)) for _ in range(2))
    assert first == second
    assert Counter(flight_id for flight_id, _ in first) == Counter(
        values(read_clean(spark, data_dir), "flight_id")
    )
