"""Distributed training and evaluation of the character-level CNN.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010). In each epoch, every shard trains its
own copy of the network on all of its rows, and Spark averages the parameters. No input rows are collected.
"""

import copy
import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.llm.batches import add_columns, prepare_workers, utf8_bytes
from pushback.llm.char_cnn import (
    EPOCHS,
    CharacterNetwork,
    Example,
    LabelledExamples,
    Windows,
)

# Approximate character limit per shard. Longer examples increase the shard count.
_SHARD_CHARACTERS = 1_000_000
_TASKS_PER_CORE = 4
# Parameters are summed as integer multiples of this unit, so their mean doesn't depend on task order.
_PARAMETER_UNIT = 2.0**-24
# Bin width for logits, so the histogram size depends on their range rather than on the row count.
_LOGIT_STEP = 2.0**-10


def _decode_examples(*columns: pa.Array | pa.ChunkedArray) -> list[Example]:
    return [
        Example(*(part.decode(errors="replace") for part in parts))
        for parts in zip(*map(utf8_bytes, columns))
    ]


def _train_averaged_epoch(
    network: CharacterNetwork, shards: DataFrame, shared: LabelledExamples, epoch: int
) -> np.ndarray:
    """Train a copy of `network` on each shard for one epoch and return the averaged parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_examples = zip(
            _decode_examples(*shard.select(Example._fields).columns),
            shard["label"].to_pylist(),
        )
        replica = copy.deepcopy(network)
        replica.train_epoch([*shared, *sorted(shard_examples)], epoch)
        quantized = np.rint(replica.flat_parameters() / _PARAMETER_UNIT).astype(
            np.int64
        )
        return pa.table(
            {"place": np.arange(len(quantized), dtype=np.int32), "units": quantized}
        )

    shard_params = shards.groupBy("shard").applyInArrow(
        train_shard, "place int, units long"
    )
    mean_params = shard_params.groupBy("place").agg(
        (F.sum("units") / F.count("*")).alias("units")
    )
    return mean_params.toArrow().sort_by("place")["units"].to_numpy() * _PARAMETER_UNIT


def train_network(
    df: DataFrame | None, shared: LabelledExamples, rows_per_shard: int
) -> CharacterNetwork:
    """Train a network on all rows of `df`, a materialized table of `before`, `value`, `after` and `label`.

    Every shard also trains on the `shared` examples, so their weight is not diluted as the table grows.
    """
    network, n_shards = CharacterNetwork(), 0
    if df is not None:
        n_rows, n_chars = df.agg(
            F.count("*"), F.zeroifnull(F.sum(F.length(F.concat(*Example._fields))))
        ).first()
        n_shards = math.ceil(max(n_rows / rows_per_shard, n_chars / _SHARD_CHARACTERS))
    if not n_shards:
        for epoch in range(EPOCHS):
            network.train_epoch(shared, epoch)
        return network

    prepare_workers(df.sparkSession)
    n_tasks = min(
        n_shards, _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    shard_id = F.pmod(F.xxhash64(*Example._fields), F.lit(n_shards)).cast("int")
    shards = df.withColumn("shard", shard_id).repartitionById(n_tasks, "shard")
    for epoch in range(EPOCHS):
        network.set_flat_parameters(
            _train_averaged_epoch(network, shards, shared, epoch)
        )
    return network


def count_logits(
    network: CharacterNetwork, df: DataFrame | None, extra: LabelledExamples
) -> Counter[tuple[float, bool]]:
    """Count the rows of `df` and the `extra` examples by logit (floored to a multiple of `_LOGIT_STEP`) and label."""

    def compute_binned_logits(examples: Sequence[Example]) -> np.ndarray:
        return (
            np.floor(network.logits(Windows.of(examples)) / _LOGIT_STEP) * _LOGIT_STEP
        )

    def score_batch(value: pa.Array, before: pa.Array, after: pa.Array) -> list:
        return [compute_binned_logits(_decode_examples(before, value, after))]

    counts = Counter(
        zip(
            compute_binned_logits([ex for ex, _ in extra]).tolist(),
            (label for _, label in extra),
        )
    )
    if df is not None:
        scored = add_columns(
            df, ["value", "before", "after"], "logit double", score_batch
        )
        bin_counts = scored.groupBy("logit", "label").count().collect()
        counts.update({(logit, label): count for logit, label, count in bin_counts})
    return counts
