"""Nearest-neighbour search by inner product, with a vantage-point tree per shard. Exact unless `relaxation` exceeds 1.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Every block searches every
shard, and the per-shard top-k results are merged for each query. Nothing is broadcast or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushback.llm.arrays import concat_ranges
from pushback.llm.batches import prepare_workers
from pushback.llm.vantage_tree import TopKSearch, VantagePointTree

DEFAULT_RELAXATION = 1.0

_QUERY_BATCH_SIZE = 2048
# Above this many (shard, block) pairs, each task processes several pairs sequentially.
_MAX_TASKS = 100_000
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    return vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value != 0)"
    )


def _filter_by_dimension(table: pa.Table, dim: int) -> tuple[pa.Table, np.ndarray]:
    """Return the rows whose embeddings have dimension `dim`, and those embeddings as a matrix."""
    table = table.filter(pc.equal(pc.list_value_length(table["embedding"]), dim))
    return table, pc.list_flatten(table["embedding"]).to_numpy().reshape(-1, dim)


def _tree(shard: pa.Table, vectors: np.ndarray, k: int) -> VantagePointTree:
    """Index a shard. Duplicate vectors keep only their `k + 1` smallest ids, since no query can return the rest."""
    ids = shard["vec_id"].to_numpy()
    row_counts = shard["count"].to_numpy()
    _, group, sizes = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    indices = np.lexsort((ids, group))[concat_ranges(np.zeros_like(sizes), sizes) <= k]
    indices = np.repeat(indices, np.minimum(row_counts[indices], k))
    return VantagePointTree(ids[indices], vectors[indices])


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, relaxation: float
) -> pa.Table:
    results = [_RESULT_SCHEMA.empty_table()]
    dims = (
        set(pc.list_value_length(table["embedding"]).unique().to_pylist())
        for table in (shard, block)
    )
    for dim in set.intersection(*dims):
        tree = _tree(*_filter_by_dimension(shard, dim), k)
        query_table, queries = _filter_by_dimension(block, dim)
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
            query_ids = query_table["vec_id"].slice(start, _QUERY_BATCH_SIZE).to_numpy()
            search = TopKSearch(
                tree,
                query_ids,
                queries[start : start + _QUERY_BATCH_SIZE],
                k,
                relaxation,
            )
            query_idx, result_idx = np.nonzero(search.scores > -np.inf)
            columns = [
                query_ids[query_idx],
                search.ids[query_idx, result_idx],
                search.scores[query_idx, result_idx],
            ]
            results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = DEFAULT_RELAXATION,
    task_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, in double precision, and
    ties are broken by the smaller id. Each task holds about `task_rows` vectors and as many queries.

    The default `relaxation` of 1 gives exact results. Higher values prune more and only suit vectors of similar norm:
    distances are relative to the largest norm in a shard, so one outlier can cause most neighbours to be missed.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or non-finite component.
    A query is compared only with vectors of the same dimension, excluding those with its own id. Every other row is a
    candidate, so duplicate rows can occupy several ranks. Queries are deduplicated by id, keeping the smallest vector.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    prepare_workers(vectors.sparkSession)
    n_shards, n_blocks = (
        max(math.ceil(df.count() / task_rows), 1) for df in (vectors, queries)
    )
    shards = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "embedding")
        .count()
        .selectExpr(
            "*",
            f"pmod(hash(vec_id, embedding), {n_shards}) AS shard",
            f"explode(sequence(0, {n_blocks - 1})) AS block",
        )
    )
    blocks = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .selectExpr(
            "*",
            f"pmod(hash(vec_id), {n_blocks}) AS block",
            f"explode(sequence(0, {n_shards - 1})) AS shard",
        )
    )
    # Fix the partition count, because AQE would coalesce these small but compute-heavy groups into a few tasks.
    task = F.col("shard") * n_blocks + F.col("block")
    n_tasks = min(n_shards * n_blocks, _MAX_TASKS)
    shards, blocks = (
        df.withColumn("task", task).repartitionById(n_tasks, "task")
        for df in (shards, blocks)
    )
    candidates = (
        shards.groupBy("task")
        .cogroup(blocks.groupBy("task"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, relaxation),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved. Use it on a sample of queries to tune `relaxation`."""
    total = exact.count()
    return (
        exact.join(retrieved, ["query_id", "vec_id"], "semi").count() / total
        if total
        else 1.0
    )
