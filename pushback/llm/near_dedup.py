"""Cluster near-duplicate documents using SuperMinHash LSH, exact shingle set verification and union-find.

Exact duplicates are first collapsed into a single node. Candidate pairs are never materialized. Instead, nodes that
share a bucket are grouped into tiles of bounded size, and each tile emits at most one edge per node:

1. Nodes are tiled by anchor, the smallest node they share any bucket with. This resolves all normal-sized clusters and
   connects most of a very large one, while shuffling each text only once or twice.
2. In buckets that still span several components, comparisons within the largest component are skipped. The other
   nodes are compared with it and with each other block by block, so no candidate is missed. Nodes that only share
   boilerplate are pruned beforehand using an exact bound.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.llm.arrays import lengths_to_offsets
from pushback.llm.batches import (
    add_columns,
    list_array,
    matrix_to_list_array,
    utf8_bytes,
)
from pushback.llm.components import connected_components, with_components
from pushback.llm.similarity import Similarity
from pushback.llm.text_keys import join_by_text_key, text_key
from pushback.operators.lookup import lookup, semi_join, make_temp_column_name
from pushback.sources.scratch import Store, materialize, workspace

DEFAULT_BLOCK_TEXTS = 500
# For block sizing, a text's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_UNIT = 1000


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_shingles` and the LSH `buckets` for each row."""

    def sketch_batch(texts: pa.Array) -> list:
        sizes, buckets = similarity.sketch(utf8_bytes(texts))
        return [sizes, matrix_to_list_array(buckets)]

    keyed = docs.select("doc_id", text_key(), "text")
    return add_columns(
        keyed, ["text"], "n_shingles long, buckets array<long>", sketch_batch
    ).drop("text")


def _find_verified_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges that span the near-duplicate clusters in each tile, given rows of `tile`, `node` and `text`."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = nodes[similarity.group(utf8_bytes(tile["text"]))]
        return pa.table({"node": nodes, "other": roots}).take(
            np.flatnonzero(nodes != roots)
        )

    return (
        tiles.select("tile", "node", "text")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "node long, other long")
    )


def _build_anchor_tiles(
    candidates: DataFrame, block_texts: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return tiles grouped by `anchor`, and each node's comparison group (`circle`), whose nodes all share a tile.

    An oversized anchor is partitioned into blocks twice, with independent hashes, so that edges connect its blocks.
    """
    block_counts = candidates.groupBy("anchor").agg(
        F.ceil(F.sum("units") / block_texts).alias("blocks")
    )
    with_counts = lookup(
        candidates, store(block_counts.filter("blocks > 1")), ["anchor"]
    ).fillna({"blocks": 1})
    replicated = with_counts.selectExpr(
        "*", "explode(sequence(1, least(blocks, 2))) AS deal"
    )
    tiles = replicated.selectExpr(
        "xxhash64(anchor, deal, pmod(xxhash64(node, deal), blocks)) AS tile",
        "node",
        "text",
    )
    return tiles, with_counts.selectExpr(
        "node", "if(blocks = 1, anchor, -1 - node) AS circle"
    )


def _find_unresolved_nodes(
    members: DataFrame, node_labels: DataFrame, store: Store
) -> DataFrame:
    """Return the nodes in buckets that may yield more edges, keyed by `core`, the bucket's largest component."""
    labelled = lookup(members, node_labels, ["node"])
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("nodes"),
        F.min("circle").alias("low"),
        F.max("circle").alias("high"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max_by("component", F.struct("nodes", "component")).alias("core"),
        ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
    )
    cores = store(buckets.filter("is_open").select("bucket", "core"))
    return (
        lookup(labelled, cores, ["bucket"], "inner")
        .select("core", "node", "component")
        .distinct()
    )


def _filter_linkable_nodes(
    nodes: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Keep the nodes that share enough shingles with all other components combined to possibly form another edge."""

    def shingle_batch(texts: pa.Array) -> list:
        shingles, sizes = similarity.shingle_sets(utf8_bytes(texts))
        return [list_array(lengths_to_offsets(sizes), shingles.view(np.int64))]

    shingle_sets = add_columns(nodes, ["text"], "shingles array<long>", shingle_batch)
    postings = shingle_sets.select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_shared")
    )
    shared_counts = (
        semi_join(postings, store(shingle_flags.filter("is_shared").select("shingle")))
        .groupBy("node", "n_shingles")
        .count()
    )
    return shared_counts.filter(
        100 * F.col("count") >= similarity.percent * F.col("n_shingles")
    ).select("node")


def _build_cross_component_tiles(
    nodes: DataFrame, block_texts: int, store: Store
) -> DataFrame:
    """For each core, build one tile per pair of blocks in which at least one block holds non-core nodes.

    Non-core nodes get non-negative block ids, and core nodes get negative ones.
    """
    block_counts = nodes.groupBy("core").agg(
        F.expr(f"ceil(sum(if(component != core, units, 0)) / {block_texts})").alias(
            "outer"
        ),
        F.expr(
            f"greatest(ceil(sum(if(component = core, units, 0)) / {block_texts}), 1)"
        ).alias("inner"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    with_counts = lookup(
        nodes, store(block_counts.filter("is_open")), ["core"], "inner"
    )
    block_expr = "if(component = core, -1 - pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
    block_pairs = with_counts.selectExpr("*", f"{block_expr} AS block").selectExpr(
        "*", "explode(sequence(if(block < 0, 0, -inner), outer - 1)) AS partner"
    )
    tile_expr = "xxhash64(core, least(block, partner), greatest(block, partner))"
    return block_pairs.filter("block != partner").selectExpr(
        f"{tile_expr} AS tile", "node", "text"
    )


def _find_duplicate_components(
    docs: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_texts: int,
    store: Store,
) -> DataFrame:
    """Return the connected `component` of each `node` in `texts` that has a near duplicate."""
    postings = texts.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = postings.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("nodes")
    )
    members = store(
        lookup(
            postings,
            store(bucket_stats.filter("nodes > 1").drop("nodes")),
            ["bucket"],
            "inner",
        )
    )
    with_anchors = (
        members.groupBy("node").agg(F.min("anchor").alias("anchor")).join(texts, "node")
    )
    units = F.ceil(F.col("n_shingles") / _SHINGLES_PER_UNIT).alias("units")
    candidate_keys = store(
        with_anchors.select("text_key", "node", "anchor", "n_shingles", units)
    )
    candidate_texts = lookup(
        docs.select(text_key(), "text"), candidate_keys, ["text_key"], "inner"
    )
    candidates = store(candidate_texts.drop("text_key").dropDuplicates(["node"]))

    tiles, comparison_groups = _build_anchor_tiles(candidates, block_texts, store)
    edges = store(_find_verified_edges(tiles, similarity))
    components = connected_components(edges, store=store)

    unresolved = store(
        _find_unresolved_nodes(
            members, store(with_components(comparison_groups, components)), store
        )
    )
    if unresolved.isEmpty():
        return components
    unresolved_texts = lookup(
        candidates,
        store(unresolved.select("node", "component").distinct()),
        ["node"],
        "inner",
    )
    linkable = semi_join(
        unresolved, store(_filter_linkable_nodes(unresolved_texts, similarity, store))
    ).join(candidates, "node")
    extra_edges = store(
        _find_verified_edges(
            _build_cross_component_tiles(linkable, block_texts, store), similarity
        )
    )
    return connected_components(edges.union(extra_edges), store=store)


def _select_representatives(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Materialize the cluster representative (`leader`) of each `text_key` that has exact or near duplicates.

    The representative is the `doc_id` and `text_key` of the row with the smallest id; null ids sort last.
    """
    with workspace() as store:
        distinct = (
            sketches.filter("n_shingles > 0")
            .groupBy("text_key", "n_shingles", "buckets")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        texts = store(distinct.withColumn("node", F.monotonically_increasing_id()))
        components = _find_duplicate_components(
            docs, texts, similarity, block_texts, store
        )
        clustered = lookup(texts, components, ["node"]).filter(
            "component IS NOT NULL OR copies > 1"
        )
        clustered = clustered.selectExpr(
            "text_key", "doc_id", "coalesce(component, node) AS component"
        )
        representative = F.min(
            F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_key")
        ).alias("leader")
        representatives = store(clustered.groupBy("component").agg(representative))
        return materialize(
            lookup(clustered, representatives, ["component"]).select(
                "text_key", "leader"
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = DEFAULT_BLOCK_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`. Other columns are ignored.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals `doc_id`. The
    similarity threshold is inclusive. A text shorter than a shingle counts as one shingle; a null or blank text has
    none and never matches. Duplicate rows get identical results. A null id represents a cluster only if all its ids
    are null. `block_texts` controls the tile size and does not affect which candidates are linked.
    """
    sketches = materialize(_compute_sketches(docs, similarity))
    joined = lookup(
        sketches.drop("buckets"),
        _select_representatives(docs, sketches, similarity, block_texts),
        ["text_key"],
    )
    clustered = joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(leader.doc_id, doc_id) AS component_id"
    )
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_texts: int = DEFAULT_BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` cluster, even if ids or rows are duplicated."""
    representative_col = make_temp_column_name()
    with workspace() as store:
        sketches = store(_compute_sketches(docs, similarity))
        representatives = _select_representatives(
            docs, sketches, similarity, block_texts
        )
        has_duplicate_rows = (
            not sketches.groupBy("doc_id", "text_key")
            .count()
            .filter("count > 1")
            .isEmpty()
        )
    joined = join_by_text_key(
        docs, representatives.withColumnRenamed("leader", representative_col)
    )
    is_singleton = F.col(representative_col).isNull()
    is_representative = F.col("doc_id").eqNullSafe(
        F.col(f"{representative_col}.doc_id")
    ) & (text_key() == F.col(f"{representative_col}.text_key"))
    if has_duplicate_rows:
        return (
            joined.filter(is_singleton)
            .union(
                joined.filter(is_representative).dropDuplicates([representative_col])
            )
            .drop(representative_col)
        )
    return joined.filter(is_singleton | is_representative).drop(representative_col)
