"""Distributed connected components, using union-find within tasks and graph contraction across them."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushback.llm.batches import prepare_workers
from pushback.operators.lookup import lookup
from pushback.sources.scratch import Store, materialize, workspace


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node in `0 .. n_nodes - 1`, return the smallest node id in its component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _find_local_components(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.stack([links["node"].to_numpy(), links["other"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[union_find(len(nodes), *endpoints.reshape(2, -1))],
        }
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each `node`. An isolated node is its own component."""
    return lookup(df, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000, store: Store = materialize
) -> DataFrame:
    """Return each `node` in `links` with its `component`, the smallest node id it is connected to.

    `links` is a materialized edge list with columns `node` and `other`. Each task finds the components of its own
    partition of the edges. Every node is then assigned its smallest root across all tasks, and the remaining edges
    between those roots form a smaller graph that is solved recursively. If node ids are independent of the graph's
    structure, it shrinks by a constant factor per round (Łącki, Mirrokni and Włodarczyk, arXiv:1807.10727).
    """
    prepare_workers(links.sparkSession)
    n_tasks = max(math.ceil(links.count() / links_per_task), 1)
    partitions = links.withColumn(
        "share", F.pmod(F.xxhash64("node", "other"), n_tasks)
    ).groupBy("share")
    local_components = partitions.applyInArrow(
        _find_local_components, "node long, component long"
    )
    if n_tasks == 1:
        return store(local_components)
    with workspace() as store_tmp:
        local_components = store_tmp(local_components)
        roots = store_tmp(
            local_components.groupBy("node").agg(F.min("component").alias("root"))
        )
        half_contracted = lookup(local_components, roots, ["node"]).selectExpr(
            "component AS node", "root AS other"
        )
        edges = lookup(half_contracted, roots, ["node"]).selectExpr(
            "root AS node", "other"
        )
        merged = connected_components(
            store_tmp(edges.filter("node != other").distinct()),
            links_per_task,
            store_tmp,
        )
        assignments = with_components(
            roots.selectExpr("node AS member", "root AS node"), merged
        )
        return store(assignments.selectExpr("member AS node", "component"))
