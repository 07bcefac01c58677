"""Distributed connected components for graphs that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    posexplode,
    struct,
    when,
)

from courtcast.llm.frames import checkpoint_to_parquet
from courtcast.llm.salting import salted_lookup_join, with_group_aggregates
from courtcast.sources.workspace import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for edges (a, b) of long node ids, where `component` is the smallest reachable id.

    The smallest node of each component has no output row. Each task first contracts its local edges into stars.
    Large-star and small-star steps (Kiveris et al., 2014) then merge stars across tasks until each component is one
    star. This takes a polylogarithmic number of iterations, and no step collects a node's adjacency list.
    """
    edges = materialize(
        edges.select(col("a").alias("node"), col("b").alias("component")).distinct()
    )
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    while True:
        edges = materialize(
            edges.repartition(n_tasks, *edges.columns).mapInArrow(
                _contract_local_edges, "node long, component long"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` by joining on `node`, which must not be skewed. An isolated node is its own component."""
    return df.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def with_dedup_flags(
    df: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add `component_id`, `kept` and any extra columns of `nodes` to rows of (id, digest).

    `nodes` holds the `node` and the smallest `id` of each digest eligible for matching. The smallest id in each
    component is marked as kept. Null ids sort last, and ties are broken by digest.
    """
    labelled = checkpoint_to_parquet(with_components(nodes, components))
    canonical = F.min(struct(isnull("id").alias("missing"), "id", "digest"))
    lookup = with_group_aggregates(
        labelled, ["component"], "node", {"first": canonical}
    ).drop("component", "node", "id")
    is_canonical = col("first.id").eqNullSafe(col("id")) & (
        col("first.digest") == col("digest")
    )
    dedup_cols = {
        "component_id": coalesce("first.id", "id"),
        "kept": isnull("first") | is_canonical,
    }
    return (
        salted_lookup_join(df, lookup, "digest", spread_by="id", how="left")
        .withColumns(dedup_cols)
        .drop("first")
    )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph with ids 0 to `n_nodes - 1`."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parents


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[local_connected_components(len(nodes), *indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "component": roots}).filter(
            nodes != roots
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its target, if the target has one."""
    min_parents = edges.groupBy(col("node").alias("component")).agg(
        F.min("component").alias("onward")
    )
    joined = salted_lookup_join(
        edges, min_parents, "component", spread_by="node", how="left"
    )
    return joined.select(
        "node", coalesce("onward", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], "component", {"smallest": F.min("component")}
    )
    src = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    return with_min_parent.select(
        src.alias("node"), col("smallest").alias("component")
    ).distinct()
