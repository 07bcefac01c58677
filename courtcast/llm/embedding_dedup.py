"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

Each vector is represented by its nearest pivots, sorted by distance, and added to each pivot's inverted list. Two
vectors in a list are a candidate pair if they share enough pivots, and form an edge if their cosine similarity meets
the threshold. Lists are split into tiles of bounded size. Each tile emits only node degrees and a spanning forest, so
a large near-duplicate cluster adds compute, spread across tasks, but never shuffles pairs. Identical vectors are
indexed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from courtcast.llm.batches import matrix_to_list_array
from courtcast.llm.components import (
    connected_components,
    local_connected_components,
    with_dedup_flags,
)
from courtcast.llm.frames import (
    bounded_sample,
    checkpoint_to_parquet,
    checkpoint_with_row_ids,
)

COSINE_THRESHOLD = 0.9
_BLOCK_CELLS = 1 << 21


@dataclass(frozen=True)
class PivotIndexConfig:
    """Build and search parameters for the pivot index.

    For n distinct vectors, `pivots_per_root * sqrt(n)` are sampled as pivots, capped at `max_pivots`.
    Each vector is indexed under its `nearest` pivots, and a candidate pair must share at least `min_shared` of them.
    """

    pivots_per_root: float = 8.0
    max_pivots: int = 32_768
    nearest: int = 10
    min_shared: int = 2
    tile_side: int = 1024


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    index: PivotIndexConfig = PivotIndexConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the integer id, `n_links`, `component_id` (the component's minimum id) and `kept` for each input row.

    Every edge is verified in double precision, and the threshold is inclusive. Null, empty and zero vectors, and
    vectors with a null or non-finite element, have no edges. Vectors of different dimensions never match. Rows with
    duplicate ids are counted separately, rows with the same id and vector get the same result, and null ids sort
    last. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    vectors = _with_vector_digest(embeddings, id_col, vector_col)
    nodes = checkpoint_with_row_ids(
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        ),
        "node",
    )
    tile_results = checkpoint_to_parquet(
        _search_neighbors(
            _with_nearest_pivots(nodes, _choose_pivots(nodes, threshold, index), index),
            threshold,
            index,
        )
    )
    forest_edges = tile_results.filter("node != root").select(
        col("node").alias("a"), col("root").alias("b")
    )
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_degrees = nodes.drop("vector").join(degrees, "node", "left")
    n_links = (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
        "n_links"
    )
    groups = with_dedup_flags(
        checkpoint_to_parquet(vectors.drop("vector")),
        nodes_with_degrees,
        connected_components(forest_edges),
    )
    return groups.select(col("id").alias(id_col), n_links, "component_id", "kept")


def estimate_edge_recall(
    embeddings: DataFrame,
    result: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    max_queries: int = 10_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Estimate the edge recall of `result` against a brute-force search for up to `max_queries` sampled vectors.

    Ids must be unique. Returns 1 if the sampled vectors have no true edges.
    """
    vectors = (
        _with_vector_digest(embeddings, id_col, vector_col)
        .filter("digest IS NOT NULL")
        .drop("digest")
    )
    sample = checkpoint_to_parquet(
        bounded_sample(vectors, "id", max_queries, vectors.count())
    )
    broadcast_queries = embeddings.sparkSession.sparkContext.broadcast(
        _unit_vectors_by_dimension(sample.toArrow())
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, queries in _iter_blocks_with_references(
            batches, broadcast_queries.value
        ):
            yield pa.record_batch(
                {
                    "n": [
                        np.count_nonzero(
                            _l2_normalize(block["vector"]) @ queries.T >= threshold
                        )
                    ]
                }
            )

    n_matches = (
        vectors.mapInArrow(count_matches, "n long").agg(F.sum("n")).first()[0] or 0
    )
    n_true_edges = n_matches - sample.count()
    n_found_edges = (
        result.join(sample.select(col("id").alias(id_col)), id_col)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return n_found_edges / n_true_edges if n_true_edges else 1.0


def _with_vector_digest(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Return (id, vector, digest), with a null digest for invalid vectors, which are excluded from matching."""

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    vectors = embeddings.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_valid = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    return vectors.withColumn(
        "digest", when(is_valid, unhex(sha2(col("vector").cast("string"), 256)))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two to keep its squares in range."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(batch["vector"]).to_numpy()
    for dim in np.unique(dims).tolist():
        yield dim, batch.filter(dims == dim)


def _unit_vectors_by_dimension(table: pa.Table) -> dict[int, np.ndarray]:
    return {
        dim: _l2_normalize(group["vector"]) for dim, group in _group_by_dimension(table)
    }


def _iter_blocks_with_references(
    batches: Iterator[pa.RecordBatch], references_by_dim: dict[int, np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (block, reference vectors) pairs of the same dimension, sized to bound their matrix product's memory."""
    for batch in batches:
        for dim, group in _group_by_dimension(batch):
            references = references_by_dim.get(dim, np.empty((0, dim)))
            block_size = max(1, _BLOCK_CELLS // max(len(references), dim))
            for start in range(0, len(group), block_size):
                yield group[start : start + block_size], references


def _choose_pivots(
    nodes: DataFrame, threshold: float, index: PivotIndexConfig
) -> dict[int, np.ndarray]:
    """Select pivots from a bounded sample, dropping any vector that is too similar to an earlier one.

    Multiple pivots inside a near-duplicate cluster would split its members across lists and cause missed edges.
    """
    n_nodes = nodes.count()
    sample_size = min(
        index.max_pivots, math.ceil(index.pivots_per_root * math.sqrt(n_nodes))
    )
    max_cosine = math.cos(1.5 * math.acos(threshold))
    pivots = {}
    for dim, sample in _unit_vectors_by_dimension(
        bounded_sample(nodes, "digest", sample_size, n_nodes).toArrow()
    ).items():
        step = max(1, _BLOCK_CELLS // len(sample))
        redundant_masks = [
            np.tril(
                sample[start : start + step] @ sample[: start + step].T > max_cosine,
                start - 1,
            ).any(axis=1)
            for start in range(0, len(sample), step)
        ]
        pivots[dim] = sample[~np.concatenate(redundant_masks)].astype(np.float32)
    return pivots


def _with_nearest_pivots(
    nodes: DataFrame, pivots: dict[int, np.ndarray], index: PivotIndexConfig
) -> DataFrame:
    """Add each vector's nearest `pivots`, closest first. Vectors whose dimension has none share one inverted list."""
    broadcast_pivots = nodes.sparkSession.sparkContext.broadcast(pivots)

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, pivot_vectors in _iter_blocks_with_references(
            batches, broadcast_pivots.value
        ):
            nearest = np.zeros((len(block), 1), np.intp)
            if k := min(index.nearest, len(pivot_vectors)):
                distances = (
                    -_l2_normalize(block["vector"]).astype(np.float32) @ pivot_vectors.T
                )
                nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
                nearest = np.take_along_axis(
                    nearest,
                    np.take_along_axis(distances, nearest, 1).argsort(axis=1),
                    1,
                )
            yield block.append_column(
                "pivots", matrix_to_list_array(nearest.astype(np.int32))
            )

    vectors = nodes.select("node", "copies", "vector")
    return checkpoint_to_parquet(
        vectors.mapInArrow(
            assign_pivots,
            vectors.withColumn("pivots", lit(None).cast("array<int>")).schema,
        )
    )


def _search_neighbors(
    indexed_nodes: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return (node, links, root) per tile for each node with edges, where `root` represents its local component."""
    postings = indexed_nodes.withColumn("pivot", explode("pivots"))
    # Safe to broadcast: one row per pivot, so at most `max_pivots` rows.
    part_counts = postings.groupBy("pivot").agg(
        ceil(count("*") / index.tile_side).alias("parts")
    )
    tiled = (
        postings.join(broadcast(part_counts), "pivot")
        .withColumn("part", pmod(xxhash64("node"), "parts"))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {
                "low": least("part", "other"),
                "high": greatest("part", "other"),
                "size": size("vector"),
            }
        )
        .drop("parts", "other")
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold, index.min_shared)

    return tiled.groupBy("size", "pivot", "low", "high").applyInArrow(
        search, "node long, links long, root long"
    )


def _search_tile(tile: pa.Table, threshold: float, min_shared: int) -> pa.Table:
    nodes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    pivots = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
    candidate_mask = _candidate_pair_mask(
        pivots, tile["pivot"][0].as_py(), min_shared
    ) & (nodes[:, None] < nodes)
    if tile["low"][0] != tile["high"][0]:
        candidate_mask &= parts[:, None] != parts

    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    src, dst = np.nonzero(candidate_mask)
    # A single matrix product is much cheaper than gathering both vectors for every candidate pair.
    is_match = (vectors @ vectors.T)[src, dst] / (norms[src] * norms[dst]) >= threshold
    src, dst = src[is_match], dst[is_match]
    degrees = (
        np.bincount(src, copies[dst], len(tile))
        + np.bincount(dst, copies[src], len(tile))
    ).astype(np.int64)
    roots = nodes[local_connected_components(len(tile), src, dst)]
    return pa.table({"node": nodes, "links": degrees, "root": roots}).filter(
        degrees > 0
    )


def _candidate_pair_mask(
    pivots: np.ndarray, list_pivot: int, min_shared: int
) -> np.ndarray:
    """Return a mask of the pairs that share enough pivots and are assigned to this inverted list.

    Each pair is assigned to the shared pivot nearest to its first vector, so no edge is counted twice.
    """
    unique_pivots, pivot_indices = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(unique_pivots), len(pivots)), bool)
    membership[pivot_indices, np.arange(len(pivots))[:, None]] = True
    list_pivot_rank = (pivots == list_pivot).argmax(axis=1)[:, None]
    n_shared = np.zeros((len(pivots),) * 2, np.uint16)
    assigned_earlier = np.zeros((len(pivots),) * 2, bool)
    for rank in range(pivots.shape[1]):
        shares_pivot = membership[pivot_indices[:, rank]]
        n_shared += shares_pivot
        assigned_earlier |= shares_pivot & (rank < list_pivot_rank)
    return (n_shared >= min(min_shared, pivots.shape[1])) & ~assigned_earlier
