"""Near-duplicate detection with b-bit MinHash (Li and Koenig, 2010), verifying every match on the full shingle sets.

Texts that agree on a band of MinHash values share an LSH bucket. Two texts in a bucket are a candidate pair if their
signatures (the low bits of all MinHash values, packed into a few longs) give a high enough similarity estimate.
Buckets are never expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with the representative (smallest node) of each of its buckets. This connects a cluster of
   near-duplicates in linear time.
3. If a bucket still spans multiple connected components, the nodes outside the largest one are compared with all
   others, in tiles of bounded size. Each tile checks every pair that could merge components, and emits only the edges
   that do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    sha2,
    struct,
    unhex,
)

from courtcast.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_row_slices,
    matrix_to_list_array,
    tokenize_on_whitespace,
)
from courtcast.llm.components import (
    connected_components,
    with_components,
    with_dedup_flags,
)
from courtcast.llm.frames import (
    checkpoint_to_parquet,
    checkpoint_with_row_ids,
    sanitize_text,
)
from courtcast.llm.salting import salted_lookup_join, with_group_aggregates

TILE_SIZE = 1000
# Long texts count as multiple slots toward the tile size, one slot per this many shingles.
_SHINGLES_PER_SLOT = 250
_SLICE_BYTES = 1 << 19
_SKETCH_SCHEMA = "id long, digest binary, n_shingles long, signature array<long>, buckets array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 3 in 10,000 exactly at the threshold, and about 3 in a million
    at similarity 0.8. A pair is pruned if its estimate is more than `margin` standard errors below the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 4
    band_rows: int = 6
    margin: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "Signatures take 1, 2, 4 or 8 bits of each minimum, and must fill whole longs"
            )

    def estimate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from signatures, correcting for random collisions in the low bits."""
        mismatches = a ^ b
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> (1 << step)
        mismatches &= sum(1 << offset for offset in range(0, 64, self.bits))
        return 1 - np.bitwise_count(mismatches).sum(axis=-1) / (
            self.permutations * (1 - 0.5**self.bits)
        )

    def is_candidate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        std_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )
        return self.estimate(a, b) >= self.threshold - self.margin * std_error

    def shingles(self, text: pa.StringScalar) -> set[bytes]:
        words = text.as_buffer().to_pybytes().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def is_link(self, a: set[bytes], b: set[bytes]) -> bool:
        overlap = len(a & b)
        return overlap / (len(a) + len(b) - overlap) >= self.threshold


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return each input row's integer id, `n_shingles`, `component_id` (smallest id in its component) and `kept`.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size has one shingle; a
    null or blank text has none and never matches. Long texts are not truncated. Rows with duplicate ids are each
    evaluated on their own text. Rows with the same id and text get the same result, and non-null ids take priority
    over null ids. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    groups = _assign_duplicate_groups(
        _prepare_texts(docs, id_col, text_col), config, tile_side
    )
    return groups.select(col("id").alias(id_col), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all columns, deduplicated by id and text."""
    kept_keys = (
        _assign_duplicate_groups(
            _prepare_texts(docs, id_col, text_col), config, TILE_SIZE
        )
        .filter("kept")
        .select(_row_join_key())
    )
    rows = _prepare_texts(docs, id_col, text_col, struct("*").alias("row")).select(
        _row_join_key(), "row"
    )
    return (
        rows.join(kept_keys, "origin", "left_semi")
        .dropDuplicates(["origin"])
        .select("row.*")
    )


def sketch(texts: pa.Array, config: MinHashConfig) -> dict[str, pa.Array]:
    """Compute each text's distinct shingle count, packed signature, and LSH bucket per band."""
    hashes, offsets = _shingle_hashes(texts, config.shingle_words)
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    rng = np.random.default_rng(config.seed)
    hashes32 = hashes.astype(np.uint32)
    minhashes = np.zeros((len(texts), config.permutations), np.uint64)
    for column, multiplier in enumerate(
        rng.integers(1 << 32, size=config.permutations, dtype=np.uint32) | 1
    ):
        minhashes[has_shingles, column] = np.minimum.reduceat(
            hashes32 * multiplier, starts
        )

    low_bits = (minhashes & ((1 << config.bits) - 1)).reshape(
        len(texts), -1, 64 // config.bits
    )
    signatures = np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, config.bits, dtype=np.uint64), axis=2
    )
    n_banded = config.permutations - config.permutations % config.band_rows
    salted_hashes = _mix64(
        minhashes[:, :n_banded] + rng.integers(1 << 64, size=n_banded, dtype=np.uint64)
    )
    buckets = salted_hashes.reshape(len(texts), -1, config.band_rows).sum(axis=2)
    transition_counts = [
        np.count_nonzero(np.diff(np.sort(hashes[start:end])))
        for start, end in pairwise(offsets)
    ]
    return {
        "n_shingles": pa.array(has_shingles + np.array(transition_counts)),
        "signature": matrix_to_list_array(signatures.view(np.int64)),
        "buckets": matrix_to_list_array(buckets.view(np.int64)),
    }


def _shingle_hashes(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = tokenize_on_whitespace(texts)
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Zero-pad each text so that shingles never cross into the next text and a short text still forms one shingle.
    padded = np.insert(
        vocab_hashes[encoded.indices.to_numpy()],
        np.repeat(word_offsets[1:], shingle_size),
        0,
    )
    lengths = np.diff(word_offsets)
    offsets = sizes_to_offsets(np.maximum(lengths - shingle_size + 1, lengths > 0))
    starts = (
        np.arange(offsets[-1])
        + (word_offsets - offsets + shingle_size * np.arange(len(offsets)))[
            offsets_to_parent_indices(offsets)
        ]
    )
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for step in range(shingle_size):
        hashes = _mix64(hashes + padded[step : step - shingle_size])
    return hashes[starts], offsets


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _prepare_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    texts = docs.select(
        col(id_col).cast("long").alias("id"),
        sanitize_text(text_col).alias("text"),
        *extra_cols,
    )
    return texts.withColumn("digest", unhex(sha2("text", 256)))


def _row_join_key() -> Column:
    """Build the join key for source rows. The struct makes it null-safe, and the id avoids skew from duplicates."""
    return struct("id", "digest").alias("origin")


def _assign_duplicate_groups(
    texts: DataFrame, config: MinHashConfig, tile_side: int
) -> DataFrame:
    """Return (id, digest, n_shingles, component_id, kept) for each row."""

    def sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_row_slices(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "digest": batch["digest"],
                    **sketch(batch["text"], config),
                }
            )

    sketches = checkpoint_to_parquet(texts.mapInArrow(sketch_rows, _SKETCH_SCHEMA))
    nodes = checkpoint_with_row_ids(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            *(
                first(name).alias(name)
                for name in ("n_shingles", "signature", "buckets")
            ),
        ),
        "node",
    )
    components = _find_components(nodes, texts, config, tile_side)
    return with_dedup_flags(
        sketches.drop("signature", "buckets"),
        nodes.select("node", "digest", "id"),
        components,
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig, tile_side: int
) -> DataFrame:
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    aggregates = {"leader": F.min("node"), "size": count("*")}
    collisions = checkpoint_to_parquet(
        with_group_aggregates(
            node_buckets, ["bucket"], "node", aggregates, having="size > 1"
        ).drop("size")
    )
    candidate_nodes = _with_texts(nodes.join(collisions, "node", "left_semi"), texts)
    initial_components = connected_components(
        _find_representative_edges(collisions, candidate_nodes, config)
    )
    members = collisions.select("bucket", "node").join(
        candidate_nodes.select("node", "n_shingles"), "node"
    )
    tiles = _assign_tiles(
        checkpoint_to_parquet(with_components(members, initial_components)), tile_side
    )
    return connected_components(
        _find_edges_in_tiles(tiles, candidate_nodes, config).union(initial_components)
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each node to the text of one of its source rows."""
    join_key = _row_join_key()
    keyed_nodes = nodes.select(join_key, "node", "n_shingles", "signature", "buckets")
    return checkpoint_to_parquet(
        keyed_nodes.join(texts.select(join_key, "text"), "origin")
        .dropDuplicates(["origin"])
        .drop("origin")
    )


def _to_uint64_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().view(np.uint64).reshape(len(lists), -1)


def _find_representative_edges(
    collisions: DataFrame, candidate_nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        members, representatives = (
            candidate_nodes.select(
                col("node").alias(end), col(column).alias(f"of_{end}")
            )
            for end in "ab"
        )
        return salted_lookup_join(pairs, representatives, "b", spread_by="a").join(
            members, "a"
        )

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            yield pairs.select(["a", "b"]).filter(
                config.is_candidate(
                    _to_uint64_matrix(pairs["of_a"]), _to_uint64_matrix(pairs["of_b"])
                )
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            is_match = map(
                config.is_link,
                map(config.shingles, pairs["of_a"]),
                map(config.shingles, pairs["of_b"]),
            )
            yield pairs.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    pairs = (
        collisions.filter("node != leader")
        .select(col("node").alias("a"), col("leader").alias("b"))
        .distinct()
    )
    candidate_pairs = checkpoint_to_parquet(
        join_both_sides(checkpoint_to_parquet(pairs), "signature").mapInArrow(
            filter_candidates, "a long, b long"
        )
    )
    return join_both_sides(candidate_pairs, "text").mapInArrow(
        verify_candidates, "a long, b long"
    )


def _assign_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Assign the members of buckets that span multiple components to tiles.

    A tile pairs one partition of the nodes outside the largest component (`as_a`) with one of all nodes (`as_b`).
    """
    slots = F.sum(ceil(col("n_shingles") / _SHINGLES_PER_SLOT)).alias("places")
    total_slots = F.sum("places")
    largest_component = F.max(struct("places", "component"))
    multi_component_buckets = (
        members.groupBy("bucket", "component")
        .agg(slots)
        .groupBy("bucket")
        .agg(
            largest_component["component"].alias("main"),
            ceil((total_slots - largest_component["places"]) / tile_side).alias(
                "parts_a"
            ),
            ceil(total_slots / tile_side).alias("parts_b"),
        )
        .filter("parts_a > 0")
    )
    row_tiles = "transform(sequence(0, parts_b - 1), b -> pmod(xxhash64(node), parts_a) * parts_b + b)"
    column_tiles = "transform(sequence(0, parts_a - 1), a -> a * parts_b + pmod(xxhash64(node), parts_b))"
    return (
        salted_lookup_join(members, multi_component_buckets, "bucket", spread_by="node")
        .withColumn("outside", col("component") != col("main"))
        .withColumn(
            "tile",
            expr(
                f"explode(if(outside, array_union({row_tiles}, {column_tiles}), {column_tiles}))"
            ),
        )
        .withColumn(
            "as_a", expr("outside AND tile div parts_b = pmod(xxhash64(node), parts_a)")
        )
        .withColumn("as_b", expr("tile % parts_b = pmod(xxhash64(node), parts_b)"))
        .select("node", "bucket", "tile", "component", "outside", "as_a", "as_b")
    )


def _tile_candidates(
    tile: pa.Table, config: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, candidate rows in other components). Each pair is emitted only in its first shared bucket."""
    signatures = _to_uint64_matrix(tile["signature"])
    buckets = _to_uint64_matrix(tile["buckets"]).view(np.int64)
    component, outside, as_a, as_b = (
        tile[name].to_numpy() for name in ("component", "outside", "as_a", "as_b")
    )
    earlier_buckets = buckets[:, : np.argmax(buckets[0] == tile["bucket"][0].as_py())]
    for row in np.flatnonzero(as_a).tolist():
        candidates = np.flatnonzero(as_b & (~outside | (component < component[row])))
        candidates = candidates[
            config.is_candidate(signatures[row], signatures[candidates])
        ]
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row]).all(axis=1)
        ]
        if len(candidates):
            yield row, candidates


def _find_edges_in_tiles(
    tiles: DataFrame, candidate_nodes: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Find edges between components. Tiles are pruned by signature first, so each receives only the texts it needs."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        needs_text = np.zeros(len(tile), bool)
        for row, candidates in _tile_candidates(tile, config):
            needs_text[row] = needs_text[candidates] = True
        return tile.drop_columns(["signature", "buckets"]).filter(needs_text)

    def merge_components(tile: pa.Table) -> pa.Table:
        get_shingles = cache(lambda row: config.shingles(tile["text"][row]))
        labels = tile["component"].to_numpy().copy()
        for row, candidates in _tile_candidates(tile, config):
            for candidate in candidates.tolist():
                if labels[row] != labels[candidate] and config.is_link(
                    get_shingles(row), get_shingles(candidate)
                ):
                    labels[labels == labels[row]] = labels[candidate]
        return pa.table({"a": tile["component"], "b": labels}).filter(
            labels != tile["component"].to_numpy()
        )

    tile_sketches = tiles.join(
        candidate_nodes.select("node", "signature", "buckets"), "node"
    )
    pruned_tiles = tile_sketches.groupBy("bucket", "tile").applyInArrow(
        prune_tile, tiles.schema.toNullable()
    )
    return (
        pruned_tiles.join(candidate_nodes, "node")
        .groupBy("bucket", "tile")
        .applyInArrow(merge_components, "a long, b long")
    )
