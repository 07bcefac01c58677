import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtcast.llm import jobs
from courtcast.llm.embedding_dedup import (
    PivotIndexConfig,
    find_embedding_duplicates,
    estimate_edge_recall,
)
from courtcast.llm.jobs_sql import EMBEDDING_DUPLICATE_GROUPS_SQL
from courtcast.session import create_small_df
from tests.compare import assert_same_table
from tests.llm.corpora import query, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_job_matches_brute_force_on_dense_cluster_and_edge_case_vectors(
    spark, small_dir, tmp_path
):
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(200, 32)))
    dense_cluster = make_vectors_at_cosine(np.tile(base[0], (120, 1)), 0.995, rng)
    vectors = [
        *base,
        *dense_cluster,
        *make_vectors_at_cosine(base[1:20], 0.99, rng),
        *make_vectors_at_cosine(base[20:40], 0.899, rng),
    ]
    vectors = [
        vector.tolist()
        for vector in [*vectors, base[1], base[1], 1e20 * base[2], -base[3]]
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 32,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0],
        [1.0, 2.1],
        [1.0, 2.0, 0.0],
    ]
    embeddings = pa.array(vectors + edge_cases + edge_cases, pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": range(len(embeddings)), "embedding": embeddings}),
        tmp_path / "embeddings.parquet",
    )

    for data_dir in (small_dir, str(tmp_path)):
        expected = query(EMBEDDING_DUPLICATE_GROUPS_SQL, data_dir)
        assert_same_table(
            jobs.embedding_duplicate_groups(spark, data_dir).toArrow(), expected
        )
    tiled_df = find_embedding_duplicates(
        jobs.read_table(spark, str(tmp_path), "embeddings"),
        index=PivotIndexConfig(tile_side=25),
    )
    assert_same_table(tiled_df.toArrow(), expected)


@pytest.mark.parametrize("dimensions", [64, 384])
def test_high_recall_just_above_threshold_and_no_edges_below_it(spark, dimensions):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(1500, dimensions)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:600], 0.9001, rng),
            make_vectors_at_cosine(base[600:900], 0.8999, rng),
        ]
    )
    embeddings_df = create_small_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = find_embedding_duplicates(embeddings_df)
    actual_degrees = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    expected_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1

    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() / expected_degrees.sum() > 0.97
    assert estimate_edge_recall(embeddings_df, result_df) == pytest.approx(
        actual_degrees.sum() / expected_degrees.sum()
    )


def test_handles_threshold_ties_null_and_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (None, [4.0, 3.0]),
        (2, [3.0, 4.0]),
        (None, [-1.0, 0.0]),
    ]
    actual = find_embedding_duplicates(
        with_clashing_columns(create_small_df(spark, rows, SCHEMA)), threshold=0.8
    ).collect()
    expected = [
        (5, 2, 2, False),
        (5, 2, 2, False),
        (None, 3, 2, False),
        (2, 1, 2, True),
        (None, 0, None, True),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_empty_table_returns_no_rows(spark):
    assert find_embedding_duplicates(create_small_df(spark, [], SCHEMA)).count() == 0
