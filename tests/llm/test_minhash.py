import random

import numpy as np
import pyarrow as pa
import pytest

from courtcast.llm import jobs
from courtcast.llm.jobs_sql import NEAR_DUPLICATE_GROUPS_SQL
from courtcast.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    sketch,
)
from tests.compare import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    query,
    with_clashing_columns,
    write_documents,
)


def make_word_range(start: int, end: int) -> str:
    """Return consecutively numbered words, so that two ranges share a known number of shingles."""
    return " ".join(f"w{i}" for i in range(start, end))


def test_job_matches_brute_force(spark, small_dir):
    actual = jobs.near_duplicate_groups(spark, small_dir).toArrow()
    assert_same_table(actual, query(NEAR_DUPLICATE_GROUPS_SQL, small_dir))


def test_edge_case_texts_chains_and_pairs_at_threshold_match_brute_force(
    spark, tmp_path
):
    at_threshold = [make_word_range(0, 104), make_word_range(0, 79)]
    below_threshold = [make_word_range(1000, 1104), make_word_range(1000, 1078)]
    chain = [make_word_range(2000 + 10 * step, 2104 + 10 * step) for step in range(12)]
    short_texts = [
        "a b c",
        "A  b\tC",
        "a b",
        "a b c d e",
        "É b",
        "é b",
        "a " * 5,
        "a " * 50,
    ]
    data_dir = write_documents(
        tmp_path,
        [
            *at_threshold,
            *below_threshold,
            *chain,
            *short_texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )
    actual = jobs.near_duplicate_groups(spark, data_dir).toArrow().sort_by("doc_id")

    assert actual["component_id"].to_pylist()[:16] == [0, 0, 2, 3, *[4] * 12]
    assert_same_table(actual, query(NEAR_DUPLICATE_GROUPS_SQL, data_dir))


def test_tiling_a_skewed_bucket_preserves_all_edges(spark, tmp_path, monkeypatch):
    texts = [
        f"{make_text(group, 60)} copy{copy}"
        for group in range(12)
        for copy in range(1 + group % 4)
    ]
    random.Random(0).shuffle(texts)

    def sketch_into_single_bucket(texts, method):
        return {**sketch(texts, method), "buckets": pa.array([[0]] * len(texts))}

    monkeypatch.setattr("courtcast.llm.minhash.sketch", sketch_into_single_bucket)
    actual = find_near_duplicates(
        make_documents_df(spark, texts), tile_side=5
    ).toArrow()
    assert_same_table(
        actual, query(NEAR_DUPLICATE_GROUPS_SQL, write_documents(tmp_path, texts))
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimate_corrects_for_random_bit_collisions(bits):
    config = MinHashConfig(bits=bits)

    def compute_signatures(offset):
        texts = pa.array(
            [
                make_word_range(start + offset, start + offset + 304)
                for start in range(0, 40_000, 1000)
            ]
        )
        return np.array(sketch(texts, config)["signature"].to_pylist()).view(np.uint64)

    mean_estimates = [
        config.estimate(compute_signatures(0), compute_signatures(offset)).mean()
        for offset in (0, 100, 300)
    ]
    assert compute_signatures(0).shape[1] == config.permutations * bits // 64
    assert mean_estimates == pytest.approx([1, 0.5, 0], abs=0.03)


def test_handles_long_texts_null_and_duplicate_ids_and_clashing_columns(spark):
    long_text = make_text(1, 60_000)
    short_text = make_text(2, 50)
    # The third text shares only a prefix with the first two.
    texts = [
        long_text,
        f"{long_text} more",
        f"{long_text[:100_000]} {make_text(3, 40_000)}",
        short_text,
        short_text,
        short_text,
        "lone",
        None,
        None,
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, [2, 1, 3, 6, 6, None, None, 8, 9])
    )
    deduped_df = drop_near_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    expected = [
        (1, texts[1]),
        (3, texts[2]),
        (6, short_text),
        (8, None),
        (9, None),
        (None, "lone"),
    ]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == expected


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
