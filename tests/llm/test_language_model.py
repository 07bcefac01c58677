import zlib

import numpy as np
import pyarrow as pa
import pytest

from courtcast.llm import jobs
from courtcast.llm.jobs_sql import UNIGRAM_SCORES_SQL
from courtcast.llm.language_model import fit_language_model, score_texts
from courtcast.llm.log_bilinear import LogBilinear
from tests.compare import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    query,
    with_clashing_columns,
    write_documents,
)


@pytest.fixture
def network():
    frequencies = 1 / np.arange(1, 41)
    return LogBilinear(frequencies / frequencies.sum(), context=2, width=5)


def make_counting_text(start: int, length: int, step: int = 1) -> str:
    return " ".join(f"n{(start + step * i) % 30}" for i in range(length))


def test_unigram_baseline_matches_sql_and_model_beats_it_on_held_out_text(
    spark, medium_dir, tmp_path
):
    texts = (
        query("SELECT text FROM documents", medium_dir)["text"].to_pylist()
        + EDGE_CASE_TEXTS * 3
        + [make_text(1, 80_000)]
    )
    data_dir = write_documents(tmp_path, texts)
    ids = range(len(texts))
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids],
        }
    )
    actual = jobs.language_model_scores(spark, data_dir).toArrow()
    held_out = actual.filter(actual["held_out"]).to_pandas()

    assert_same_table(
        actual.drop(["score", "perplexity"]),
        query(UNIGRAM_SCORES_SQL, data_dir, folds=folds),
    )
    assert held_out.base_score.sum() < held_out.score.sum() and held_out.score.max() < 0


def test_held_out_perplexity_is_at_least_a_third_below_unigram_baseline(
    spark, medium_dir
):
    held_out = (
        jobs.language_model_scores(spark, medium_dir).where("held_out").toPandas()
    )
    assert (
        10
        ** (
            (held_out.base_score.sum() - held_out.score.sum()) / held_out.n_tokens.sum()
        )
        < 2 / 3
    )


def test_training_covers_every_token_when_last_group_is_partial(network, monkeypatch):
    seen_tokens = []
    original_gradient = network.gradient
    rng = np.random.default_rng(0)

    def gradient_spy(weights, contexts, tokens, noise):
        seen_tokens.extend(tokens.tolist())
        return original_gradient(weights, contexts, tokens, noise)

    monkeypatch.setattr(network, "gradient", gradient_spy)
    network.train(network.initial_state(rng), np.arange(37), np.array([0, 37]), rng)
    assert set(seen_tokens) == set(range(37))


def test_probabilities_sum_to_one_for_any_context(network):
    weights = np.random.default_rng(0).normal(size=(network.rows, network.width))
    for context in ([], [3], [7, 39, 0]):
        tokens = np.array([[*context, token] for token in range(40)])
        log_probs = network.log_probabilities(
            weights, tokens.ravel(), np.arange(41) * tokens.shape[1]
        )
        assert np.exp(log_probs.reshape(tokens.shape)[:, -1]).sum() == pytest.approx(1)


@pytest.mark.parametrize("groups", [1, 5])
def test_gradient_matches_finite_difference_of_noise_contrastive_loss(network, groups):
    rng = np.random.default_rng(0)
    weights, direction = rng.normal(0, 0.5, (2, network.rows, network.width))
    tokens = rng.integers(40, size=30)
    noise = rng.integers(40, size=(groups, 6))
    contexts = network.contexts(tokens, np.array([0, 12, 30]))

    def compute_loss(weights):
        predicted = (
            weights[contexts].reshape(30, -1) @ weights[network.first_position :]
        )
        predicted[:, -1] = 1
        total = 0
        for output_rows in (
            network.first_output + np.arange(40),
            network.first_class + network.class_of,
        ):
            log_odds = predicted @ weights[output_rows].T - np.log(6)
            noise_log_odds = np.take_along_axis(
                log_odds, noise.repeat(30 // groups, axis=0), axis=1
            )
            total += (
                np.logaddexp(0, -log_odds[np.arange(30), tokens]).sum()
                + np.logaddexp(0, noise_log_odds).sum()
            )
        return total

    row_indices, gradient = network.gradient(weights, contexts, tokens, noise)
    finite_difference = (
        compute_loss(weights + 1e-6 * direction)
        - compute_loss(weights - 1e-6 * direction)
    ) / 2e-6
    assert (gradient * direction[row_indices]).sum() == pytest.approx(
        finite_difference, rel=1e-5
    )


def test_model_learns_word_order_across_replicas(spark):
    train_df = make_documents_df(
        spark, [make_counting_text(start, 300) for start in range(400)]
    )
    model = fit_language_model(train_df, epochs=2)
    docs_df = make_documents_df(
        spark, [make_counting_text(5, 60), make_counting_text(5, 60, -1)]
    )
    forward, backward = score_texts(docs_df, model).sort("doc_id").collect()

    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.perplexity < 5 and backward.perplexity > 30


def test_rare_words_split_probability_mass_by_count_whether_broadcast_or_joined(spark):
    train_df = make_documents_df(spark, ["a " * 9 + "b " * 5 + "c c c d d e"])
    model = fit_language_model(train_df, network_words=1, head_words=2, slices=1)
    rows = (
        score_texts(make_documents_df(spark, ["b", "c", "d", "e", "unseen"]), model)
        .sort("doc_id")
        .collect()
    )

    assert [row.n_known for row in rows] == [2, 2, 2, 2, 1]
    # Each text has two rare tokens: the word and the end token. With add-one smoothing, rare token counts sum to 18.
    placeholder_prob = np.exp(
        model.network.log_probabilities(
            model.weights, np.array([0, 0]), np.array([0, 2])
        ).sum()
    )
    assert [10**row.score for row in rows] == pytest.approx(
        placeholder_prob * np.array([6, 4, 3, 2, 1]) * 2 / 18**2, rel=1e-5
    )


def test_handles_null_and_duplicate_ids_clashing_columns_and_empty_tables(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, ["a b", "a b", "c", None], [2, 2, 2, None])
    )
    untrained_model = fit_language_model(docs_df.limit(0), slices=1)
    rows = score_texts(docs_df, untrained_model).collect()

    assert sorted((row.n_tokens, row.doc_id) for row in rows) == [
        (1, None),
        (2, 2),
        (3, 2),
        (3, 2),
    ]
    assert {(row.n_known, row.base_score, row.score) for row in rows} == {(0, 0, 0)}
    assert (
        score_texts(docs_df.limit(0), fit_language_model(docs_df, slices=1)).count()
        == 0
    )
