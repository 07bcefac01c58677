from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from courtcast.defaults import FEATURES
from courtcast.models import catalog
from courtcast.operators.fields import PAIR_COLUMNS
from courtcast.operators.matchups import SAMPLE_COLUMNS
from courtcast.operators.scaling import fit_scaler
from courtcast.operators.training_sets import TrainingSet
from courtcast.plans import modelling
from courtcast.plans.odds_sql import FIELD_PAIRS_SQL
from courtcast.plans.training_sql import MATCHUP_FEATURES_SQL, MATCHUP_SEQUENCES_SQL
from tests.compare import assert_same_rows, assert_stopped_early, connect, mean_log_loss

FAST_MODEL_PARAMS = {
    "forest": {"n_trees": 5},
    "boosted": {"rounds": 5},
    "sequence": {"epochs": 2},
}


def fixed_model_probabilities(df):
    return 1 / (
        1
        + np.exp(0.15 * df.seed_diff.astype(float) + 0.002 * df.rank_diff.astype(float))
    )


@pytest.fixture(scope="module")
def search_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("search"))


@pytest.fixture(scope="module")
def result_of(spark, small_dir, medium_dir, odd_dir, search_dir):
    """Yield a lookup function for training job results. Jobs run concurrently, as they mostly wait on many small passes."""
    args_by_job = {
        modelling.tree_model_search: [odd_dir, search_dir],
        **{
            getattr(modelling, f"{name}_model"): [medium_dir]
            for name in catalog.ALL_MODELS
        },
        modelling.tabular_pair_scores: [odd_dir],
        modelling.sequence_pair_scores: [odd_dir],
        modelling.model_comparison: [small_dir],
        modelling.early_stopping_curves: [small_dir],
        modelling.tree_feature_importance: [small_dir],
    }
    pool = ThreadPoolExecutor(4)
    futures = {job: pool.submit(job, spark, *args) for job, args in args_by_job.items()}
    yield lambda job: futures[job].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def one_signal(spark):
    """Return a training set where `signal` sets the win probability to 60% or 90% and `noise` is uninformative."""
    samples_df = spark.range(4_000).selectExpr(
        "id AS game_id",
        "double(id % 2) AS signal_diff",
        "double(hash(id, 1)) AS noise_diff",
        "int(pmod(hash(id, 2), 10) < 6 + 3 * (id % 2)) AS target",
    )
    return TrainingSet(
        samples_df, fit_scaler(samples_df, ["signal", "noise"], "_diff")
    ).with_holdout()


@pytest.mark.parametrize("name", catalog.ALL_MODELS)
def test_each_model_beats_fixed_baseline_on_validation_split(
    result_of, medium_dir, name
):
    scored_df = result_of(getattr(modelling, f"{name}_model")).toPandas()
    samples_df = (
        connect(medium_dir)
        .sql(MATCHUP_SEQUENCES_SQL if name == "sequence" else MATCHUP_FEATURES_SQL)
        .df()
    )
    joined_df = samples_df.merge(scored_df, on=SAMPLE_COLUMNS)
    val_df = joined_df[joined_df.is_val]

    assert (
        len(joined_df) == len(samples_df) == len(scored_df)
        and joined_df.p.between(0, 1).all()
    )
    assert abs(len(val_df) - len(joined_df) / 5) < 2 * np.sqrt(len(joined_df))
    assert (
        mean_log_loss(val_df)
        < mean_log_loss(val_df.assign(p=fixed_model_probabilities(val_df))) - 0.01
    )


def test_model_scores_are_unchanged_after_save_and_load(spark, odd_sets, tmp_path):
    models = catalog.train_models(odd_sets, catalog.ALL_MODELS, FAST_MODEL_PARAMS)
    catalog.save_models(spark, models, str(tmp_path))
    loaded_models = catalog.load_models(spark, str(tmp_path))
    assert_same_rows(
        catalog.score_samples(loaded_models, odd_sets),
        catalog.score_samples(models, odd_sets),
    )


def test_validation_labels_do_not_leak_into_training(odd_sets):
    def flip_validation_labels(training_set):
        flipped_df = training_set.samples.selectExpr(
            "* EXCEPT (target)", "if(is_val, 1 - target, target) AS target"
        )
        return TrainingSet(flipped_df, training_set.scaler)

    single_step_params = {
        "forest": {"n_trees": 3},
        "boosted": {"rounds": 1},
        "sequence": {"epochs": 1},
    }
    flipped_sets = {
        kind: flip_validation_labels(training_set)
        for kind, training_set in odd_sets.items()
    }
    models, flipped_models = (
        catalog.train_models(sets, catalog.ALL_MODELS, single_step_params)
        for sets in (odd_sets, flipped_sets)
    )
    assert_same_rows(
        catalog.score_samples(models, odd_sets),
        catalog.score_samples(flipped_models, odd_sets),
    )


@pytest.mark.parametrize(
    ("job", "n_models"),
    [(modelling.tabular_pair_scores, 3), (modelling.sequence_pair_scores, 1)],
)
def test_pair_scores_are_null_exactly_where_a_team_has_no_games(
    result_of, odd_dir, job, n_models
):
    pairs_df = connect(odd_dir).sql(FIELD_PAIRS_SQL).df()
    scored_df = result_of(job).toPandas()
    joined_df = pairs_df.merge(scored_df, on=["league_id", *PAIR_COLUMNS])

    assert len(joined_df) == len(scored_df) == n_models * len(pairs_df)
    assert (
        joined_df.p.notna() == joined_df.has_features
    ).all() and not joined_df.has_features.all()
    assert joined_df.p.dropna().between(0, 1).all()
    assert joined_df.p.corr(fixed_model_probabilities(joined_df)) > 0.6


def test_model_comparison_reports_validation_metrics(spark, result_of, small_dir):
    metrics_by_model = {
        row.model: row for row in result_of(modelling.model_comparison).collect()
    }
    scored_df = modelling.logistic_model(spark, small_dir).toPandas()
    val_df = scored_df[scored_df.is_val]
    accuracy = ((val_df.p > 0.5) == val_df.target).mean()

    assert metrics_by_model.keys() == set(catalog.ALL_MODELS)
    assert metrics_by_model["logistic"][1:] == pytest.approx(
        (len(scored_df), len(val_df), mean_log_loss(val_df), accuracy)
    )
    assert (
        metrics_by_model["logistic"].n_val
        == metrics_by_model["forest"].n_val
        == metrics_by_model["boosted"].n_val
    )


def test_calibration_bins_validation_scores(spark, odd_dir):
    val_df = modelling.logistic_model(spark, odd_dir).where("is_val").toPandas()
    bins = np.floor(10 * val_df.p.round(9))
    expected = val_df.groupby(bins).agg(
        {"game_id": "size", "p": "mean", "target": "mean"}
    )
    actual = (
        modelling.model_calibration(spark, odd_dir)
        .drop("model")
        .orderBy("bin")
        .toPandas()
    )
    np.testing.assert_allclose(actual, np.column_stack([expected.index, expected]))


def test_early_stopping_respects_patience(result_of):
    curves_df = (
        result_of(modelling.early_stopping_curves).toPandas().sort_values("iteration")
    )
    for name, patience, max_iterations in (("boosted", 20, 500), ("sequence", 5, 30)):
        curve_df = curves_df[curves_df.model == name]
        assert curve_df.iteration.tolist() == list(range(1, len(curve_df) + 1))
        assert curve_df[curve_df.is_best].index.tolist() == [curve_df.val_loss.idxmin()]
        assert_stopped_early(curve_df.val_loss.tolist(), patience, max_iterations)


def test_importance_covers_all_features_of_both_tree_models(result_of):
    importance_df = result_of(modelling.tree_feature_importance).toPandas()
    assert importance_df.groupby("model").feature.agg(set).to_dict() == dict.fromkeys(
        ["boosted", "forest"], set(FEATURES)
    )
    assert importance_df.groupby("model").importance.sum().tolist() == pytest.approx(
        [1, 1]
    )


def test_hyperparameter_search_saves_models_with_lowest_validation_loss(
    spark, result_of, odd_sets, search_dir
):
    candidates_df = result_of(modelling.tree_model_search).toPandas()
    saved_models = catalog.load_models(
        spark, f"{search_dir}/models", ["forest", "boosted"]
    )
    scored_df = catalog.score_samples(saved_models, odd_sets).toPandas()

    for name, trials_df in candidates_df.groupby("model"):
        assert len(trials_df) > 3 and trials_df.is_default.sum() == 1
        assert trials_df[trials_df.is_best].log_loss.tolist() == [
            trials_df.log_loss.min()
        ]
        assert mean_log_loss(
            scored_df[scored_df.is_val & (scored_df.model == name)]
        ) == pytest.approx(trials_df.log_loss.min())
