import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array

from courtcast.defaults import FEATURES
from courtcast.models import logistic
from courtcast.operators.matchups import DIFF_COLUMNS, SAMPLE_KEY
from courtcast.operators.scaling import fit_scaler
from courtcast.operators.training_sets import TrainingSet
from courtcast.plans import modelling, training
from courtcast.plans.training import FEATURE_Z
from courtcast.plans.training_sql import TABULAR_TRAINING_SET_SQL
from courtcast.session import create_small_df
from tests.compare import connect


def predict_probabilities(x, weights):
    return 0.5 + np.tanh((weights[0] + x @ weights[1:]) / 2) / 2


def fit_reference_weights(x, target, c=1.0):
    """Fit L2-regularized logistic regression using a fixed Hessian upper bound, which is slow but never overshoots."""
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(design.shape[1])
    inv_hessian_bound = np.linalg.inv(np.eye(len(weights)) + c * design.T @ design / 4)
    for _ in range(3_000):
        weights -= inv_hessian_bound @ (
            weights
            + c
            * design.T
            @ (predict_probabilities(design[:, 1:], weights) - np.asarray(target))
        )
    return weights


def compute_holdout_metrics(train_df, test_df, c=1.0):
    train_std = train_df[DIFF_COLUMNS].std(ddof=0)
    p = predict_probabilities(
        test_df[DIFF_COLUMNS] / train_std,
        fit_reference_weights(train_df[DIFF_COLUMNS] / train_std, train_df.target, c),
    )
    return (
        -np.log(np.where(test_df.target == 1, p, 1 - p)).mean(),
        ((p > 0.5 + 1e-9) == test_df.target).mean(),
    )


def make_training_set(spark, values):
    rows = [(game_id, *sample, 2025, False) for game_id, sample in enumerate(values)]
    samples_df = create_small_df(
        spark,
        rows,
        "game_id bigint, target int, x_diff double, season int, is_val boolean",
    )
    return TrainingSet(samples_df, fit_scaler(samples_df, ["x"], "_diff"))


@pytest.fixture(scope="module")
def rows(odd_dir):
    return connect(odd_dir).sql(TABULAR_TRAINING_SET_SQL).df()


def test_coefficients_match_mllib(spark, odd_dir, rows):
    weights = dict(modelling.logistic_coefficients(spark, odd_dir).collect())
    vectors_df = training.tabular_training_set(spark, odd_dir).withColumn(
        "features", array_to_vector(array(FEATURE_Z))
    )
    estimator = LogisticRegression(
        labelCol="target", regParam=1 / len(rows), standardization=False, tol=1e-12
    )

    assert weights.pop("intercept") == pytest.approx(0, abs=1e-9)
    assert weights == pytest.approx(
        dict(zip(FEATURES, estimator.fit(vectors_df).coefficients)), abs=1e-4
    )


def test_model_minimizes_loss_on_training_split_only(spark, odd_dir, rows):
    scored_df = rows.merge(
        modelling.logistic_model(spark, odd_dir).toPandas(), on=SAMPLE_KEY, how="left"
    )
    train_df = scored_df[~scored_df.is_val]
    weights = fit_reference_weights(train_df[FEATURE_Z], train_df.target)
    np.testing.assert_allclose(
        scored_df.p, predict_probabilities(scored_df[FEATURE_Z], weights), atol=1e-7
    )


def test_intercept_is_regularized(spark):
    samples = [(1, 1.0), (1, -1.0), (1, 1.0), (0, -1.0)]
    expected = fit_reference_weights(
        np.array([[x] for _, x in samples]), [target for target, _ in samples], c=0.5
    )
    assert list(
        logistic.fit_logistic(make_training_set(spark, samples), c=0.5).weights.values()
    ) == pytest.approx(expected)


def test_converges_on_separable_data_with_weak_regularization(spark):
    training_set = make_training_set(
        spark, [(1, 1.0), (1, 900.0), (0, -1.0), (0, -900.0)]
    )
    predictions = (
        logistic.fit_logistic(training_set, c=1e7).score(training_set.samples).collect()
    )
    assert all(abs(row.p - row.target) < 0.1 for row in predictions)


def test_backtest_trains_on_prior_seasons_only(spark, odd_dir, rows):
    results = sorted(modelling.season_backtest(spark, odd_dir).collect())
    assert [row.season for row in results] == [2024, 2025]
    for row in results:
        train_df = rows[rows.season < row.season]
        test_df = rows[rows.season == row.season]
        assert row[1:] == pytest.approx(
            (len(train_df), len(test_df), *compute_holdout_metrics(train_df, test_df))
        )


def test_penalty_search_uses_leave_one_season_out_cross_validation(
    spark, odd_dir, rows
):
    results = sorted(modelling.logistic_penalty_search(spark, odd_dir).collect())
    assert [row.c_exponent for row in results] == [-3, -2, -1, 0, 1]
    for row in results:
        fold_losses = [
            len(test_df)
            * compute_holdout_metrics(
                rows[rows.season != season], test_df, 10.0**row.c_exponent
            )[0]
            for season, test_df in rows.groupby("season")
        ]
        assert row[1:] == pytest.approx((3, len(rows), sum(fold_losses) / len(rows)))


def test_backtest_and_cross_validation_are_empty_for_single_season(spark):
    training_set = make_training_set(spark, [(1, 1.0), (0, -1.0)])
    assert (
        logistic.backtest_by_season(training_set).count()
        == logistic.cross_validate_penalty(training_set).count()
        == 0
    )
