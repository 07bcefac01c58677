"""Logistic regression on scaled feature differences, with backtesting and cross-validation.

The objective is half the sum of squared weights (including the intercept) plus C times the total log loss.
With about a dozen terms, Newton's method converges in roughly six passes, and any number of fits can share
a pass. MLlib would need dozens of passes per fit and cannot regularize the intercept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from courtcast.functions.chances import win_probability
from courtcast.functions.numbers import ZERO_TOLERANCE, double_literal
from courtcast.kernels import log_losses, sigmoid
from courtcast.models.shards import Block, Shards, shard_count
from courtcast.operators.scaling import Scaler
from courtcast.operators.training_sets import TrainingSet
from courtcast.session import create_small_df
from courtcast.sources import files

# A fit has converged when the expected improvement from a Newton step is at most this fraction of the objective.
TOLERANCE = 1e-11
MAX_PASSES = 100


@dataclass(frozen=True)
class LogisticModel:
    scaler: Scaler
    weights: dict[str, float]

    def score(self, pairs: DataFrame, output_col: str = "p") -> DataFrame:
        terms = [
            f"{double_literal(self.weights[s.feature])} * {s.scaled(f'{s.feature}_diff')}"
            for s in self.scaler.scales
        ]
        return pairs.withColumn(
            output_col,
            win_probability(
                -expr(" + ".join([double_literal(self.weights["intercept"]), *terms]))
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.scaler.save(spark, folder)
        files.write_json(spark, f"{folder}/model.json", self.weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticModel:
        return cls(
            Scaler.load(spark, folder), files.read_json(spark, f"{folder}/model.json")
        )


@dataclass(frozen=True)
class SeasonModels:
    """Per-season models, each stored as an intercept followed by weights for the imputed, unscaled differences."""

    scaler: Scaler
    weights: dict[int, list[float]]

    def score(self, pairs: DataFrame, output_col: str = "p") -> DataFrame:
        """Score each pair with its season's model, dropping pairs from seasons without one."""
        weights_df = create_small_df(
            pairs.sparkSession,
            self.weights.items(),
            "season int, _weights array<double>",
        )
        log_odds = expr(
            " + ".join(
                f"_weights[{index}] * {term}"
                for index, term in enumerate(_terms(self.scaler))
            )
        )
        return (
            pairs.join(broadcast(weights_df), "season")
            .withColumn(output_col, win_probability(-log_odds))
            .drop("_weights")
        )


def fit_logistic(training: TrainingSet, c: float = 1.0) -> LogisticModel:
    """Fit a logistic regression on the scaled feature differences of the training split."""
    scales = training.scaler.scales
    terms = ["intercept", *[scale.feature for scale in scales]]
    features_col = expr(
        f"array(1D, {', '.join(s.scaled(f'{s.feature}_diff') for s in scales)}) AS x"
    )
    weights, (n_train, _) = np.zeros(len(terms)), training.sizes()
    if n_train:
        columns = [features_col, "target", lit(0).alias("group")]
        with Shards(
            training.fitting_rows,
            columns,
            shard_count(training.samples.sparkSession, n_train),
        ) as shards:
            (weights,) = _minimize(shards, [_FitSpec((0,), c, np.ones(len(terms)))])
    return LogisticModel(training.scaler, dict(zip(terms, weights.tolist())))


def fit_expanding_window(training: TrainingSet, c: float = 1.0) -> SeasonModels:
    """Fit a model for each season after the first, using only earlier seasons for scaling and training."""
    folds = _SeasonFolds(training)
    weights = folds.solve(folds.fits_before(folds.seasons[1:], c))
    return SeasonModels(training.scaler, dict(zip(folds.seasons[1:], weights)))


def backtest_by_season(training: TrainingSet, c: float = 1.0) -> DataFrame:
    """Return log loss and accuracy for each season after the first, scaling and training on earlier seasons only."""
    folds = _SeasonFolds(training)
    test_seasons = folds.seasons[1:]
    specs = folds.fits_before(test_seasons, c)
    rows = [
        (
            season,
            folds.size(spec.groups),
            folds.size([season]),
            loss / folds.size([season]),
            n_correct / folds.size([season]),
        )
        for season, spec, (loss, n_correct) in zip(
            test_seasons, specs, folds.test(specs, test_seasons)
        )
    ]
    schema = (
        "season int, n_train bigint, n_test bigint, log_loss double, accuracy double"
    )
    return create_small_df(training.samples.sparkSession, rows, schema)


def cross_validate_penalty(
    training: TrainingSet, exponents: Sequence[int] = (-3, -2, -1, 0, 1)
) -> DataFrame:
    """Return pooled leave-one-season-out log loss for each C = 10 ** exponent. Empty with fewer than two seasons."""
    folds = _SeasonFolds(training)
    seasons, rows = folds.seasons, []
    if len(seasons) > 1:
        trials = list(product(exponents, seasons))
        specs = [
            folds.fit([other for other in seasons if other != season], 10.0**exponent)
            for exponent, season in trials
        ]
        metrics = folds.test(specs, [season for _, season in trials])
        losses = np.reshape(
            [loss for loss, _ in metrics], (len(exponents), len(seasons))
        ).sum(axis=1)
        n_rows = folds.size(seasons)
        rows = [
            (exponent, len(seasons), n_rows, loss / n_rows)
            for exponent, loss in zip(exponents, losses.tolist())
        ]
    schema = "c_exponent int, n_folds int, n_rows bigint, log_loss double"
    return create_small_df(training.samples.sparkSession, rows, schema)


def _terms(scaler: Scaler) -> list[str]:
    """Return SQL expressions for the intercept and the imputed feature differences.

    Mirroring makes every imputed value 0, so imputation leaks no information across seasons.
    """
    return ["1D", *[scale.filled(f"{scale.feature}_diff") for scale in scaler.scales]]


@dataclass(frozen=True)
class _FitSpec:
    """Configuration for one fit: training sample groups, inverse regularization strength C and per-term divisors."""

    groups: tuple[int, ...]
    c: float
    scale: np.ndarray


class _SeasonFolds:
    """Fits and evaluates models on season-level folds, each scaled by its own training standard deviations."""

    def __init__(self, training: TrainingSet):
        self._samples = training.samples
        self._terms = _terms(training.scaler)
        sums_of_squares = expr(
            f"array({', '.join(f'sum({term} * {term})' for term in self._terms)})"
        )
        per_season = self._samples.groupBy("season").agg(sums_of_squares).collect()
        self._squares = {season: np.array(sums) for season, sums in per_season}
        self.seasons = sorted(self._squares)

    def size(self, seasons: Sequence[int]) -> int:
        return int(sum(self._squares[season][0] for season in seasons))

    def fit(self, seasons: Sequence[int], c: float) -> _FitSpec:
        # Mirrored differences have zero mean, so the standard deviation equals the root mean square.
        stddev = np.sqrt(
            sum(self._squares[season] for season in seasons) / self.size(seasons)
        )
        return _FitSpec(
            tuple(seasons), c, np.where(stddev < ZERO_TOLERANCE, 1.0, stddev)
        )

    def fits_before(self, seasons: Sequence[int], c: float) -> list[_FitSpec]:
        return [
            self.fit([earlier for earlier in self.seasons if earlier < season], c)
            for season in seasons
        ]

    def solve(self, specs: Sequence[_FitSpec]) -> list[list[float]]:
        """Fit each spec and return its weights for the unscaled terms."""
        if not specs:
            return []
        with self._shards(specs) as shards:
            return [
                (weights / spec.scale).tolist()
                for spec, weights in zip(specs, _minimize(shards, specs))
            ]

    def test(
        self, specs: Sequence[_FitSpec], test_seasons: Sequence[int]
    ) -> list[list[float]]:
        """Fit each spec and return the total log loss and number of correct predictions on its test season."""
        if not specs:
            return []
        with self._shards(specs) as shards:
            model_weights = [
                weights / spec.scale
                for spec, weights in zip(specs, _minimize(shards, specs))
            ]

            def evaluate_block(block: Block) -> list[np.ndarray]:
                sums = []
                for season, weights in zip(test_seasons, model_weights):
                    mask = block["group"] == season
                    log_odds = block["x"][mask] @ weights
                    target = block["target"][mask]
                    sums.append(
                        [
                            log_losses(log_odds, target).sum(),
                            ((log_odds > 0) == (target == 1)).sum(),
                        ]
                    )
                return [np.array(sums)]

            return shards.sum_blocks(evaluate_block)[0].tolist()

    def _shards(self, specs: Sequence[_FitSpec]) -> Shards:
        columns = [
            expr(f"array({', '.join(self._terms)}) AS x"),
            "target",
            col("season").alias("group"),
        ]
        n_shards = shard_count(
            self._samples.sparkSession, self.size(self.seasons) * len(specs)
        )
        return Shards(self._samples, columns, n_shards)


def _minimize(shards: Shards, specs: Sequence[_FitSpec]) -> np.ndarray:
    """Run Newton's method, halving any step that overshoots, and return one row of weights per spec."""
    scale = np.array([spec.scale for spec in specs])
    c = np.array([[spec.c] for spec in specs])
    weights = np.zeros_like(scale)
    step = np.zeros_like(scale)
    best_objective = np.full(len(specs), np.inf)
    for _ in range(MAX_PASSES):
        candidate = weights - step
        loss, loss_gradient, loss_hessian = shards.sum_blocks(
            _make_derivatives_task([spec.groups for spec in specs], candidate / scale)
        )
        objective = (candidate**2).sum(axis=1) / 2 + c[:, 0] * loss
        gradient = candidate + c * loss_gradient / scale
        hessian = np.eye(scale.shape[1]) + c[:, None] * loss_hessian / (
            scale[:, :, None] * scale[:, None, :]
        )
        newton_step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        if ((newton_step * gradient).sum(axis=1) <= TOLERANCE * objective).all():
            return candidate - newton_step
        improved = objective <= best_objective * (1 + TOLERANCE)
        weights[improved], best_objective[improved] = (
            candidate[improved],
            objective[improved],
        )
        step = np.where(improved[:, None], newton_step, step / 2)
    raise RuntimeError(f"The logistic fit did not converge in {MAX_PASSES} passes")


def _make_derivatives_task(
    model_groups: Sequence[tuple[int, ...]], model_weights: np.ndarray
) -> Callable[[Block], list[np.ndarray]]:
    """Return a per-block function that sums each model's log loss, gradient and Hessian over its training groups."""

    def compute_derivatives(block: Block) -> list[np.ndarray]:
        sums = []
        for groups, weights in zip(model_groups, model_weights):
            mask = np.isin(block["group"], groups)
            x = block["x"][mask]
            target = block["target"][mask]
            log_odds = x @ weights
            p = sigmoid(log_odds)
            sums.append(
                (
                    log_losses(log_odds, target).sum(),
                    x.T @ (p - target),
                    (x.T * (p * (1 - p))) @ x,
                )
            )
        return [np.array(parts) for parts in zip(*sums)]

    return compute_derivatives
