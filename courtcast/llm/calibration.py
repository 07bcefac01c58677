"""Platt scaling: a logistic regression that maps a classifier's raw scores to the probability of label 1."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

_RIDGE = 1e-3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    slopes: tuple[float, ...]
    intercept: float

    def chance(self, *scores: Column) -> Column:
        log_odds = sum(
            (score * slope for score, slope in zip(scores, self.slopes, strict=True)),
            self.intercept,
        )
        return 1 / (1 + exp(-log_odds))


def fit_calibration(
    sample: DataFrame, *scores: Column, shift: float = 0.0
) -> Calibration:
    """Fit Platt scaling on a bounded sample with a `label` column. An empty sample gives a probability of 0.5.

    `shift` is then added to the log odds to correct for sampling bias towards one class.
    """
    rounded_scores = [
        F.round(score, 3).alias(f"value_{index}") for index, score in enumerate(scores)
    ]
    df = sample.select("label", *rounded_scores)
    histogram = np.array(
        sorted(df.groupBy(df.columns).count().collect()), float
    ).reshape(-1, len(scores) + 2)
    labels, counts = histogram[:, 0], histogram[:, -1]
    # Label smoothing keeps the weights finite when the classes are perfectly separable.
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([histogram[:, 1:-1], np.ones(len(histogram))])

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + _RIDGE * weights @ weights / 2
        )

    weights = np.zeros(len(scores) + 1)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = design_matrix.T @ (counts * (probs - targets)) + _RIDGE * weights
        hessian = design_matrix.T * (
            counts * probs * (1 - probs)
        ) @ design_matrix + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return Calibration(tuple(weights[:-1].tolist()), float(weights[-1]) + shift)
