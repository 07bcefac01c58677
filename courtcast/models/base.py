"""Shared interface and helpers for win probability models: scoring, persistence and early stopping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, lit, when


class WinModel(Protocol):
    def score(self, pairs: DataFrame, output_col: str = "p") -> DataFrame:
        """Add team A's win probability to rows of raw (unimputed, unscaled) feature differences."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its preprocessing statistics to a new folder."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WinModel:
        """Load a model written by `save`."""


def score_matchups(
    models: Mapping[str, WinModel], pairs: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score all models in a single pass, returning one row per pair and `model` with its probability `p`.

    `p` is selected after the explode, so Spark can skip inference for queries that only count rows.
    """
    for name, model in models.items():
        pairs = model.score(pairs, f"p_{name}")
    probability = coalesce(
        *[when(col("model") == name, col(f"p_{name}")) for name in models]
    )
    return pairs.withColumn("model", explode(lit(list(models)))).select(
        *keep_cols, "model", probability.alias("p")
    )


@dataclass
class LossCurve:
    """Per-iteration mean log loss and accuracy on the training and validation sets."""

    train: list[float] = field(default_factory=list)
    held_out: list[float | None] = field(default_factory=list)
    train_accuracy: list[float] = field(default_factory=list)
    held_out_accuracy: list[float | None] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.train)

    def record(self, loss_sums: np.ndarray) -> None:
        """Record one iteration's metrics from totals in the format returned by `kernels.loss_sums`."""
        (train_loss, val_loss), (train_correct, val_correct), (n_train, n_val) = (
            loss_sums.tolist()
        )
        self.train.append(train_loss / n_train)
        self.train_accuracy.append(train_correct / n_train)
        self.held_out.append(val_loss / n_val if n_val else None)
        self.held_out_accuracy.append(val_correct / n_val if n_val else None)

    @property
    def best(self) -> int:
        """The first iteration (1-based) with the lowest validation loss, or the last if there is no validation set."""
        if not self.held_out or None in self.held_out:
            return len(self)
        return self.held_out.index(min(self.held_out)) + 1

    def is_done(self, patience: int, max_iterations: int) -> bool:
        return len(self) - self.best >= patience or len(self) >= max_iterations

    def rows(self) -> list[tuple[int, float, float | None, bool]]:
        """Return an (iteration, train_loss, val_loss, is_best) tuple for each iteration."""
        losses = enumerate(zip(self.train, self.held_out), start=1)
        return [
            (iteration, train_loss, val_loss, iteration == self.best)
            for iteration, (train_loss, val_loss) in losses
        ]
