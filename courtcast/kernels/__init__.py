"""NumPy kernels that tasks run on one block of rows. They import nothing from the rest of the package."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of scalars or equally shaped nested lists to a NumPy array with one entry per row."""
    shape = [len(column)]
    while pa.types.is_list(column.type):
        shape.append(len(column[0]))
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).reshape(shape)


def sum_partials(partials: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum corresponding arrays across partial results. An empty list represents an empty shard."""
    total = []
    for partial in filter(None, partials):
        total = (
            [acc + value for acc, value in zip(total, partial)] if total else partial
        )
    return total


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def log_losses(log_odds: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute per-sample log loss in a numerically stable form that avoids overflow."""
    return (
        np.maximum(log_odds, 0)
        - log_odds * target
        + np.log1p(np.exp(-np.abs(log_odds)))
    )


def loss_sums(log_odds: np.ndarray, block: dict[str, np.ndarray]) -> np.ndarray:
    """Return total log loss, correct predictions and sample count for a block's training and validation splits."""
    is_val, target = block["is_val"], block["target"]
    masks = (~is_val, is_val)
    is_correct = (log_odds > 0) == (target == 1)
    counts = [
        [np.count_nonzero(mask & is_correct) for mask in masks],
        [np.count_nonzero(mask) for mask in masks],
    ]
    return np.array([np.bincount(is_val, log_losses(log_odds, target), 2), *counts])
