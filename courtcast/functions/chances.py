"""Win probabilities from seeds and ranks, and metrics for evaluating predictions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import avg, exp, expr, log, rint, when

MIN_PROBABILITY = 2.0**-52
PROBABILITY_DECIMALS = 9


def win_probability(log_odds_against: Column) -> Column:
    return 1.0 / (1.0 + exp(log_odds_against))


@dataclass(frozen=True)
class SeedRankModel:
    """Fixed-weight baseline model: a team's log odds of winning decrease linearly with its seed and rank."""

    seed_weight: float = 0.15
    rank_weight: float = 0.002

    def weakness(self, seed: Column, rank: Column) -> Column:
        return seed * self.seed_weight + rank * self.rank_weight

    def pair_chance(self) -> Column:
        """Return the probability that team A wins, from columns `seed_a`, `rank_a`, `seed_b` and `rank_b`."""
        return win_probability(
            self.weakness(
                expr("double(seed_a) - seed_b"), expr("double(rank_a) - rank_b")
            )
        )


def round_probability(p: Column) -> Column:
    """Round a probability so that floating-point error cannot push it across a threshold."""
    return rint(p * 10.0**PROBABILITY_DECIMALS) / 10.0**PROBABILITY_DECIMALS


def is_predicted_win(p: Column, threshold: float = 0.5) -> Column:
    """Return whether a probability predicts a win. The threshold is exclusive."""
    return p > threshold


def log_loss(p: Column, target: Column) -> Column:
    """Return the mean log loss as an aggregate expression, clipping probabilities away from 0 and 1."""
    clipped = (
        when(p < MIN_PROBABILITY, MIN_PROBABILITY)
        .when(p > 1 - MIN_PROBABILITY, 1 - MIN_PROBABILITY)
        .otherwise(p)
    )
    return avg(-log(when(target == 1, clipped).otherwise(1 - clipped)))


def accuracy(p: Column, target: Column, threshold: float = 0.5) -> Column:
    """Return the fraction of correct predictions as an aggregate expression."""
    return avg((is_predicted_win(p, threshold) == (target == 1)).cast("double"))
