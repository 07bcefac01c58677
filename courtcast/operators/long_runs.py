"""Resumable Monte Carlo simulations that checkpoint their counts after each batch of trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.defaults import RANDOM_SEED
from courtcast.operators.brackets import bracket_keys
from courtcast.operators.knockout import title_counts
from courtcast.sources.stored_table import StoredTable

TRIALS_PER_STEP = 2_500


def simulate_title_odds(
    brackets: DataFrame,
    checkpoint_dir: str,
    n_trials: int,
    seed: int = RANDOM_SEED,
    trials_per_step: int = TRIALS_PER_STEP,
) -> DataFrame:
    """Return each entrant's title count, title probability and standard error over `n_trials` trials.

    The first call saves the brackets and random seed to `checkpoint_dir`. Later calls reuse them, so a resumed run
    simulates the same tournament. Each step commits its counts together with the number of completed trials, so
    every trial is counted exactly once and a finished run can be extended by increasing `n_trials`.
    """
    spark = brackets.sparkSession
    brackets_table = StoredTable(spark, f"{checkpoint_dir}/brackets")
    counts_table = StoredTable(spark, f"{checkpoint_dir}/title_counts")
    brackets = (
        brackets_table.read()
        if brackets_table.exists
        else brackets_table.replace(brackets, mark=seed)
    )
    n_completed = counts_table.mark or 0
    if n_trials < max(n_completed, 1):
        raise ValueError(
            f"Cannot give the odds of {n_trials} trials: {checkpoint_dir} holds {n_completed}"
        )
    for start in range(n_completed, n_trials, trials_per_step):
        trials = range(start, min(start + trials_per_step, n_trials))
        counts_table.append(
            title_counts(brackets, trials, brackets_table.mark), mark=trials.stop
        )
    keys = bracket_keys(brackets)
    return (
        counts_table.read()
        .unionByName(
            brackets.selectExpr(*keys, "explode(teams) AS team_id", "0L AS titles")
        )
        .groupBy(*keys, "team_id")
        .agg(F.sum("titles").alias("titles"))
        .selectExpr("*", f"titles / {n_trials} AS odds")
        .selectExpr("*", f"sqrt(odds * (1 - odds) / {n_trials}) AS std_error")
    )
