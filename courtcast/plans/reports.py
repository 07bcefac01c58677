"""Jobs that rate teams and validate the forecast's inputs and assumptions against historical results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import (
    features,
    history,
    metrics,
    profiles,
    ratings,
    schedule,
    training_sets,
)
from courtcast.operators.matchups import DIFF_COLUMNS
from courtcast.sources.league import League, read_table


def adjusted_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 teams by conference-adjusted record for each league and season."""
    return ratings.build_adjusted_leaderboard(League.from_parquet(spark, data_dir))


def league_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean win probability against all other teams in its league."""
    return ratings.compute_power_ratings(League.from_parquet(spark, data_dir))


def schedule_adjusted_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring margin, adjusted for strength of schedule."""
    return schedule.compute_schedule_adjusted_margin(
        read_table(spark, data_dir, "games")
    )


def pregame_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every regular-season game with both teams' ranks as of game day and an upset flag."""
    league = League.from_parquet(spark, data_dir)
    return history.pregame_ranks(league.games, league.rankings)


def cross_conference_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each conference's results against other conferences, as a check on its strength index."""
    league = League.from_parquet(spark, data_dir)
    return history.cross_conference_record(
        league.games, league.conferences, league.rankings
    )


def ranking_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accurately each rating system's final ranks predict playoff winners."""
    league = League.from_parquet(spark, data_dir)
    return history.ranking_system_accuracy(league.rankings, league.playoff_games)


def seed_matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical upset frequency for each seed matchup."""
    league = League.from_parquet(spark, data_dir)
    return history.seed_matchup_history(league.playoff_games, league.tourney_seeds)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy for four fixed baselines that trained models must outperform."""
    league = League.from_parquet(spark, data_dir)
    seed_rank_df = features.seeds_and_ranks(league.tourney_seeds, league.rankings)
    return metrics.baseline_metrics(league.playoff_games, seed_rank_df)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed model's predicted probabilities with observed win rates, in ten bins."""
    league = League.from_parquet(spark, data_dir)
    seed_rank_df = features.seeds_and_ranks(league.tourney_seeds, league.rankings)
    return metrics.calibration_table(
        metrics.fixed_scores(league.playoff_games, seed_rank_df)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the feature differences and the win label."""
    samples_df = training_sets.build_tabular_samples(
        League.from_parquet(spark, data_dir)
    )
    return profiles.feature_correlations(samples_df, ["target", *DIFF_COLUMNS])
