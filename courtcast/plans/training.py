"""Jobs that build model inputs from historical playoff games: labels, feature differences, splits and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import CHANNELS, FEATURES, FORECAST_SEASON
from courtcast.operators import (
    features,
    matchups,
    records,
    scaling,
    sequences,
    splits,
    training_sets,
)
from courtcast.operators.matchups import DIFF_COLUMNS, SAMPLE_COLUMNS, SAMPLE_KEY
from courtcast.sources.league import League, read_table
from courtcast.sources.workspace import materialize, output_dir

FEATURE_Z = [f"{name}_z" for name in FEATURES]
CHANNEL_Z = [f"{name}_z" for name in CHANNELS]


def mirrored_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two labelled rows per playoff game, one from the winner's perspective and one from the loser's."""
    return matchups.mirror_matchups(read_table(spark, data_dir, "playoff_games"))


def shuffled_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled matchup a position in a deterministic pseudorandom order."""
    return splits.shuffle_positions(mirrored_matchups(spark, data_dir), SAMPLE_KEY)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled matchups of teams that have games, with an exact 20% row-level holdout."""
    league = League.from_parquet(spark, data_dir)
    samples = matchups.build_labelled_matchups(
        league.playoff_games, records.get_active_teams(league.games)
    )
    return splits.exact_holdout(materialize(samples.select(SAMPLE_COLUMNS)), SAMPLE_KEY)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled matchups with both teams' features and their differences, without imputing nulls."""
    league = League.from_parquet(spark, data_dir)
    return matchups.build_matchup_features(
        league.playoff_games, features.build_team_features(league)
    )


def tabular_training_set(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return shuffled, labelled feature differences in both imputed and standardized form, and save the scaler."""
    folder = output_dir(spark, "tabular_training_set", folder)
    training_set = training_sets.tabular_training_set(
        League.from_parquet(spark, data_dir)
    )
    training_set.scaler.save(spark, folder)
    scaled = scaling.standardize(
        splits.shuffle_rows(training_set.samples, SAMPLE_KEY),
        training_set.scaler,
        "_diff",
    )
    imputed = scaling.impute_median(scaled, training_set.scaler, "_diff")
    return imputed.selectExpr(*SAMPLE_COLUMNS, *DIFF_COLUMNS, *FEATURE_Z)


def game_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized differences split by game, with the scaler fitted on the training split only."""
    training_set = training_sets.build_leak_free_training_set(
        League.from_parquet(spark, data_dir)
    )
    scaled = scaling.standardize(training_set.samples, training_set.scaler, "_diff")
    return scaled.selectExpr(*SAMPLE_COLUMNS, "is_val", *FEATURE_Z)


def feature_scaler_fit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save the median, mean and standard deviation of each feature difference."""
    folder = output_dir(spark, "feature_scaler_fit", folder)
    training_sets.tabular_training_set(
        League.from_parquet(spark, data_dir)
    ).scaler.save(spark, folder)
    return scaling.Scaler.load(spark, folder).to_frame(spark)


def matchup_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled matchups with unscaled differences between the teams' recent games and context features."""
    return sequences.build_matchup_sequences(League.from_parquet(spark, data_dir))


def sequence_training_set(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return labelled, standardized sequence differences, one row per time step, and save the channel scaler."""
    folder = output_dir(spark, "sequence_training_set", folder)
    training_set = training_sets.sequence_training_set(
        League.from_parquet(spark, data_dir)
    )
    training_set.scaler.save(spark, folder)
    scaled = sequences.standardize_sequences(
        training_set.samples, training_set.scaler
    ).select(*SAMPLE_COLUMNS, "steps")
    return sequences.explode_steps(scaled).select(
        *SAMPLE_KEY, "step", "season", "team_a", "team_b", *CHANNEL_Z
    )


def sequence_scaler_fit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save the mean and standard deviation of each sequence channel."""
    folder = output_dir(spark, "sequence_scaler_fit", folder)
    training_sets.sequence_training_set(
        League.from_parquet(spark, data_dir)
    ).scaler.save(spark, folder)
    scaler_stats = scaling.Scaler.load(spark, folder).to_frame(spark)
    return scaler_stats.selectExpr(
        "feature AS channel", "n_rows AS n_values", "mean", "sd"
    )


def inference_sequences(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    season: int = FORECAST_SEASON,
) -> DataFrame:
    """Return each team's forecast-season sequence, standardized with the training scaler, one row per time step.

    If `folder` is given, it must contain a channel scaler saved by `sequence_scaler_fit` or `sequence_training_set`,
    and only the forecast season is read. Otherwise, the scaler is fitted first.
    """
    league = League.from_parquet(spark, data_dir)
    if folder:
        scaler = scaling.Scaler.load(spark, folder)
    else:
        scaler = sequences.fit_channel_scaler(sequences.build_matchup_sequences(league))
    team_sequences = sequences.build_team_sequence_context(league.in_season(season))
    scaled = sequences.standardize_sequences(
        team_sequences, scaler, sequences.TEAM_CHANNELS
    )
    return sequences.explode_steps(scaled.select("team_id", "steps"))
