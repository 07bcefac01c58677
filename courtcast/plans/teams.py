"""Jobs that compute team and conference statistics: records, ranks, features and recent form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import FEATURES, FORECAST_SEASON
from courtcast.operators import features, names, ranks, records, scaling, sequences
from courtcast.session import run_together
from courtcast.sources.league import League, read_table
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.stored_table import StoredTable, report_rejected_rows
from courtcast.sources.workspace import materialize, get_state_dir


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each game into two rows, one per team."""
    return records.unpivot_team_games(read_table(spark, data_dir, "games"))


def season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win-loss record, averages and ratios per season."""
    return records.season_stats(read_table(spark, data_dir, "games"))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pregame form over a rolling window of its previous 15 games in the season."""
    return records.compute_rolling_form(read_table(spark, data_dir, "games"))


def recent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margins and points of each team's last 15 games per season."""
    return sequences.build_recent_game_sequences(read_table(spark, data_dir, "games"))


def consensus_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean final-week rank across all ranking systems."""
    return ranks.compute_consensus_rank(
        ranks.repartition_by_team(
            ranks.filter_final_week(read_table(spark, data_dir, "rankings"))
        )
    )


def rank_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot used for the rank feature: one system's rankings on the last day before the playoffs."""
    return ranks.get_rank_snapshot(read_table(spark, data_dir, "rankings"))


def conference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each conference's member count and mean consensus rank."""
    league = League.from_parquet(spark, data_dir)
    return ranks.compute_conference_rank(
        league.conferences, ranks.compute_consensus_rank(league.rankings)
    )


def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team with the strength index of its conference."""
    league = League.from_parquet(spark, data_dir)
    return ranks.compute_team_conference_strength(
        league.conferences, ranks.compute_consensus_rank(league.rankings)
    )


def seed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the seed number from each entrant's seed code and flag whether parsing succeeded."""
    seeds = features.parse_seeds(read_table(spark, data_dir, "tourney_seeds"))
    return seeds.select(*TEAM_SEASON_KEY, "seed_code", "seed", "is_valid")


def team_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one display name per referenced team, falling back to the team ID if the name is missing."""
    league = League.from_parquet(spark, data_dir)
    return names.team_name_map(league.teams, league.games, league.tourney_seeds)


def team_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the feature table for all seasons and store it as `features`.

    Entrants whose seed code contains no number are treated as unseeded and reported in `bad_seed_codes`.
    """
    league, folder = League.from_parquet(spark, data_dir), get_state_dir(
        spark, "team_features", folder
    )
    table = StoredTable(spark, f"{folder}/features", TEAM_SEASON_KEY)
    invalid_seeds = (
        features.parse_seeds(league.tourney_seeds)
        .filter("NOT is_valid")
        .drop("seed", "is_valid")
    )
    jobs = {
        "features": lambda: table.replace(features.build_team_features(league)),
        "report": lambda: report_rejected_rows(
            invalid_seeds, f"{folder}/bad_seed_codes", "Seed codes without a number"
        ),
    }
    return run_together(spark, jobs)["features"].select(
        *TEAM_SEASON_KEY, "conf", *FEATURES
    )


def inference_features(
    spark: SparkSession, data_dir: str, *, season: int = FORECAST_SEASON
) -> DataFrame:
    """Build team features for the forecast season. No other season is read."""
    league = League.from_parquet(spark, data_dir).in_season(season)
    return features.build_team_features(league).select(
        "team_id", "season", "conf", *FEATURES
    )


def standardized_team_features(
    spark: SparkSession, data_dir: str, *, season: int = FORECAST_SEASON
) -> DataFrame:
    """Return all team features as z-scores, imputed and scaled with statistics from the seasons before `season`."""
    teams = materialize(
        features.build_team_features(League.from_parquet(spark, data_dir)).select(
            *TEAM_SEASON_KEY, *FEATURES
        )
    )
    scaler = scaling.fit_scaler(teams.filter(f"season < {season}"), FEATURES)
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in FEATURES)
    z_score_columns = [f"{name}_z" for name in FEATURES]
    return scaling.standardize(teams, scaler).selectExpr(
        *TEAM_SEASON_KEY, f"{null_count_expr} AS n_filled", *z_score_columns
    )


def team_sequence_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's recent games padded to 15 time steps, with its conference strength, seed and rank."""
    return sequences.build_team_sequence_context(League.from_parquet(spark, data_dir))
