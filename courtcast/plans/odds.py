"""Jobs that build tournament fields and draws, and compute bracket odds with the fixed seed-and-rank model.

Jobs that evaluate a field round by round skip fields whose size is not a power of two, and report them in
`unplayable_fields`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import FORECAST_SEASON, NUM_TRIALS
from courtcast.functions.chances import SeedRankModel
from courtcast.operators import brackets, features, fields, knockout, long_runs, names
from courtcast.operators.fields import PAIR_COLUMNS
from courtcast.operators.matchups import DIFF_COLUMNS
from courtcast.sources.league import League, read_table
from courtcast.sources.schemas import BRACKET_KEY
from courtcast.sources.stored_table import report_rejected_rows
from courtcast.sources.workspace import get_state_dir

SECOND_ROUND_END_DAY = 139
HIGH_PRECISION_TRIALS = 10_000


def tournament_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 64 entrants of every bracket in file order, with their slots."""
    return fields.build_tournament_field(read_table(spark, data_dir, "tourney_seeds"))


def seeded_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's draw slot based on its seed code, or the reason it is unassigned."""
    return fields.build_seeded_draw(read_table(spark, data_dir, "tourney_seeds"))


def field_pairs(
    spark: SparkSession, data_dir: str, *, season: int = FORECAST_SEASON
) -> DataFrame:
    """Return all possible matchups in a season's brackets, with the feature differences needed for scoring."""
    league = League.from_parquet(spark, data_dir).in_season(season)
    pairs_df = fields.build_feature_pairs(
        features.build_team_features(league),
        fields.build_tournament_field(league.tourney_seeds),
    )
    return pairs_df.selectExpr(
        "league_id",
        *PAIR_COLUMNS,
        "has_inputs_a AND has_inputs_b AS has_features",
        *DIFF_COLUMNS,
    )


def pair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win probability of the team in the earlier slot for every possible matchup in each bracket."""
    league = League.from_parquet(spark, data_dir)
    entrants_df = fields.with_seed_and_rank(
        fields.build_tournament_field(league.tourney_seeds), league.rankings
    )
    return fields.build_field_pairs(entrants_df).select(
        *BRACKET_KEY, *PAIR_COLUMNS, SeedRankModel().pair_chance().alias("p")
    )


def exact_round_odds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each team's exact probability of advancing past each round of its bracket."""
    folder = get_state_dir(spark, "exact_round_odds", folder)
    league = League.from_parquet(spark, data_dir)
    return brackets.exact_round_odds(_build_playable_brackets(league, folder))


def favourite_bracket(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict every bracket by advancing the favourite in each game."""
    folder = get_state_dir(spark, "favourite_bracket", folder)
    league = League.from_parquet(spark, data_dir)
    return knockout.favourite_bracket(_build_playable_brackets(league, folder))


def knockout_outcomes(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    n_trials: int = NUM_TRIALS,
) -> DataFrame:
    """Simulate every bracket, and return each game's teams, win probability and winner per trial."""
    folder = get_state_dir(spark, "knockout_outcomes", folder)
    league = League.from_parquet(spark, data_dir)
    return knockout.knockout_outcomes(
        _build_playable_brackets(league, folder), n_trials
    )


def advancement_odds(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    n_trials: int = NUM_TRIALS,
) -> DataFrame:
    """Estimate how often each team reaches each stage using Monte Carlo simulation."""
    folder = get_state_dir(spark, "advancement_odds", folder)
    league = League.from_parquet(spark, data_dir)
    return knockout.advancement_odds(_build_playable_brackets(league, folder), n_trials)


def champion_board(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    season: int = FORECAST_SEASON,
    n_trials: int = NUM_TRIALS,
) -> DataFrame:
    """Rank each league's likely champions by simulated title count, including team names."""
    folder = get_state_dir(spark, "champion_board", folder)
    league = League.from_parquet(spark, data_dir).in_season(season)
    odds_df = knockout.advancement_odds(
        _build_playable_brackets(league, folder), n_trials
    )
    return knockout.champion_board(names.with_team_names(odds_df, league.teams)).drop(
        "season"
    )


def round_board(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    season: int = FORECAST_SEASON,
    n_trials: int = NUM_TRIALS,
) -> DataFrame:
    """Rank teams by how often they reach each stage before the title, including team names."""
    folder = get_state_dir(spark, "round_board", folder)
    league = League.from_parquet(spark, data_dir).in_season(season)
    odds_df = knockout.advancement_odds(
        _build_playable_brackets(league, folder), n_trials
    )
    return knockout.round_board(names.with_team_names(odds_df, league.teams)).drop(
        "season", "survivors"
    )


def precise_title_odds(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    season: int = FORECAST_SEASON,
    n_trials: int = HIGH_PRECISION_TRIALS,
) -> DataFrame:
    """Estimate title odds and standard errors from many trials. Reuse the folder to resume an interrupted run."""
    folder = get_state_dir(spark, "precise_title_odds", folder)
    league = League.from_parquet(spark, data_dir).in_season(season)
    return long_runs.simulate_title_odds(
        _build_playable_brackets(league, folder), f"{folder}/{season}", n_trials
    ).drop("season")


def seeded_draw_odds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Exact stage odds under the true draw, with play-ins and byes. Reports the rest in `entrants_without_slot`."""
    league = League.from_parquet(spark, data_dir)
    folder = get_state_dir(spark, "seeded_draw_odds", folder)
    seeds_df = league.tourney_seeds
    report_rejected_rows(
        fields.find_unassigned_entrants(seeds_df),
        f"{folder}/entrants_without_slot",
        "Entrants without a slot in the draw",
    )
    entrants_df = fields.with_seed_and_rank(
        fields.build_draw_with_play_ins(seeds_df), league.rankings
    )
    return brackets.draw_odds(brackets.rated_brackets(entrants_df))


def live_title_odds(
    spark: SparkSession, data_dir: str, *, day: int = SECOND_ROUND_END_DAY
) -> DataFrame:
    """Compute title odds for the seeded draw, both before the playoffs and conditional on results through `day`."""
    league = League.from_parquet(spark, data_dir)
    known_results_df = league.playoff_games.filter(f"day_num <= {day}")
    return brackets.live_title_odds(
        league.tourney_seeds, league.rankings, known_results_df
    )


def _build_playable_brackets(league: League, folder: str) -> DataFrame:
    field_df = fields.build_tournament_field(league.tourney_seeds)
    report_rejected_rows(
        fields.find_unplayable_fields(league.tourney_seeds),
        f"{folder}/unplayable_fields",
        "Fields that cannot be played",
    )
    return brackets.rated_brackets(
        fields.with_seed_and_rank(
            fields.filter_playable_fields(field_df), league.rankings
        )
    )
