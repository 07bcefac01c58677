"""Build labelled team A vs. team B matchups from historical playoff games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtcast.defaults import FEATURES
from courtcast.functions.numbers import snap_to_zero
from courtcast.operators.features import fill_defaults
from courtcast.operators.skew import Salting, lookup_join
from courtcast.sources.schemas import TEAM_SEASON_KEY

SAMPLE_KEY = ["game_id", "target"]
SAMPLE_COLUMNS = [*SAMPLE_KEY, "season", "team_a", "team_b"]
DIFF_COLUMNS = [f"{name}_diff" for name in FEATURES]


def orient_by_winner(results: DataFrame) -> DataFrame:
    """Rename the winner column to `team_a` and the loser column to `team_b`."""
    return results.withColumnsRenamed({"w_team": "team_a", "l_team": "team_b"})


def mirror_results(results: DataFrame) -> DataFrame:
    """Emit each winner-first row twice: unchanged with `target` 1, and with `_a` and `_b` swapped with `target` 0."""
    opposite_suffix = {"_a": "_b", "_b": "_a"}
    select_exprs = [
        (
            f"if(target = 1, {name}, {name[:-2]}{opposite_suffix[name[-2:]]}) AS {name}"
            if name[-2:] in opposite_suffix
            else name
        )
        for name in results.columns
    ]
    return results.selectExpr("*", "explode(array(1, 0)) AS target").selectExpr(
        *select_exprs, "target"
    )


def mirror_matchups(playoff_games: DataFrame) -> DataFrame:
    """Label each game from both teams' perspectives to balance the classes and avoid position bias."""
    return mirror_results(orient_by_winner(playoff_games)).select(SAMPLE_COLUMNS)


def join_both_teams(
    pairs: DataFrame, teams: DataFrame, how: str = "inner", salting: Salting = Salting()
) -> DataFrame:
    """Join a per-team table on `team_a` and on `team_b`, suffixing its non-key columns with `_a` and `_b`."""
    value_columns = [name for name in teams.columns if name not in TEAM_SEASON_KEY]
    for side in "ab":
        renamed = teams.selectExpr(
            "season",
            f"team_id AS team_{side}",
            *[f"{name} AS {name}_{side}" for name in value_columns],
        )
        pairs = lookup_join(
            pairs, renamed, ["season", f"team_{side}"], how, salting=salting
        )
    return pairs


def with_seeds_and_ranks(
    pairs: DataFrame, seeds_and_ranks: DataFrame, salting: Salting = Salting()
) -> DataFrame:
    """Left join both teams' seed and rank, filling missing values with defaults."""
    joined = join_both_teams(pairs, seeds_and_ranks, "left", salting)
    return fill_defaults(fill_defaults(joined, suffix="_a"), suffix="_b")


def build_labelled_matchups(playoff_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Build mirrored matchups with both teams' columns, dropping games where either team is missing from `teams`.

    Each row joins on team A and reads team B from its mirrored row, so `teams` is computed and joined only once.
    """
    value_columns = [name for name in teams.columns if name not in TEAM_SEASON_KEY]
    team_a_lookup = teams.selectExpr(
        "season",
        "team_id AS team_a",
        f"struct({', '.join(['team_id', *value_columns])}) AS a",
    )
    game_window = "OVER (PARTITION BY game_id ORDER BY target)"
    return (
        lookup_join(
            mirror_matchups(playoff_games), team_a_lookup, ["season", "team_a"], "inner"
        )
        .selectExpr("*", f"coalesce(lag(a) {game_window}, lead(a) {game_window}) AS b")
        .filter("b IS NOT NULL")
        .selectExpr(
            *SAMPLE_COLUMNS,
            *[
                f"{side}.{name} AS {name}_{side}"
                for side in "ab"
                for name in value_columns
            ],
        )
    )


def add_feature_diffs(
    pairs: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a `_diff` column (A minus B) for each feature; it is null if either value is null."""
    return pairs.selectExpr(
        "*",
        *[
            f"{snap_to_zero(f'{name}_a - {name}_b')} AS {name}_diff"
            for name in features
        ],
    )


def build_matchup_features(
    playoff_games: DataFrame, team_features: DataFrame
) -> DataFrame:
    """Build mirrored matchups with both teams' features and their differences, without imputation or scaling."""
    return add_feature_diffs(
        build_labelled_matchups(
            playoff_games, team_features.selectExpr(*TEAM_SEASON_KEY, *FEATURES)
        )
    )
