"""Model features for each team and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from courtcast.defaults import DEFAULT_TEAM_RANK, DEFAULT_TEAM_SEED
from courtcast.functions.seeds import seed_number
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.ranks import (
    compute_team_conference_strength,
    compute_final_week_ranks,
    get_rank_snapshot,
)
from courtcast.operators.records import season_stats
from courtcast.sources.league import League
from courtcast.sources.schemas import TEAM_SEASON_KEY


def parse_seeds(seeds: DataFrame) -> DataFrame:
    """Parse `seed_code` into a numeric `seed`, with `is_valid` indicating whether parsing succeeded."""
    return seeds.withColumn("seed", seed_number("seed_code")).selectExpr(
        "*", "seed IS NOT NULL AS is_valid"
    )


def team_seeds(seeds: DataFrame) -> DataFrame:
    """Return one seed per season and team, keeping the best (lowest) if there are duplicates."""
    return aggregate_by_team(parse_seeds(seeds), "min(seed) AS seed")


def seeds_and_ranks(seeds: DataFrame, rankings: DataFrame) -> DataFrame:
    """Full outer join team seeds and ranks, leaving nulls where either is missing."""
    return team_seeds(seeds).join(get_rank_snapshot(rankings), TEAM_SEASON_KEY, "full")


def fill_defaults(
    df: DataFrame,
    seed: int = DEFAULT_TEAM_SEED,
    rank: int = DEFAULT_TEAM_RANK,
    conf_strength: float | None = None,
    suffix: str = "",
) -> DataFrame:
    """Fill null seeds and ranks with defaults that sort last. Fill `conf_strength` only if a value is given."""
    defaults = {"seed": seed, "rank": rank, "conf_strength": conf_strength}
    return df.fillna(
        {name + suffix: value for name, value in defaults.items() if value is not None}
    )


def adjust_for_conference_strength(df: DataFrame) -> DataFrame:
    """Multiply win percentage and point differential by conference strength. This also amplifies negative margins."""
    return df.withColumns(
        {
            "adj_win_pct": expr("win_pct * conf_strength"),
            "adj_point_diff": expr("point_diff * conf_strength"),
        }
    )


def with_team_context(
    teams: DataFrame, league: League, how: str = "left", flag: str | None = None
) -> DataFrame:
    """Join conference, conference strength, seed and rank onto a table with one row per season and team.

    An inner join keeps only teams present in all three lookup tables, even if their values are null. With a left
    join, `flag` optionally names a boolean column that marks those teams.
    """
    ranks = compute_final_week_ranks(league.rankings)
    lookups = {
        "_is_member": compute_team_conference_strength(league.conferences, ranks),
        "_is_entrant": team_seeds(league.tourney_seeds),
        "_is_listed": ranks.filter("in_snapshot").select(*TEAM_SEASON_KEY, "rank"),
    }
    for match_col, lookup_df in lookups.items():
        teams = teams.join(
            lookup_df.withColumn(match_col, lit(True)), TEAM_SEASON_KEY, how
        )
    flagged_df = (
        teams.withColumn(flag, expr(f"({' AND '.join(lookups)}) IS TRUE"))
        if flag
        else teams
    )
    return flagged_df.drop(*lookups)


def build_team_features(league: League) -> DataFrame:
    """Build season statistics, conference and model features for active teams. Only null seeds and ranks are filled."""
    return adjust_for_conference_strength(
        fill_defaults(with_team_context(season_stats(league.games), league))
    )
