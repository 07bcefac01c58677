"""Data quality checks for the input tables, and the impact of missing inputs on training coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from courtcast.functions.seeds import lacks_digits
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.matchups import orient_by_winner, join_both_teams
from courtcast.operators.ranks import deduplicate_memberships, get_rank_snapshot
from courtcast.operators.records import get_active_teams
from courtcast.sources.league import League
from courtcast.sources.schemas import BOX_SCORE, GAME_KEY, RANKING_KEY, TEAM_SEASON_KEY

GAME_ERROR_CONDITIONS = {
    "bad_score": "w_score <= l_score",
    "same_team": "w_team = l_team",
    "missing_box": " OR ".join(f"{name} IS NULL" for name in BOX_SCORE),
    "bad_box": "w_fgm > w_fga OR l_fgm > l_fga",
}


def audit_inputs(league: League) -> DataFrame:
    """Return one row per check with its violation count, even if zero. An input row can fail multiple checks."""
    error_counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in GAME_ERROR_CONDITIONS.items()
    ]
    per_game = league.games.groupBy(GAME_KEY).agg(
        F.expr("count(*) - 1 AS repeated_game"), *error_counts
    )
    per_ranking = league.rankings.groupBy(RANKING_KEY).agg(
        F.expr("min(ordinal_rank) < max(ordinal_rank) AS differs")
    )
    active_teams = get_active_teams(league.games)
    playoffs = join_both_teams(
        orient_by_winner(league.playoff_games),
        active_teams.withColumn("played", lit(True)),
        "left",
    )
    checks = [
        _count_violations(
            per_game,
            **{
                name: F.expr(f"coalesce(sum({name}), 0)")
                for name in ["repeated_game", *GAME_ERROR_CONDITIONS]
            },
        ),
        _count_violations(
            playoffs,
            playoff_without_games=F.expr(
                "count_if(played_a IS NULL OR played_b IS NULL)"
            ),
        ),
        _count_violations(per_ranking, rank_conflict=count_if("differs")),
        _count_violations(
            league.tourney_seeds, bad_seed_code=count_if(lacks_digits("seed_code"))
        ),
        _run_team_checks(active_teams, league),
    ]
    return reduce(DataFrame.unionByName, checks)


def _run_team_checks(active_teams: DataFrame, league: League) -> DataFrame:
    # Use outer joins because Spark would push an anti join below the team deduplication.
    team_seasons = active_teams.join(
        deduplicate_memberships(league.conferences), TEAM_SEASON_KEY, "left"
    )
    teams = team_seasons.groupBy("team_id").agg(
        F.expr("count_if(conf IS NULL) AS n_unattached")
    )
    return _count_violations(
        teams.join(
            league.teams.groupBy("team_id").agg(F.expr("count(*) AS n_listed")),
            "team_id",
            "left",
        ),
        no_conference=F.expr("coalesce(sum(n_unattached), 0)"),
        unknown_team=F.expr("count_if(n_listed IS NULL)"),
    )


def _count_violations(rows: DataFrame, **count_exprs: Column) -> DataFrame:
    counts_df = rows.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    return counts_df.unpivot([], list(count_exprs), "check_name", "n_bad")


def training_coverage(league: League) -> DataFrame:
    """Count, per season, the playoff games missing each input for either team and those retained in each training set."""
    inputs = {
        "games": get_active_teams(league.games),
        "conference": league.conferences,
        "seed": league.tourney_seeds,
        "rank": get_rank_snapshot(league.rankings),
    }
    tagged_dfs = [
        df.select(*TEAM_SEASON_KEY, lit(name).alias("input"))
        for name, df in inputs.items()
    ]
    presence_exprs = [f"bool_or(input = '{name}') AS has_{name}" for name in inputs]
    teams = aggregate_by_team(
        reduce(DataFrame.unionByName, tagged_dfs), *presence_exprs
    )
    both_present = {name: f"(has_{name}_a AND has_{name}_b)" for name in inputs}
    count_exprs = [
        "count(*) AS n_games",
        *[
            f"count_if({both_present[name]} IS NOT TRUE) AS n_no_{name}"
            for name in inputs
        ],
        f"count_if({both_present['games']}) AS n_tabular",
        f"count_if({' AND '.join(both_present.values())}) AS n_sequence",
    ]
    games = join_both_teams(orient_by_winner(league.playoff_games), teams, "left")
    return games.groupBy("season").agg(*map(F.expr, count_exprs))
