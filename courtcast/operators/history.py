"""Evaluate the forecast inputs (ranks, conference strength and seeds) against historical results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from courtcast.defaults import (
    FINAL_WEEK_DAY,
    SNAPSHOT_DAY,
    SNAPSHOT_SYSTEM,
    DEFAULT_TEAM_SEED,
)
from courtcast.operators.features import team_seeds
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.matchups import (
    mirror_results,
    orient_by_winner,
    join_both_teams,
)
from courtcast.operators.ranks import (
    CONFERENCE_KEY,
    compute_consensus_rank,
    get_latest_ranks,
    deduplicate_memberships,
    compute_strength_by_conference,
)
from courtcast.operators.records import unpivot_team_games
from courtcast.operators.skew import Salting, lookup_join
from courtcast.sources.schemas import TEAM_FIRST_KEY, TEAM_SEASON_KEY
from courtcast.sources.workspace import materialize


def build_team_salting(games: DataFrame) -> Salting:
    """Compute the salting for joining per-team tables onto either side of `games`."""
    return Salting.measure(
        unpivot_team_games(games), TEAM_SEASON_KEY, spread_by="game_id"
    )


def pregame_ranks(
    games: DataFrame, rankings: DataFrame, system: str = SNAPSHOT_SYSTEM
) -> DataFrame:
    """Return each game with both teams' ranks as of game day and an `upset` flag for wins by the worse-ranked team.

    Each rank gets a validity interval, which turns the as-of lookup into an equi-join with a range condition.
    """
    rank_intervals = (
        rankings.filter(
            (col("system_name") == system) & col("ordinal_rank").isNotNull()
        )
        .groupBy(*TEAM_SEASON_KEY, "rank_day")
        .agg(F.min("ordinal_rank").alias("rank"))
        .withColumn(
            "next_day",
            lead("rank_day").over(
                Window.partitionBy(TEAM_FIRST_KEY).orderBy("rank_day")
            ),
        )
    )
    salting = build_team_salting(games)
    ranked = games.select("game_id", "season", "day_num", "w_team", "l_team")
    for side in "wl":
        renames = {
            "team_id": f"{side}_team",
            "rank_day": f"{side}_rank_day",
            "rank": f"{side}_rank",
        }
        as_of_condition = (
            f"{side}_rank_day <= day_num AND (next_day IS NULL OR day_num < next_day)"
        )
        side_ranks = rank_intervals.withColumnsRenamed(renames)
        ranked = lookup_join(
            ranked,
            side_ranks,
            ["season", f"{side}_team"],
            condition=as_of_condition,
            salting=salting,
        ).drop("next_day")
    return ranked.selectExpr("*", "w_rank > l_rank AS upset")


def cross_conference_record(
    games: DataFrame, conferences: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return each conference's season record against other conferences, along with its strength index."""
    results = orient_by_winner(games).withColumnsRenamed(
        {"w_score": "score_a", "l_score": "score_b"}
    )
    cross_conf_games = join_both_teams(
        results, deduplicate_memberships(conferences), salting=build_team_salting(games)
    ).filter("conf_a != conf_b")
    records = (
        mirror_results(cross_conf_games)
        .groupBy("season", expr("conf_a AS conf"))
        .agg(
            expr("count(*) AS n_games"),
            expr("sum(target) AS wins"),
            expr("avg(target) AS win_pct"),
            expr("avg(score_a - score_b) AS avg_margin"),
        )
    )
    return records.join(
        compute_strength_by_conference(conferences, compute_consensus_rank(rankings)),
        CONFERENCE_KEY,
        "left",
    )


def ranking_system_accuracy(
    rankings: DataFrame,
    playoff_games: DataFrame,
    from_day: int = FINAL_WEEK_DAY,
    to_day: int = SNAPSHOT_DAY,
) -> DataFrame:
    """Compute how often each system's final ranks predict the winner of a playoff game.

    The team ranked by fewer systems is joined first, which limits join fan-out for teams that are ranked by
    every system.
    """
    final_ranks = materialize(
        get_latest_ranks(
            rankings.filter(col("rank_day").between(from_day, to_day))
        ).drop("rank_day")
    )
    matchup_counts = (
        orient_by_winner(playoff_games)
        .groupBy("season", "team_a", "team_b")
        .agg(expr("count(*) AS n"))
    )
    mirrored = mirror_results(
        join_both_teams(
            matchup_counts, aggregate_by_team(final_ranks, "count(*) AS n_systems")
        )
    )
    ranked = mirrored.filter(
        "n_systems_a < n_systems_b OR (n_systems_a = n_systems_b AND target = 1)"
    )
    for side, join_keys in (
        ("a", ["season", "team_a"]),
        ("b", ["season", "team_b", "system_name"]),
    ):
        renames = {"team_id": f"team_{side}", "ordinal_rank": f"rank_{side}"}
        ranked = lookup_join(
            ranked, final_ranks.withColumnsRenamed(renames), join_keys, "inner"
        )
    return (
        ranked.groupBy("system_name")
        .agg(
            expr("count(DISTINCT season) AS n_seasons"),
            expr("sum(n) AS n_games"),
            expr(
                "sum(if(if(target = 1, rank_a < rank_b, rank_b < rank_a), n, 0)) AS n_right"
            ),
            expr("sum(if(rank_a = rank_b, n, 0)) AS n_tied"),
        )
        .selectExpr("*", "n_right / n_games AS accuracy")
    )


def seed_matchup_history(
    playoff_games: DataFrame, seeds: DataFrame, default_seed: int = DEFAULT_TEAM_SEED
) -> DataFrame:
    """Compute the upset rate for each pair of seeds that have played each other.

    The merge hint prevents a broadcast join: seeds compress so well in Parquet that Spark would broadcast millions of rows.
    """
    seeded = join_both_teams(
        orient_by_winner(playoff_games), team_seeds(seeds).hint("merge"), "left"
    )
    return (
        seeded.fillna(default_seed, ["seed_a", "seed_b"])
        .groupBy(
            expr("least(seed_a, seed_b) AS better_seed"),
            expr("greatest(seed_a, seed_b) AS worse_seed"),
        )
        .agg(expr("count(*) AS n_games"), expr("count_if(seed_a > seed_b) AS n_upsets"))
        .selectExpr("*", "n_upsets / n_games AS upset_rate")
    )
