"""Aggregate published rankings into team ranks and conference strength."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from courtcast.defaults import (
    FINAL_WEEK_DAY,
    SNAPSHOT_DAY,
    SNAPSHOT_SYSTEM,
    STRENGTH_BASE,
)
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.skew import lookup_join
from courtcast.session import get_shuffle_partitions
from courtcast.sources.schemas import TEAM_FIRST_KEY, TEAM_SEASON_KEY

CONFERENCE_KEY = ["season", "conf"]
SYSTEM_TEAM_KEY = ["season", "system_name", "team_id"]

RANKS_PER_TASK = 1_000_000


def filter_final_week(rankings: DataFrame, from_day: int = FINAL_WEEK_DAY) -> DataFrame:
    """Keep the final-week rankings of all systems."""
    return rankings.filter(col("rank_day") >= from_day)


def get_rank_snapshot(
    rankings: DataFrame, system: str = SNAPSHOT_SYSTEM, day: int = SNAPSHOT_DAY
) -> DataFrame:
    """Return the ranks published by `system` on `day`, keeping the best rank if a team has duplicates."""
    snapshot = rankings.filter(
        (col("system_name") == system) & (col("rank_day") == day)
    )
    return aggregate_by_team(snapshot, "min(ordinal_rank) AS rank")


def get_latest_ranks(rankings: DataFrame) -> DataFrame:
    """Return the latest rank per season, system and team, breaking same-day ties by best rank. Supports streaming."""
    # Pack day and rank into one bigint whose maximum is the latest day's lowest rank. Unlike a struct,
    # a bigint supports hash aggregation, which avoids sorting the input.
    packed = "shiftleft(bigint(rank_day), 32) + (2147483647L - ordinal_rank)"
    latest = (
        rankings.filter("ordinal_rank IS NOT NULL")
        .groupBy(SYSTEM_TEAM_KEY)
        .agg(expr(f"max({packed}) AS packed"))
    )
    return latest.selectExpr(
        *SYSTEM_TEAM_KEY,
        "int(shiftright(packed, 32)) AS rank_day",
        "int(2147483647L - (packed & 4294967295L)) AS ordinal_rank",
    )


def repartition_by_team(rankings: DataFrame) -> DataFrame:
    """Repartition rankings by team and season into partitions of bounded size. Call before computing `n_systems`.

    Otherwise that distinct count makes each scan task hold every team-system pair in its highly compressed file.
    """
    n_partitions = max(
        get_shuffle_partitions(rankings.sparkSession),
        math.ceil(rankings.count() / RANKS_PER_TASK),
    )
    return rankings.repartition(n_partitions, *TEAM_FIRST_KEY)


def compute_consensus_rank(
    rankings: DataFrame, from_day: int = FINAL_WEEK_DAY
) -> DataFrame:
    """Compute each team's mean final-week rank. Rows are averaged, so a system that publishes twice counts twice."""
    return aggregate_by_team(
        filter_final_week(rankings, from_day),
        "count(ordinal_rank) AS n_ranks",
        "count(DISTINCT if(ordinal_rank IS NULL, NULL, system_name)) AS n_systems",
        "avg(ordinal_rank) AS consensus",
    )


def compute_final_week_ranks(rankings: DataFrame) -> DataFrame:
    """Compute each team's `consensus`, snapshot `rank` and `in_snapshot` flag (true if present, otherwise null).

    Dropping rows where all three are null makes every downstream step depend on all three. This prevents column
    pruning, so steps that use different columns can share a single scan of the rankings.
    """
    is_snapshot = (col("rank_day") == SNAPSHOT_DAY) & (
        col("system_name") == SNAPSHOT_SYSTEM
    )
    return aggregate_by_team(
        filter_final_week(rankings).withColumn("in_snapshot", when(is_snapshot, True)),
        "avg(ordinal_rank) AS consensus",
        "min(if(in_snapshot, ordinal_rank, NULL)) AS rank",
        "max(in_snapshot) AS in_snapshot",
    ).dropna(how="all", subset=["consensus", "rank", "in_snapshot"])


def deduplicate_memberships(conferences: DataFrame) -> DataFrame:
    """Deduplicate conference memberships to one row per season and team."""
    return aggregate_by_team(conferences, "max(conf) AS conf")


def compute_conference_rank(conferences: DataFrame, consensus: DataFrame) -> DataFrame:
    """Compute the unweighted mean consensus rank of each conference's ranked members."""
    members = (
        deduplicate_memberships(conferences)
        .filter("conf IS NOT NULL")
        .join(consensus, TEAM_SEASON_KEY, "left")
    )
    return members.groupBy(CONFERENCE_KEY).agg(
        expr("count(*) AS n_members"),
        expr("count(consensus) AS n_ranked"),
        expr("avg(consensus) AS conf_avg_rank"),
    )


def strength_index(mean_rank: Column, base: int = STRENGTH_BASE) -> Column:
    return (base - mean_rank).alias("conf_strength")


def compute_strength_by_conference(
    conferences: DataFrame, consensus: DataFrame, base: int = STRENGTH_BASE
) -> DataFrame:
    """Compute the strength index per season and conference; null if no member is ranked."""
    return compute_conference_rank(conferences, consensus).select(
        *CONFERENCE_KEY, strength_index(col("conf_avg_rank"), base)
    )


def compute_team_conference_strength(
    conferences: DataFrame, consensus: DataFrame, base: int = STRENGTH_BASE
) -> DataFrame:
    """Join conference strength onto every member team, including unranked teams."""
    return lookup_join(
        deduplicate_memberships(conferences),
        compute_strength_by_conference(conferences, consensus, base),
        CONFERENCE_KEY,
    )
