"""Streaming jobs that read an input table and update the stored table `current` after each micro-batch.

Each job returns that table once all available input is processed. Rerunning with the same folder resumes from the
checkpoint. The input table must contain at least one file, which may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import features, matchups, metrics, ranks, records
from courtcast.operators.skew import Salting
from courtcast.sources.league import League, read_table
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.workspace import cached, get_state_dir
from courtcast.streaming import tables
from courtcast.streaming.replay import stream_table


def stream_season_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each team's season statistics as game results arrive."""
    folder = get_state_dir(spark, "stream_season_stats", folder)
    stats = records.season_stats(stream_table(spark, data_dir, "games", folder))
    return tables.maintain_aggregate(stats, TEAM_SEASON_KEY, folder)


def stream_recent_games(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each team's last 15 games, inserting late-arriving results in chronological order."""
    folder = get_state_dir(spark, "stream_recent_games", folder)
    return tables.maintain_recent_games(
        stream_table(spark, data_dir, "games", folder), folder
    ).selectExpr(
        *TEAM_SEASON_KEY,
        "n_games",
        "array_max(latest.day_num) AS last_day",
        "latest.margin AS margins",
        "latest.points AS points",
    )


def stream_latest_ranks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the latest rank per ranking system and team, tolerating late and duplicate rankings."""
    folder = get_state_dir(spark, "stream_latest_ranks", folder)
    latest_ranks = ranks.get_latest_ranks(
        stream_table(spark, data_dir, "rankings", folder)
    )
    return tables.maintain_aggregate(latest_ranks, ranks.SYSTEM_TEAM_KEY, folder)


def stream_conference_strength(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each conference's strength index as rankings arrive."""
    folder = get_state_dir(spark, "stream_conference_strength", folder)
    rankings = stream_table(spark, data_dir, "rankings", folder)
    return tables.maintain_conference_strength(
        rankings, read_table(spark, data_dir, "conferences"), folder
    )


def stream_playoff_metrics(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the fixed model's correct predictions and log loss per day as playoff results arrive."""
    league = League.from_parquet(spark, data_dir)
    folder = get_state_dir(spark, "stream_playoff_metrics", folder)
    playoff_stream = stream_table(spark, data_dir, "playoff_games", folder)
    # Adaptive query execution is disabled in stateful streams, so salt skewed team keys up front.
    playoff_matchups = matchups.mirror_matchups(league.playoff_games)
    salting = Salting.measure(
        playoff_matchups, ["season", "team_a"], spread_by="game_id"
    )
    with cached(
        features.seeds_and_ranks(league.tourney_seeds, league.rankings)
    ) as team_lookup:
        return tables.maintain_aggregate(
            metrics.daily_metrics(playoff_stream, team_lookup, salting),
            ["season", "day_num"],
            folder,
        )
