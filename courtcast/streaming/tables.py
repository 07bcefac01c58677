"""Maintain stored tables from streams. Each function processes all available input and resumes on the next call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from courtcast.defaults import SEQUENCE_LENGTH
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.ranks import (
    CONFERENCE_KEY,
    filter_final_week,
    deduplicate_memberships,
    strength_index,
)
from courtcast.operators.records import compute_game_margins
from courtcast.operators.sequences import get_latest_games
from courtcast.operators.skew import lookup_join
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.stored_table import StoredTable
from courtcast.streaming.replay import process_available_batches


def maintain_aggregate(
    aggregate_df: DataFrame, key: Sequence[str], state_dir: str
) -> DataFrame:
    """Upsert a streaming aggregate into a stored table after each micro-batch, and return that table.

    Each batch contains the full new value of every updated key, so the upsert is idempotent.
    """
    table = StoredTable(aggregate_df.sparkSession, f"{state_dir}/current", key)
    process_available_batches(
        aggregate_df,
        f"{state_dir}/checkpoint",
        lambda batch_df, batch_id: table.upsert(batch_df),
    )
    return table.read()


def maintain_conference_strength(
    rankings: DataFrame, conferences: DataFrame, state_dir: str
) -> DataFrame:
    """Incrementally update conference strength from a stream of rankings, and return the stored table.

    The streaming state is each team's consensus rank. Each batch upserts the updated teams and re-aggregates only
    their conferences.
    """
    spark = rankings.sparkSession
    members = StoredTable(spark, f"{state_dir}/members", TEAM_SEASON_KEY)
    table = StoredTable(spark, f"{state_dir}/current", CONFERENCE_KEY)
    memberships_df = deduplicate_memberships(conferences).filter("conf IS NOT NULL")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = members.upsert(
            batch_df.join(memberships_df, TEAM_SEASON_KEY, "left")
        )
        affected_df = lookup_join(
            members.read_around(updated_df),
            updated_df.select(CONFERENCE_KEY).distinct(),
            CONFERENCE_KEY,
            "left_semi",
        )
        table.upsert(
            affected_df.groupBy(CONFERENCE_KEY).agg(
                expr("count(*) AS n_ranked"),
                expr("sum(n_ranks) AS n_ranks"),
                strength_index(avg("consensus")),
            )
        )

    ranked_df = filter_final_week(rankings).filter("ordinal_rank IS NOT NULL")
    consensus_df = aggregate_by_team(
        ranked_df, "count(*) AS n_ranks", "avg(ordinal_rank) AS consensus"
    )
    process_available_batches(consensus_df, f"{state_dir}/checkpoint", process_batch)
    return table.read()


def maintain_recent_games(
    games: DataFrame, state_dir: str, n: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Incrementally update each team's game count and last `n` games (`latest`) from a stream of games.

    The stored table holds the state. To avoid skew from teams with many games, each task first reduces its share of
    the batch to the last `n` games per team. The batch ID is committed with the data, and batches that are already
    committed are skipped.
    """
    table = StoredTable(games.sparkSession, f"{state_dir}/current", TEAM_SEASON_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists and batch_id <= table.mark:
            return
        margins_df = compute_game_margins(batch_df)
        updates_df = aggregate_by_team(margins_df, "count(*) AS n_games").join(
            get_latest_games(margins_df, n), TEAM_SEASON_KEY
        )
        table.upsert(
            (
                _merge_recent_games(table.read_around(batch_df), updates_df, n)
                if table.exists
                else updates_df
            ),
            mark=batch_id,
        )

    process_available_batches(games, f"{state_dir}/checkpoint", process_batch)
    return table.read()


def _merge_recent_games(
    stored_df: DataFrame, updates_df: DataFrame, n: int
) -> DataFrame:
    """Merge stored and new games into a total count and the last `n` games for each team in `updates_df`."""
    previous_df = stored_df.selectExpr(
        *TEAM_SEASON_KEY, "n_games AS n_before", "latest AS before"
    )
    newest_first = "sort_array(concat(latest, coalesce(before, array())), false)"
    return updates_df.join(previous_df, TEAM_SEASON_KEY, "left").selectExpr(
        *TEAM_SEASON_KEY,
        "n_games + coalesce(n_before, 0) AS n_games",
        f"reverse(slice({newest_first}, 1, {n})) AS latest",
    )
