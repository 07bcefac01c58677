"""Incrementally update stored tables by writing only changed rows. Every merge is idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from courtcast.defaults import DEFAULT_TEAM_RANK
from courtcast.functions.numbers import ZERO_TOLERANCE
from courtcast.operators.features import adjust_for_conference_strength
from courtcast.operators.ranks import (
    compute_team_conference_strength,
    compute_final_week_ranks,
)
from courtcast.operators.skew import prefilter_by_keys, top_n_per_group
from courtcast.operators.splits import shuffle_positions
from courtcast.sources.deliveries import ARRIVAL_ORDER
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.stored_table import StoredTable
from courtcast.sources.workspace import materialize

NULL_DELIVERY = (
    "cast(NULL AS struct<arrived_at: timestamp_ntz, file_id: bigint, line_no: int>)"
)


def add_merge_metadata(df: DataFrame) -> DataFrame:
    """Add merge metadata for the initial load: `origin` is `kept` and `delivery` is null."""
    return df.selectExpr("*", "'kept' AS origin", f"{NULL_DELIVERY} AS delivery")


def upsert_rankings(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Upsert validated ranking records into the stored table and return the inserted or updated rows."""
    return table.upsert(_compute_changes(table, incoming).select(table.columns))


def upsert_games(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Upsert validated game records into the stored table and return the inserted or updated rows.

    An update reuses the lowest `game_id` of the rows it replaces. New games get sequential ids above the current
    maximum, which is stored as a high-water mark in `table.mark`.
    """
    changes = materialize(_compute_changes(table, incoming, game_id=F.min("game_id")))
    max_game_id = get_max_game_id(table.read()) if table.mark is None else table.mark
    new_games = changes.filter("origin = 'inserted'")
    inserts = shuffle_positions(new_games, table.key).withColumn(
        "game_id", col("shuffle_pos") + max_game_id + 1
    )
    upserts = changes.filter("origin = 'replaced'").unionByName(
        inserts.drop("shuffle_pos")
    )
    timestamped = upserts.withColumn("loaded_at", col("delivery.arrived_at"))
    return table.upsert(
        timestamped.select(table.columns), mark=max_game_id + new_games.count()
    )


def get_max_game_id(games: DataFrame) -> int:
    return games.selectExpr("coalesce(max(game_id), 0)").first()[0]


def upsert_team_names(table: StoredTable, incoming: DataFrame) -> DataFrame:
    """Upsert validated names into the team directory. A rename keeps the league and saves the prior name as `old_name`."""
    changes = _compute_changes(
        table, incoming, league_id=F.max("league_id"), old_name=F.max("team_name")
    )
    return table.upsert(changes.select(table.columns))


def _compute_changes(
    table: StoredTable, incoming: DataFrame, **existing_aggs: Column
) -> DataFrame:
    """Return the latest incoming record per key, with its `origin` and `existing_aggs` over the rows it replaces.

    Stored rows track their source record in `delivery` and are replaced only by a later one. Files can therefore
    be replayed or applied out of order, and the latest arrival still wins. Incoming and stored rows are each
    shuffled once by key, and the join drops false positives from the prefilter.
    """
    records = materialize(incoming)
    latest = top_n_per_group(records, table.key, [desc(name) for name in ARRIVAL_ORDER])
    latest = latest.withColumn("delivery", struct(*ARRIVAL_ORDER)).drop(*ARRIVAL_ORDER)
    existing = (
        prefilter_by_keys(table.read_around(records), records.select(table.key))
        .groupBy(table.key)
        .agg(
            lit("replaced").alias("origin"),
            F.max("delivery").alias("applied"),
            *[agg_expr.alias(name) for name, agg_expr in existing_aggs.items()],
        )
    )
    changes = latest.join(existing, table.key, "left").filter(
        "applied IS NULL OR delivery > applied"
    )
    return changes.fillna({"origin": "inserted"})


def refresh_features(
    table: StoredTable,
    conferences: DataFrame,
    rankings: StoredTable,
    seasons: Sequence[int],
) -> DataFrame:
    """Update the stored team features for `seasons` from the current rankings, without reading game data.

    Returns the changed rows, with `old_rank` and `old_conf_strength` alongside the new features.
    """
    existing = table.read(seasons)
    ranks = materialize(compute_final_week_ranks(rankings.read(seasons)))
    conferences = conferences.filter(col("season").isin(list(seasons)))
    refreshed = (
        existing.withColumnsRenamed(
            {"rank": "old_rank", "conf_strength": "old_conf_strength"}
        )
        .join(
            compute_team_conference_strength(conferences, ranks).drop("conf"),
            TEAM_SEASON_KEY,
            "left",
        )
        .join(ranks.select(*TEAM_SEASON_KEY, "rank"), TEAM_SEASON_KEY, "left")
        .fillna({"rank": DEFAULT_TEAM_RANK})
    )
    has_changed = f"""
        rank != old_rank
        OR abs(conf_strength - old_conf_strength) > {ZERO_TOLERANCE}
        OR (conf_strength IS NULL) != (old_conf_strength IS NULL)"""
    changes = materialize(adjust_for_conference_strength(refreshed.filter(has_changed)))
    table.upsert(changes.select(existing.columns))
    return changes
