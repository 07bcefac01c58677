"""Jobs that ingest delivered files and new games, and update stored tables.

The input tables are never modified. Each job maintains its own stored table, initialized from a copy on its first
run in a folder, and is idempotent when rerun in that folder with the same input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import (
    cleaning,
    features,
    merges,
    names,
    ranks,
    records,
    running_totals,
)
from courtcast.session import run_together
from courtcast.sources import deliveries, editions
from courtcast.sources.league import League, read_table, list_seasons, table_path
from courtcast.sources.schemas import GAME_KEY, RANKING_KEY, TEAM_SEASON_KEY
from courtcast.sources.stored_table import StoredTable
from courtcast.sources.workspace import materialize, get_state_dir

log = logging.getLogger(__name__)

FIRST_LOAD_END = "2026-03-01 00:00:00"


def ingest_game_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest game result files into `accepted` and `quarantine`, and return every line with its status."""
    return _ingest(
        spark, data_dir, "games", get_state_dir(spark, "ingest_game_files", folder)
    )


def ingest_ranking_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest ranking files into `accepted` and `quarantine`, and return every line with its status."""
    return _ingest(
        spark,
        data_dir,
        "rankings",
        get_state_dir(spark, "ingest_ranking_files", folder),
    )


def ingest_team_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest team name files into `accepted` and `quarantine`, and return every line with its status."""
    return _ingest(
        spark, data_dir, "teams", get_state_dir(spark, "ingest_team_files", folder)
    )


def upsert_games(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert delivered results and corrections into the stored `games`, and return all rows with their origin."""
    league = League.from_parquet(spark, data_dir)
    folder = get_state_dir(spark, "upsert_games", folder)
    return (
        merge_games(league, _read_accepted_lines(spark, data_dir, "games"), folder)
        .read()
        .drop("loaded_at", "delivery")
    )


def upsert_rankings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert new and revised rankings into the stored `rankings`, and return all rows with their origin."""
    league = League.from_parquet(spark, data_dir)
    folder = get_state_dir(spark, "upsert_rankings", folder)
    return (
        merge_rankings(
            league, _read_accepted_lines(spark, data_dir, "rankings"), folder
        )
        .read()
        .drop("delivery")
    )


def upsert_team_names(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert delivered names into the stored `directory`, and return every team's old and new name."""
    league = League.from_parquet(spark, data_dir)
    folder = get_state_dir(spark, "upsert_team_names", folder)
    table = merge_team_names(
        league, _read_accepted_lines(spark, data_dir, "teams"), folder
    )
    outcome = "if(origin = 'inserted', origin, if(old_name <=> team_name, 'unchanged', 'updated')) AS outcome"
    return table.read().selectExpr("team_id", "old_name", "team_name", outcome)


def clean_results(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish validated, deduplicated `games` and `playoff_games`, and return every input row's status.

    Rejected rows are written with all columns to `games_quarantine` and `playoff_games_quarantine`. Each run publishes
    a full snapshot that replaces the previous one; pass `editions.get_current_snapshot(spark, folder)` to other jobs
    as their input folder.
    """
    tables = {}
    for table, order in cleaning.DEDUP_ORDER.items():
        validated_df = materialize(
            cleaning.validate_results(read_table(spark, data_dir, table), order)
        )
        tables[table] = validated_df.filter("status = 'ok'").drop(
            "status", "kept_game_id"
        )
        tables[f"{table}_quarantine"] = validated_df.filter("status != 'ok'")
    snapshot_dir = editions.publish_snapshot(
        spark, get_state_dir(spark, "clean_results", folder), tables
    )
    log.info("The clean tables are in %s", snapshot_dir)

    def read_statuses(table: str) -> DataFrame:
        valid_df = read_table(spark, snapshot_dir, table).selectExpr(
            "*", "'ok' AS status", "game_id AS kept_game_id"
        )
        combined_df = valid_df.unionByName(
            spark.read.schema(valid_df.schema).parquet(
                table_path(snapshot_dir, f"{table}_quarantine")
            )
        )
        return combined_df.selectExpr(
            f"'{table}' AS table_name", "game_id", "season", "status", "kept_game_id"
        )

    return read_statuses("games").unionByName(read_statuses("playoff_games"))


def incremental_season_stats(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    first_load_end: str = FIRST_LOAD_END,
) -> DataFrame:
    """Add newly loaded games to the stored `season_stats`, and return the teams that they changed.

    On the first run in a folder, the statistics are first built from the games loaded before `first_load_end`.
    """
    table = StoredTable(
        spark,
        f"{get_state_dir(spark, 'incremental_season_stats', folder)}/season_stats",
        TEAM_SEASON_KEY,
    )
    games_df, source_files = running_totals.read_unprocessed_files(
        table, table_path(data_dir, "games")
    )
    if not table.exists:
        is_initial_load = f"loaded_at < TIMESTAMP_NTZ '{first_load_end}'"
        running_totals.update_season_stats(table, games_df.filter(is_initial_load))
        games_df = games_df.filter(f"({is_initial_load}) IS NOT TRUE")
    changed_df = running_totals.update_season_stats(table, games_df, source_files)
    outcome = "if(n_new = n_games, 'inserted', 'updated') AS outcome"
    return changed_df.selectExpr(
        *TEAM_SEASON_KEY, outcome, "n_new", *records.STAT_COLUMNS
    )


def refresh_team_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the stored `features` with delivered rankings, and return the teams whose features changed.

    Features depend only on final-week rankings, so only those are stored and merged, as `late_rankings`.
    """
    league, folder = League.from_parquet(spark, data_dir), get_state_dir(
        spark, "refresh_team_features", folder
    )
    delivered_df = materialize(
        ranks.filter_final_week(_read_accepted_lines(spark, data_dir, "rankings"))
    )

    def merge_final_week_rankings() -> StoredTable:
        final_week_df = merges.add_merge_metadata(
            ranks.filter_final_week(league.rankings)
        )
        table = _copy_to_stored_table(
            final_week_df, f"{folder}/late_rankings", RANKING_KEY
        )
        merges.upsert_rankings(table, delivered_df)
        return table

    def init_feature_table() -> StoredTable:
        return _copy_to_stored_table(
            features.build_team_features(league), f"{folder}/features", TEAM_SEASON_KEY
        )

    tables = run_together(
        spark, {"rankings": merge_final_week_rankings, "features": init_feature_table}
    )
    changed_df = merges.refresh_features(
        tables["features"],
        league.conferences,
        tables["rankings"],
        list_seasons(delivered_df),
    )
    return changed_df.select(
        *TEAM_SEASON_KEY,
        "old_rank",
        "rank",
        "old_conf_strength",
        "conf_strength",
        "adj_win_pct",
        "adj_point_diff",
    )


def ingest_lines(
    csv_files: DataFrame, kind: str, folder: str
) -> tuple[StoredTable, StoredTable]:
    """Ingest the files of the given kind, and return the stored `accepted` and `quarantine` tables."""
    spark = csv_files.sparkSession
    accepted, quarantine = (
        StoredTable(spark, f"{folder}/{kind}/{name}")
        for name in ("accepted", "quarantine")
    )
    deliveries.ingest(csv_files, kind, accepted, quarantine)
    return accepted, quarantine


def merge_games(league: League, delivered: DataFrame, folder: str) -> StoredTable:
    """Upsert the accepted lines into the stored copy of the league's games, and return the table."""
    table = StoredTable(delivered.sparkSession, f"{folder}/games", GAME_KEY)
    if not table.exists:
        table.replace(
            merges.add_merge_metadata(league.games),
            mark=merges.get_max_game_id(league.games),
        )
    merges.upsert_games(table, delivered)
    return table


def merge_rankings(league: League, delivered: DataFrame, folder: str) -> StoredTable:
    """Upsert the accepted lines into the stored copy of the league's rankings, and return the table."""
    table = _copy_to_stored_table(
        merges.add_merge_metadata(league.rankings), f"{folder}/rankings", RANKING_KEY
    )
    merges.upsert_rankings(table, delivered)
    return table


def merge_team_names(league: League, delivered: DataFrame, folder: str) -> StoredTable:
    """Upsert the accepted lines into the league's stored team directory, and return the table."""
    directory_df = names.team_directory(league.teams).selectExpr(
        "*", "team_name AS old_name"
    )
    table = _copy_to_stored_table(
        merges.add_merge_metadata(directory_df), f"{folder}/directory", ["team_id"]
    )
    merges.upsert_team_names(table, delivered)
    return table


def _ingest(spark: SparkSession, data_dir: str, kind: str, folder: str) -> DataFrame:
    accepted, quarantine = ingest_lines(
        read_table(spark, data_dir, "csv_files"), kind, folder
    )
    lines_df = (
        accepted.read()
        .selectExpr("*", "'ok' AS status")
        .unionByName(quarantine.read(), allowMissingColumns=True)
    )
    return lines_df.select(
        "file_id", "line_no", "status", *deliveries.value_columns(kind)
    )


def _read_accepted_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return deliveries.filter_accepted_lines(
        deliveries.parse_deliveries(read_table(spark, data_dir, "csv_files"), kind)
    )


def _copy_to_stored_table(rows: DataFrame, path: str, key: list[str]) -> StoredTable:
    table = StoredTable(rows.sparkSession, path, key)
    if not table.exists:
        table.replace(rows)
    return table
