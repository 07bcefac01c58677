"""Incremental season statistics that count each game exactly once, including late-arriving games.

Neither ids nor load times work as a watermark: a new game can have lower values than games already processed.
Instead, every update writes ledger entries with the game ids and files it processed. The table's `mark` lists the
committed entries and is written in the same commit as the totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from courtcast.operators.records import (
    merge_totals,
    add_season_means,
    add_season_ratios,
    compute_season_totals,
)
from courtcast.sources import files
from courtcast.sources.schemas import SCHEMAS
from courtcast.sources.stored_table import StoredTable
from courtcast.sources.workspace import materialize

LEDGER_SCHEMAS = {
    "games": "game_id bigint",
    "files": "path string, length bigint, modificationTime timestamp",
}


def read_unprocessed_files(
    table: StoredTable, games_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the Parquet files added or modified since the last update. Return their games and the file listing."""
    all_files = (
        table.spark.read.format("binaryFile")
        .load(games_path)
        .select("path", "length", "modificationTime")
    )
    unprocessed_files = materialize(all_files.subtract(_read_ledger(table, "files")))
    paths = [files.as_pattern(row.path) for row in unprocessed_files.collect()]
    # Setting basePath preserves the partition columns of a partitioned table.
    read_options = (
        {} if files.is_file(table.spark, games_path) else {"basePath": games_path}
    )
    return (
        table.spark.read.schema(SCHEMAS["games"])
        .options(**read_options)
        .parquet(*paths),
        unprocessed_files,
    )


def update_season_stats(
    table: StoredTable, games: DataFrame, source_files: DataFrame | None = None
) -> DataFrame:
    """Merge unprocessed `games` into the stored season statistics and return the changed rows.

    `source_files`, from `read_unprocessed_files`, are recorded in the ledger as processed.
    """
    min_id, max_id = games.agg(F.min("game_id"), F.max("game_id")).first()
    processed_ids = _read_ledger(table, "games").filter(
        col("game_id").between(min_id, max_id)
    )
    new_games = (
        games
        if processed_ids.isEmpty()
        else materialize(games.join(processed_ids, "game_id", "left_anti"))
    )

    mark = dict.fromkeys(LEDGER_SCHEMAS, []) | (table.mark or {})
    for entry_type, entry_df in {
        "games": new_games.select("game_id"),
        "files": source_files,
    }.items():
        if entry_df is not None and not entry_df.isEmpty():
            mark[entry_type] = [
                *mark[entry_type],
                f"{entry_type}-{uuid.uuid4().hex[:12]}",
            ]
            entry_df.write.parquet(f"{table.path}/ledger/{mark[entry_type][-1]}")

    totals = compute_season_totals(new_games).withColumn("n_new", col("n_games"))
    if table.exists:
        totals = merge_totals(
            table.read_around(new_games).withColumn("n_new", lit(0)), totals
        )
    return table.upsert(add_season_ratios(add_season_means(totals)), mark)


def _read_ledger(table: StoredTable, entry_type: str) -> DataFrame:
    entry_paths = [
        f"{table.path}/ledger/{entry}"
        for entry in (table.mark or {}).get(entry_type, [])
    ]
    return table.spark.read.schema(LEDGER_SCHEMAS[entry_type]).parquet(*entry_paths)
