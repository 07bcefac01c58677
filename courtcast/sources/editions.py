"""Atomically published multi-table snapshots. Each snapshot is a new input folder for downstream jobs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtcast.session import run_together
from courtcast.sources import files
from courtcast.sources.league import table_path


def publish_snapshot(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> str:
    """Write the tables to a new snapshot folder and return its path. It becomes current only after all writes succeed."""
    version = len(files.list_names(spark, f"{folder}/published", "[0-9]*.json")) + 1
    snapshot_name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
    snapshot_dir = f"{folder}/{snapshot_name}"
    write_jobs = {
        table_name: partial(df.write.parquet, table_path(snapshot_dir, table_name))
        for table_name, df in tables.items()
    }
    run_together(spark, write_jobs)
    files.write_json(spark, f"{folder}/published/{version:08d}.json", snapshot_name)
    return snapshot_dir


def get_current_snapshot(spark: SparkSession, folder: str) -> str:
    """Return the path of the most recently published snapshot."""
    latest_commit_path = files.get_last_entry(spark, f"{folder}/published")
    if latest_commit_path is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return f"{folder}/{files.read_json(spark, latest_commit_path)}"
