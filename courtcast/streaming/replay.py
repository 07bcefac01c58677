"""Replay input tables as streams and run streaming queries until all available input is processed."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtcast.sources import files
from courtcast.sources.league import read_table, table_path
from courtcast.sources.schemas import SCHEMAS

BACKLOG_BATCHES = 3
CHUNKS_PER_BATCH = 4
MAX_FILES_PER_BATCH = 10_000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    work_dir: str,
    n_batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read a table as a stream with its declared schema, spreading the backlog over several micro-batches.

    A directory is streamed in place, so files added later are picked up. A single file cannot span micro-batches,
    so it is split once into chunk files under `work_dir`.
    """
    source_path = table_path(data_dir, table)
    if files.is_file(spark, source_path):
        source_path = _ensure_chunk_files(
            read_table(spark, data_dir, table), work_dir, n_batches * CHUNKS_PER_BATCH
        )
    n_files = len(spark.read.schema(SCHEMAS[table]).parquet(source_path).inputFiles())
    files_per_batch = min(max(1, math.ceil(n_files / n_batches)), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def _ensure_chunk_files(df: DataFrame, work_dir: str, n_chunks: int) -> str:
    """Return a directory with `df` split into about `n_chunks` files. It is recorded only after the write completes."""
    spark = df.sparkSession
    manifest_path = f"{work_dir}/pieces.json"
    if not files.exists(spark, manifest_path):
        dir_name = f"pieces-{uuid.uuid4().hex[:8]}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_chunks)).parquet(
            f"{work_dir}/{dir_name}"
        )
        files.write_json(spark, manifest_path, dir_name)
    return f"{work_dir}/{files.read_json(spark, manifest_path)}"


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call `process_batch` with each micro-batch's updated rows and batch ID until all available input is processed.

    An interrupted query resumes from its checkpoint and replays the unfinished batch, so `process_batch` must be
    idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
