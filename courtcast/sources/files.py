"""Utilities for JSON metadata, file listings and partitioned writes on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 8
CODEC_SETTING = "spark.sql.parquet.compression.codec"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_last_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the last path in a directory by name, or None if the directory is missing or has no visible entries."""
    fs, pattern = _resolve_path(spark, f"{folder}/[^.]*")
    entries = fs.globStatus(pattern)
    return entries[len(entries) - 1].getPath().toString() if entries else None


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    fs, hadoop_path = _resolve_path(spark, f"{folder}/{pattern}")
    return [entry.getPath().getName() for entry in fs.globStatus(hadoop_path) or []]


def create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer for persistent Parquet output. Uses zstd for better compression unless a codec is configured."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(CODEC_SETTING, None) or "zstd"
    )


def write_part(
    rows: DataFrame, parent_dir: str, prefix: str, partition_col: Column
) -> tuple[str, list[str]]:
    """Write rows as partitioned Parquet to a new directory and return its name and the partition names.

    The new directory is deleted if there are no rows. Concurrent output file writers are enabled unless already
    configured, since Spark would otherwise sort all rows by the partition column and spill them to disk.
    """
    if rows.sparkSession.conf.get(OPEN_FILES_SETTING, None) is None:
        rows.sparkSession.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    part = f"{prefix}-{uuid.uuid4().hex[:8]}"
    writer = create_parquet_writer(rows.withColumn("slice", partition_col))
    writer.partitionBy("slice").parquet(f"{parent_dir}/{part}", mode="errorifexists")
    partitions = list_names(rows.sparkSession, f"{parent_dir}/{part}", "slice=*")
    if not partitions:
        fs, hadoop_path = _resolve_path(rows.sparkSession, f"{parent_dir}/{part}")
        fs.delete(hadoop_path, True)
    return part, partitions


def as_pattern(uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def head(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first `n_bytes` of a file, decompressing it if its extension indicates a codec."""
    fs, hadoop_path = _resolve_path(spark, unquote(uri))
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON file atomically. Never overwrites an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was already written")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
