"""Checkpoint and output directories on shared storage that survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from courtcast.session import is_local_mode
from courtcast.sources import files

log = logging.getLogger(__name__)

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="courtcast-")
    if not f"{sc.getCheckpointDir()}/".startswith(
        f"{files.qualify_path(spark, shared_dir)}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_state_dir(spark: SparkSession, job_name: str, path: str | None = None) -> str:
    """Return the state directory of a resumable job, generating a new path unless `path` is given."""
    path = path or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    log.info("%s stores its results in %s", job_name, path)
    return path


def output_dir(spark: SparkSession, job_name: str, path: str | None = None) -> str:
    """Return the output directory for a fresh run. Fails fast rather than overwriting existing results."""
    if path and files.get_last_entry(spark, path):
        raise FileExistsError(f"{path} is not empty; give {job_name} a new folder")
    return get_state_dir(spark, job_name, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
