"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from courtcast.operators.skew import top_n_per_group, anti_join
from courtcast.sources import files
from courtcast.sources.league import list_seasons

log = logging.getLogger(__name__)

# Maps each partition to the parts that contain its rows, oldest first.
Partitions = dict[str, list[str]]


class StoredTable:
    """A versioned, merge-on-read table stored as immutable Parquet directories (parts).

    Each commit writes a new part and then a numbered JSON manifest listing the active parts. If a job fails before
    writing the manifest, readers still see the previous version. An upsert writes only its own rows, which supersede
    older rows with the same `key`. The key is fixed by the first write, and its columns must not contain nulls.
    Concurrent writers are not supported.

    A table whose key includes `season` is partitioned by season; any other has a single partition. Reads and writes
    touch only the relevant partitions, and a partition is compacted once it has more than `max_changes` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        max_changes: int = 16,
    ):
        manifest_path = files.get_last_entry(spark, f"{path}/versions")
        self._version = (
            files.read_json(spark, manifest_path)
            if manifest_path
            else {"number": 0, "slices": {}, "mark": None}
        )
        self.spark = spark
        self.path = path
        self.max_changes = max_changes
        self.key = self._version["key"] if manifest_path else list(key)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._version["number"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def mark(self) -> Any:
        """The writer's progress marker. It is committed with the data, so a restarted job can skip completed work."""
        return self._version["mark"]

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self._version["schema"]).names

    def read(self, seasons: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `seasons`. Later commits do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been stored in {self.path}")
        if seasons is None:
            return self._merged(self._version["slices"])
        if "season" not in self.key:
            raise ValueError(
                "Only a table whose key includes the season can be read by season"
            )
        requested = {f"slice={season}" for season in seasons}
        return self._merged(
            {
                name: parts
                for name, parts in self._version["slices"].items()
                if name in requested
            }
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current snapshot of the partitions that the rows of `df` belong to."""
        return self.read(list_seasons(df) if "season" in self.key else None)

    def replace(self, df: DataFrame, mark: Any = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._commit({}, df, mark)

    def append(self, df: DataFrame, mark: Any = None) -> DataFrame:
        """Append `df` to a table without a key and return the written rows."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends")
        return self._commit(self._version["slices"], df, mark)

    def upsert(self, df: DataFrame, mark: Any = None) -> DataFrame:
        """Upsert `df` (one row per key), replacing all stored rows with matching keys, and return the written rows."""
        if not self.key:
            raise ValueError("An upsert needs a table with a key")
        written_df = self._commit(self._version["slices"], df, mark)
        partitions = self._version["slices"]
        if to_compact := {
            name: parts
            for name, parts in partitions.items()
            if len(parts[1:]) > self.max_changes
        }:
            retained_partitions = {
                name: parts
                for name, parts in partitions.items()
                if name not in to_compact
            }
            self._commit(retained_partitions, self._merged(to_compact), None)
        return written_df

    def unused_folders(self) -> list[str]:
        """List directories the current version does not reference. They can be deleted once no job is using the table."""
        return [
            f"{self.path}/parts/{part}/{name}"
            for part in files.list_names(self.spark, f"{self.path}/parts")
            for name in files.list_names(
                self.spark, f"{self.path}/parts/{part}", "slice=*"
            )
            if part not in self._version["slices"].get(name, [])
        ]

    def _commit(
        self, retained_partitions: Partitions, df: DataFrame, mark: Any
    ) -> DataFrame:
        """Write `df` as a new part and commit it. No version is created if neither data nor metadata changes."""
        next_version = self._version["number"] + 1
        partition_col = col("season") if "season" in self.key else lit("all")
        part, written = files.write_part(
            df, f"{self.path}/parts", f"{next_version:08d}", partition_col
        )
        manifest = {
            "number": next_version,
            "slices": retained_partitions
            | {name: [*retained_partitions.get(name, []), part] for name in written},
            "key": self.key,
            "mark": self.mark if mark is None else mark,
            "schema": df.schema.toNullable().jsonValue(),
        }
        if manifest != self._version | {"number": next_version}:
            files.write_json(
                self.spark, f"{self.path}/versions/{next_version:08d}.json", manifest
            )
            self._version = manifest
        return self._scan(dict.fromkeys(written, [part]))

    def _scan(self, partitions: Partitions) -> DataFrame:
        schema = StructType.fromJson(self._version["schema"])
        paths = [
            f"{self.path}/parts/{part}/{name}"
            for name, parts in partitions.items()
            for part in parts
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _merged(self, partitions: Partitions) -> DataFrame:
        """Merge on read, keeping each key's rows from its latest part. Partitions without upserts are only scanned."""
        to_merge = {
            name: parts
            for name, parts in partitions.items()
            if self.key and len(parts) > 1
        }
        base_only_df = self._scan(
            {name: parts for name, parts in partitions.items() if name not in to_merge}
        )
        if not to_merge:
            return base_only_df
        base_df = self._scan({name: parts[:1] for name, parts in to_merge.items()})
        updates_df = self._scan({name: parts[1:] for name, parts in to_merge.items()})
        unchanged_df = anti_join(base_df, updates_df.select(self.key))
        if max(map(len, to_merge.values())) > 2:
            # Part names start with the version number, so the file paths of newer rows sort later.
            with_path_df = updates_df.withColumn("_file", col("_metadata.file_path"))
            updates_df = top_n_per_group(with_path_df, self.key, [desc("_file")]).drop(
                "_file"
            )
        return base_only_df.unionByName(unchanged_df).unionByName(updates_df)


def report_rejected_rows(rejected_df: DataFrame, path: str, description: str) -> int:
    """Write a job's rejected rows to `path`, log a warning if there are any, and return their count."""
    n_rejected = (
        StoredTable(rejected_df.sparkSession, path).replace(rejected_df).count()
    )
    if n_rejected:
        log.warning("%s: %d, listed in %s", description, n_rejected, path)
    return n_rejected
