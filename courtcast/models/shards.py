"""Sharded training data for iterative algorithms.

All learners follow the same pattern: Spark partitions the samples into shards, each task reduces its shard to a few
fixed-size arrays of partial sums, and the partial sums are combined. Samples never leave the executors.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise, starmap
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import BinaryType, StructType

from courtcast.defaults import RANDOM_SEED
from courtcast.functions.draws import random_key
from courtcast.kernels import sum_partials, to_numpy
from courtcast.operators.matchups import SAMPLE_KEY
from courtcast.session import get_shuffle_partitions
from courtcast.sources.workspace import materialize

# A `shard` ID plus arrays built from a few Arrow batches of that shard's rows, initially one array per column.
Block = dict[str, Any]

MAX_SHARD_ROWS = 500_000
MAX_SUMS_PER_TASK = 32
MAX_TASK_ROWS = 4_000_000
BATCHES_PER_BLOCK = 4

# Number of samples needed to justify a separate task, for low and high per-sample compute cost.
LIGHT_WORK_ROWS_PER_SHARD = 5_000
HEAVY_WORK_ROWS_PER_SHARD = 800

VALUE_SCHEMA = StructType().add("value", BinaryType())

# Blocks are already serialized. Other storage levels would compress them and decompress them on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def shard_count(
    spark: SparkSession, n_rows: int, grain: int = LIGHT_WORK_ROWS_PER_SHARD
) -> int:
    """Return a shard count for computations whose result does not depend on the sharding.

    Targets the session's shuffle partition count when there are enough rows to keep that many tasks busy.
    """
    return max(
        2,
        min(get_shuffle_partitions(spark), math.ceil(n_rows / grain)),
        math.ceil(n_rows / MAX_SHARD_ROWS),
    )


def deterministic_shard_count(n_rows: int) -> int:
    """Return a cluster-independent shard count for learners that sample randomly within each shard.

    Shard count and size both grow with the square root of the row count until shards reach `MAX_SHARD_ROWS`.
    """
    return max(
        2,
        math.ceil(math.sqrt(n_rows / HEAVY_WORK_ROWS_PER_SHARD)),
        math.ceil(n_rows / MAX_SHARD_ROWS),
    )


def task_count(spark: SparkSession, n_shards: int, n_rows: int) -> int:
    """Return the task count for iterative jobs.

    Uses the fewest waves of one task per core that fit the rows, because each wave has a fixed overhead.
    """
    n_cores = spark.sparkContext.defaultParallelism
    return min(
        n_shards, n_cores * max(1, math.ceil(n_rows / (n_cores * MAX_TASK_ROWS)))
    )


def shuffle_into_shards(
    samples: DataFrame, n_shards: int, seed: int = RANDOM_SEED
) -> DataFrame:
    """Repartition samples evenly across shards in a reproducible random order."""
    shuffle_key = random_key("shard", seed, *SAMPLE_KEY)
    return samples.repartition(n_shards, shuffle_key).sortWithinPartitions(
        shuffle_key, *SAMPLE_KEY
    )


class PrepickledFunction:
    """A task function serialized once, to avoid re-pickling it and its dependencies on every pass."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        """Unpickle as the wrapped function, so tasks receive it directly."""
        return pickle.loads, (self._pickled,)


class Shards:
    """Sample columns stored as blocks of NumPy arrays, checkpointed to survive executor loss and cached for speed.

    Blocks are transformed by `prepare` and materialized once. Use as a context manager to unpersist the cache on exit.
    Each task streams its blocks, processing shards sequentially if there are fewer tasks than shards. Blocks are kept
    in an RDD because query planning for each of thousands of passes would take longer than the passes themselves.
    """

    def __init__(
        self,
        samples: DataFrame,
        columns: Sequence[Column | str],
        n_shards: int,
        seed: int = RANDOM_SEED,
        prepare: Callable[[Block], Block] = dict,
        n_tasks: int | None = None,
        batches_per_block: int = BATCHES_PER_BLOCK,
    ):
        def split_by_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offsets = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
                yield from (
                    batch[start:end] for start, end in pairwise([*offsets, len(batch)])
                )

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_batches in groupby(
                split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
            ):
                for block_batches in batched(shard_batches, batches_per_block):
                    rows = pa.concat_batches(block_batches).drop_columns("shard")
                    block = prepare(
                        {name: to_numpy(rows[name]) for name in rows.schema.names}
                    ) | {"shard": shard_id}
                    yield pa.record_batch(
                        {"value": [pickle.dumps(block, pickle.HIGHEST_PROTOCOL)]}
                    )

        shuffle_key = random_key("shard", seed, *SAMPLE_KEY)
        sharded_df = (
            samples.withColumn("shard", pmod(F.hash(shuffle_key), lit(n_shards)))
            .repartitionById(n_tasks or n_shards, "shard")
            .sortWithinPartitions("shard", shuffle_key, *SAMPLE_KEY)
        )
        materialized_df = materialize(
            sharded_df.select("shard", *columns).mapInArrow(
                serialize_blocks, VALUE_SCHEMA
            )
        )
        self._written = materialized_df.rdd
        self._blocks = self._written.map(lambda row: pickle.loads(row.value)).persist(
            CACHE_LEVEL
        )

    def __enter__(self) -> Shards:
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self._blocks.unpersist()

    def derive(self, transform: Callable[[Block], Block]) -> None:
        """Apply `transform` to each checkpointed block for later passes. Results are only cached and recomputed if lost."""
        self._blocks.unpersist()
        transformed_rdd = self._written.map(
            lambda row: transform(pickle.loads(row.value))
        )
        self._blocks = transformed_rdd.persist(CACHE_LEVEL)

    def sum_blocks(
        self, aggregate: Callable[[Block], list[np.ndarray]]
    ) -> list[np.ndarray]:
        """Apply `aggregate` to each block and sum the resulting arrays in a single pass."""
        return self._sum_tasks(lambda blocks: sum_partials(map(aggregate, blocks)))

    def sum_shards(
        self, aggregate: Callable[[int, Iterator[Block]], list[np.ndarray]]
    ) -> list[np.ndarray]:
        """Apply `aggregate` to each shard's ID and blocks, and sum the resulting arrays in a single pass."""
        return self._sum_tasks(
            lambda blocks: sum_partials(
                starmap(aggregate, groupby(blocks, itemgetter("shard")))
            )
        )

    def _sum_tasks(
        self, aggregate: Callable[[Iterator[Block]], list[np.ndarray]]
    ) -> list[np.ndarray]:
        """Tree-reduce the per-partition sums in a fixed order, because floating-point addition is not associative."""

        def aggregate_partition(
            partition_id: int, blocks: Iterator[Block]
        ) -> list[tuple[int, list[np.ndarray]]]:
            # Workers run GC after every task, and scanning library objects takes longer than a small pass.
            if not gc.get_freeze_count():
                gc.freeze()
            return [(partition_id, aggregate(blocks))]

        def sum_in_order(
            indexed_partials: Iterable[tuple[int, list[np.ndarray]]],
        ) -> list[np.ndarray]:
            return sum_partials(
                partial for _, partial in sorted(indexed_partials, key=itemgetter(0))
            )

        partials = self._blocks.mapPartitionsWithIndex(aggregate_partition)
        fan_in = MAX_SUMS_PER_TASK
        while (n_partitions := partials.getNumPartitions()) > fan_in:
            partials = partials.groupBy(
                lambda item: item[0] // fan_in, math.ceil(n_partitions / fan_in), int
            ).mapValues(sum_in_order)
        return sum_in_order(partials.collect())
