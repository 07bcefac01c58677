"""Deterministic shuffles and holdout splits. They depend only on row keys, not on partitioning or storage order."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, floor, row_number

from courtcast.defaults import HOLDOUT_FRACTION, RANDOM_SEED
from courtcast.functions.draws import random_key, uniform
from courtcast.session import get_shuffle_partitions, create_small_df


def shuffle_rows(
    rows: DataFrame, key: Sequence[str], seed: int = RANDOM_SEED
) -> DataFrame:
    """Sort rows into the same random order that `shuffle_positions` uses."""
    return rows.orderBy(uniform(random_key("shuffle", seed, *key)), *key)


def shuffle_positions(
    rows: DataFrame, key: Sequence[str], seed: int = RANDOM_SEED
) -> DataFrame:
    """Add `shuffle_pos`, which numbers the rows 0 to n - 1 in a random order. `key` must be unique."""
    return _add_row_numbers(rows, key, seed)[0]


def exact_holdout(
    rows: DataFrame,
    key: Sequence[str],
    share: float = HOLDOUT_FRACTION,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Add `is_val`, true for exactly the fraction `share` of the rows (rounded up), sampled at row level."""
    numbered, n_rows = _add_row_numbers(rows, key, seed)
    n_held_out = math.ceil(n_rows * Fraction(str(share)))
    return numbered.withColumn("is_val", col("shuffle_pos") < n_held_out).drop(
        "shuffle_pos"
    )


def holdout_split(
    rows: DataFrame,
    key: Sequence[str] = ("game_id",),
    share: float = HOLDOUT_FRACTION,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Add `is_val`, sampled once per key. A game and its mirror stay in the same split, even as games are added."""
    return rows.withColumn("is_val", uniform(random_key("holdout", seed, *key)) < share)


def _add_row_numbers(
    rows: DataFrame, key: Sequence[str], seed: int
) -> tuple[DataFrame, int]:
    """Assign global row numbers without a single-partition sort. Return the numbered rows and the row count.

    The random keys are bucketed into equal-width ranges. Each bucket is numbered independently and offset by the
    total size of the preceding buckets. There are eight buckets per shuffle partition, regardless of row count.
    """
    spark = rows.sparkSession
    shuffle_key = random_key("shuffle", seed, *key)
    bucketed = rows.withColumn(
        "_range", floor(uniform(shuffle_key) * (8 * get_shuffle_partitions(spark)))
    )
    bucket_sizes = dict(sorted(bucketed.groupBy("_range").count().collect()))
    offsets = create_small_df(
        spark,
        zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0)),
        "_range bigint, _start bigint",
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(uniform(shuffle_key), *key)
    )
    numbered = bucketed.join(broadcast(offsets), "_range").withColumn(
        "shuffle_pos", col("_start") + bucket_row_number - 1
    )
    return numbered.select(*rows.columns, "shuffle_pos"), sum(bucket_sizes.values())
