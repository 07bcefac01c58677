import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from courtcast.models import shards as shards_module
from courtcast.models.array_model import predict_column
from courtcast.models.shards import (
    MAX_SHARD_ROWS,
    Shards,
    deterministic_shard_count,
    shard_count,
)


def samples(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id AS game_id", "1 AS target", "array(array(id, 1), array(2, 3)) AS x"
    )


def test_shard_size_does_not_exceed_max_rows(spark):
    for n_rows in (0, 10**3, 10**9, 10**12):
        assert (
            n_rows / min(shard_count(spark, n_rows), deterministic_shard_count(n_rows))
            <= MAX_SHARD_ROWS
        )


def test_shard_count_uses_configured_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "300"})
    assert shard_count(spark, 5_000_000) == 300


def test_tree_aggregation_sums_all_rows_across_blocks(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    monkeypatch.setattr(shards_module, "MAX_SUMS_PER_TASK", 2)
    with Shards(samples(spark, 20_000), ["x"], 5) as shards:
        (total,) = shards.sum_blocks(lambda block: [block["x"].sum(axis=0)])
    assert total.tolist() == [[199_990_000, 20_000], [40_000, 60_000]]


def test_derived_shards_are_recomputed_after_cache_eviction(spark):
    with Shards(samples(spark, 1), ["x"], 2) as shards:
        shards.derive(lambda block: {"x": block["x"] * 10})
        spark.catalog.clearCache()
        assert shards.sum_blocks(lambda block: [block["x"].sum()]) == [60]


def test_predictions_preserve_row_alignment_and_nulls(spark):
    df = (
        samples(spark, 5)
        .withColumn("x", expr("if(game_id IN (0, 3), NULL, x)"))
        .coalesce(2)
    )
    predictions_df = df.select(
        "game_id", predict_column(lambda x: x.sum(axis=(1, 2)).astype(np.float64), "x")
    )
    assert dict(predictions_df.collect()) == {0: None, 1: 7, 2: 8, 3: None, 4: 10}


@pytest.mark.parametrize("n_tasks", [1, 3, 7])
def test_shard_contents_and_order_are_independent_of_task_count(
    spark, configure, n_tasks
):
    def get_first_game_id_and_size(shard_id, blocks):
        game_ids = np.concatenate([block["game_id"] for block in blocks])
        return [np.outer(np.arange(7) == shard_id, [game_ids[0], len(game_ids)])]

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    sharded_df = shards_module.shuffle_into_shards(samples(spark, 2_000), 7).select(
        spark_partition_id().alias("shard"), "game_id"
    )
    expected = sharded_df.toPandas().groupby("shard").game_id.agg(["first", "size"])
    with Shards(samples(spark, 2_000), ["game_id"], 7, n_tasks=n_tasks) as shards:
        np.testing.assert_array_equal(
            shards.sum_shards(get_first_game_id_and_size)[0], expected
        )


def test_task_count_is_one_per_core_until_row_limit_is_exceeded(spark):
    n_cores = spark.sparkContext.defaultParallelism
    max_task_rows = shards_module.MAX_TASK_ROWS
    assert shards_module.task_count(spark, 10_000, n_cores * max_task_rows) == n_cores
    assert (
        shards_module.task_count(spark, 10_000, n_cores * max_task_rows + 1)
        == 2 * n_cores
    )
