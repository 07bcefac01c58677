"""Scoring margins adjusted for strength of schedule.

The ratings solve one equation per season and team,

    (n_games + 1) * rating - sum of the opponents' ratings = sum of margins.

The system matrix is a graph Laplacian plus the identity, so it is symmetric positive definite. The conjugate gradient
method converges in a fraction of the iterations that repeated averaging needs. The Chronopoulos and Gear (1989)
variant is used because it needs only one pass over the schedule and one global reduction per iteration.

Teams and their appearances are each partitioned into blocks once. An iteration shuffles only arrays of values between
them: one gap (rating error) per team to the schedule blocks, and one partial sum per block and opponent back.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.kernels import schedule as kernel
from courtcast.kernels.schedule import SIDES, Block, Messages
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.records import unpivot_team_games
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.workspace import materialize, get_shared_dir

# Block size bounds: the fewest games that justify a separate block, and the most that one task holds in memory.
MIN_BLOCK_GAMES = 10_000
MAX_BLOCK_GAMES = 1_500_000

STEPS_PER_CHECKPOINT = 10


def compute_schedule_adjusted_margin(
    games: DataFrame, tolerance: float = 0.005, max_steps: int = 500
) -> DataFrame:
    """Solve `rating = sum(margin + opponent's rating) / (n_games + 1)` to within `tolerance` for every team.

    Games of a team against itself are ignored. Raises RuntimeError if the ratings do not converge within `max_steps`.
    """
    spark, n_games = games.sparkSession, games.count()
    get_shared_dir(spark)
    parallelism = min(spark.sparkContext.defaultParallelism, n_games // MIN_BLOCK_GAMES)
    n_blocks = max(2, parallelism, math.ceil(n_games / MAX_BLOCK_GAMES))
    partition_ids = {
        f"{side}_home": expr(f"pmod(hash(season, {side}), {n_blocks})")
        for side in SIDES
    }

    team_games = unpivot_team_games(
        games.where("w_team != l_team AND season IS NOT NULL")
    )
    totals = aggregate_by_team(
        team_games,
        "count(*) AS n_games",
        "avg(points - opp_points) AS avg_margin",
        "double(sum(points - opp_points)) AS residual",
    )
    partitioned_totals = totals.repartitionById(
        n_blocks, partition_ids["team_id_home"]
    ).sortWithinPartitions(TEAM_SEASON_KEY)
    # Range partitioning balances appearances across blocks, so a team with very many games spans several blocks.
    appearances = (
        team_games.select("season", *SIDES)
        .repartitionByRange(n_blocks, "season", *SIDES)
        .withColumns(partition_ids)
    )

    with ExitStack() as cleanup:

        def persist_scoped(blocks: RDD) -> RDD:
            cleanup.callback(blocks.unpersist)
            return blocks.persist(StorageLevel.MEMORY_AND_DISK)

        teams = _blocks(partitioned_totals, n_blocks)
        indexed = _blocks(appearances, n_blocks, kernel.index_appearances)
        schedule = persist_scoped(
            indexed.mapValues(lambda block: {side: block[side] for side in SIDES})
        )
        routing = persist_scoped(
            _map_blocks(
                kernel.locate_teams,
                teams,
                _shuffle_messages(kernel.introduce_teams, indexed),
            )
        )

        state, coefficients, previous_norm_sq, alpha = teams, (0.0, 0.0), math.inf, 1.0
        for iteration in range(1, max_steps + 1):
            sums = _shuffle_messages(
                kernel.send_sums,
                schedule,
                _shuffle_messages(
                    partial(kernel.send_gaps, *coefficients), state, routing
                ),
            )
            previous_state, state = state, persist_scoped(
                _map_blocks(
                    partial(kernel.take_step, *coefficients), state, routing, sums
                )
            )
            if iteration % STEPS_PER_CHECKPOINT == 0:
                state.checkpoint()
            errors, block_norms_sq, curvatures = np.reshape(
                state.values().map(kernel.progress).collect(), (-1, 3)
            ).T
            previous_state.unpersist()
            if errors.max(initial=0) <= tolerance:
                return materialize(_blocks_to_ratings(totals, teams, state))
            # Conjugate gradient coefficients: beta weights the previous search direction, and alpha is the step size.
            norm_sq = block_norms_sq.sum()
            beta = norm_sq / previous_norm_sq
            alpha = norm_sq / (curvatures.sum() - beta * norm_sq / alpha)
            coefficients, previous_norm_sq = (beta, alpha), norm_sq
    raise RuntimeError(
        f"The ratings did not settle to {tolerance} within {max_steps} steps"
    )


def _blocks(
    rows: DataFrame, n_blocks: int, preprocess: Callable[[Block], Block] = dict
) -> RDD:
    """Convert each non-empty partition to a (partition id, block) pair by applying `preprocess` to its column arrays."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            block = preprocess(
                {name: table[name].to_numpy() for name in table.schema.names}
            )
            yield pa.record_batch(
                {"value": [pickle.dumps((TaskContext.get().partitionId(), block))]}
            )

    return (
        rows.mapInArrow(serialize_partition, "value binary")
        .rdd.map(lambda row: pickle.loads(row.value))
        .partitionBy(n_blocks, int)
    )


def _map_blocks(func: Callable[[int, Block], Iterator], *rdds: RDD) -> RDD:
    """Merge each block's entries across `rdds` and apply `func`. The RDDs are co-partitioned, so no shuffle is needed."""

    def process_partition(block_id: int, records: Messages) -> Iterator:
        if block := {
            name: value for _, entries in records for name, value in entries.items()
        }:
            yield from func(block_id, block)

    return reduce(RDD.union, rdds).mapPartitionsWithIndex(
        process_partition, preservesPartitioning=True
    )


def _shuffle_messages(func: Callable[[int, Block], Messages], *rdds: RDD) -> RDD:
    """Apply `func` to each block and shuffle the resulting messages to their destination blocks."""
    # The messages have new keys, so a plain map is needed to make Spark drop the stale partitioner.
    return (
        _map_blocks(func, *rdds).map(tuple).partitionBy(rdds[0].getNumPartitions(), int)
    )


def _blocks_to_ratings(totals: DataFrame, teams: RDD, state: RDD) -> DataFrame:
    """Convert the blocks back to a DataFrame of ratings. A team with no known margin gets a null rating."""
    schema = totals.withColumnRenamed("residual", "rating").schema
    column_names = schema.names

    def serialize_block(block_id: int, block: Block) -> Iterator[tuple[bytes]]:
        block["rating"] = np.where(np.isnan(block["residual"]), np.nan, block["rating"])
        yield (
            pickle.dumps(
                pa.record_batch(
                    {
                        name: pa.array(block[name], from_pandas=True)
                        for name in column_names
                    }
                )
            ),
        )

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pickle.loads(cell.as_buffer())
            for batch in batches
            for cell in batch["value"]
        )

    serialized_df = totals.sparkSession.createDataFrame(
        _map_blocks(serialize_block, teams, state), "value binary"
    )
    return serialized_df.mapInArrow(deserialize_batches, schema)
