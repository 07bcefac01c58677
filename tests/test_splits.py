import math

import numpy as np
import pytest

from courtcast.defaults import FEATURES
from courtcast.operators import splits
from courtcast.operators.matchups import SAMPLE_COLUMNS, SAMPLE_KEY
from courtcast.plans import training
from courtcast.plans.training_sql import TABULAR_TRAINING_SET_SQL
from tests.compare import assert_same_rows, assert_same_table, connect


def samples(spark, n_games):
    return spark.range(n_games).selectExpr(
        "id * 1000003 AS game_id", "explode(array(0, 1)) AS target"
    )


def test_shuffled_positions_are_a_random_permutation(spark, medium_dir):
    df = training.shuffled_matchups(spark, medium_dir).toPandas()
    n_rows = len(df)
    assert sorted(df.shuffle_pos) == list(range(n_rows))
    assert abs(df.shuffle_pos.corr(df.target)) < 6 / math.sqrt(n_rows)
    assert abs(df.shuffle_pos.corr(df.game_id.rank())) < 6 / math.sqrt(n_rows)
    assert (df.groupby("game_id").shuffle_pos.agg(np.ptp) == 1).sum() <= 20


@pytest.mark.parametrize(
    "operator", [splits.shuffle_positions, splits.exact_holdout, splits.holdout_split]
)
def test_result_depends_on_seed_but_not_row_order_or_partitioning(
    spark, configure, operator
):
    df = samples(spark, 500)
    expected = operator(df, SAMPLE_KEY).toArrow()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_table(
        operator(
            df.orderBy("game_id", ascending=False).repartition(5), SAMPLE_KEY
        ).toArrow(),
        expected,
    )
    assert (
        operator(df, SAMPLE_KEY, seed=1).exceptAll(operator(df, SAMPLE_KEY)).count()
        > 100
    )


def test_shuffled_row_order_matches_shuffle_positions(spark):
    positions_df = splits.shuffle_positions(samples(spark, 200), SAMPLE_KEY)
    assert [
        row.shuffle_pos
        for row in splits.shuffle_rows(positions_df, SAMPLE_KEY).collect()
    ] == list(range(400))


@pytest.mark.parametrize("n_games", [0, 1, 15, 333])
def test_exact_holdout_size_is_twenty_percent_rounded_up(spark, n_games):
    rows = splits.exact_holdout(samples(spark, n_games), SAMPLE_KEY).collect()
    assert (len(rows), sum(row.is_val for row in rows)) == (
        2 * n_games,
        -(-2 * n_games // 5),
    )


def test_split_assignment_is_stable_when_games_are_added(spark):
    small_df, large_df = (splits.holdout_split(samples(spark, n)) for n in (100, 1_000))
    assert_same_rows(large_df.join(small_df, "game_id", "left_semi"), small_df)


def test_row_holdout_split_covers_all_samples(spark, odd_dir):
    actual = training.holdout_split(spark, odd_dir).toArrow()
    expected = connect(odd_dir).sql(TABULAR_TRAINING_SET_SQL).to_arrow_table()
    assert_same_table(actual.select(SAMPLE_COLUMNS), expected.select(SAMPLE_COLUMNS))
    split_df = actual.to_pandas()
    assert split_df.is_val.sum() == math.ceil(len(split_df) / 5)
    for _, group_df in [*split_df.groupby("season"), *split_df.groupby("target")]:
        assert (
            abs(group_df.is_val.sum() - len(group_df) / 5)
            <= 3 * math.sqrt(len(group_df)) + 1
        )


def test_game_holdout_fits_scaler_on_training_split_only(spark, odd_dir):
    split_df = (
        training.game_holdout_split(spark, odd_dir)
        .toPandas()
        .set_index(SAMPLE_KEY)
        .sort_index()
    )
    raw_df = (
        connect(odd_dir)
        .sql(TABULAR_TRAINING_SET_SQL)
        .df()
        .set_index(SAMPLE_KEY)
        .sort_index()
    )
    assert split_df.index.equals(raw_df.index)
    assert split_df.groupby("game_id").is_val.nunique().max() == 1
    assert split_df.is_val.mean() == pytest.approx(0.2, abs=0.07)
    for name in FEATURES:
        differences = raw_df[f"{name}_diff"]
        np.testing.assert_allclose(
            split_df[f"{name}_z"],
            differences / differences[~split_df.is_val].std(ddof=0),
            atol=1e-9,
        )
