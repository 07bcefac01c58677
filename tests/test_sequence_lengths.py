import pytest

from courtcast.models import catalog
from courtcast.operators import sequences
from courtcast.plans import modelling
from courtcast.sources.stored_table import StoredTable
from tests.compare import assert_stopped_early, get_physical_plan


def test_search_trains_saves_and_scores_a_model_per_sequence_length(
    spark, odd_dir, odd_sets, tmp_path
):
    epochs_df = modelling.sequence_length_search(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    best_epochs_df = epochs_df[epochs_df.is_best].set_index("n_games")

    assert (
        list(best_epochs_df.index) == [10, 15, 20]
        and best_epochs_df.margin_sd.nunique() == 3
    )
    assert best_epochs_df.margin_sd[15] == pytest.approx(
        odd_sets["sequence"].scaler["margin"].sd
    )
    assert set(epochs_df.n_samples) == {odd_sets["sequence"].samples.count()}
    assert epochs_df.reloaded_loss.notna().equals(epochs_df.is_best)
    for length, curve_df in epochs_df.groupby("n_games"):
        assert list(curve_df.epoch) == list(range(1, len(curve_df) + 1))
        assert_stopped_early(list(curve_df.val_loss), patience=5, limit=30)
        assert best_epochs_df.reloaded_loss[length] == pytest.approx(
            curve_df.val_loss.min(), abs=1e-5
        )
        assert (
            catalog.load_models(spark, f"{tmp_path}/models/{length}", ["sequence"])[
                "sequence"
            ].length
            == length
        )
    (best_length_row,) = StoredTable(spark, f"{tmp_path}/best_length").read().collect()
    assert best_length_row.n_games == best_epochs_df.val_loss.idxmin()


def test_get_latest_games_uses_single_shuffle_without_aggregation(spark):
    margins_df = spark.range(12).selectExpr(
        "2026 AS season",
        "CASE WHEN id < 9 THEN 1 WHEN id < 11 THEN 2 END AS team_id",
        "id DIV 2 AS day_num",
        "1 - id % 2 AS lost",
        "id AS game_id",
        "id AS margin",
        "60 AS points",
    )
    latest_df = sequences.get_latest_games(margins_df, 3)
    plan = get_physical_plan(latest_df)

    assert (
        "Aggregate" not in plan
        and plan.count("Exchange") == 1
        and plan.count("Sort [") == 2
    )
    assert dict(latest_df.select("team_id", "latest.margin").collect()) == {
        1: [7, 6, 8],
        2: [9, 10],
    }
