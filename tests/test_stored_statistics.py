import pytest

from courtcast.operators import sequences
from courtcast.operators.scaling import Scaler
from courtcast.plans import training, training_sql
from tests.compare import assert_matches_sql


def test_tabular_training_set_saves_scaler(spark, odd_dir, tmp_path):
    training.tabular_training_set(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        Scaler.load(spark, str(tmp_path)).to_frame(spark),
        training_sql.FEATURE_SCALER_FIT_SQL,
        odd_dir,
    )


def test_sequence_inference_reuses_saved_training_scaler(
    spark, odd_dir, tmp_path, monkeypatch
):
    training.sequence_training_set(spark, odd_dir, str(tmp_path))
    monkeypatch.setattr(
        sequences, "fit_channel_scaler", lambda samples: pytest.fail("fitted again")
    )
    scaled_df = training.inference_sequences(spark, odd_dir, str(tmp_path))
    assert_matches_sql(scaled_df, training_sql.INFERENCE_SEQUENCES_SQL, odd_dir)
