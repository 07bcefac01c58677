from dataclasses import replace

import numpy as np
import pytest
from courtcast.models import catalog
from courtcast.operators import fields, sequences
from courtcast.sources.league import League
from tests.compare import assert_same_rows


def test_loaded_model_scores_with_its_training_sequence_length(
    spark, odd_dir, odd_sets, tmp_path
):
    league = League.from_parquet(spark, odd_dir)
    training_sets = catalog.build_training_sets(league, catalog.ALL_MODELS, n_games=10)
    catalog.train_models(
        training_sets, ["sequence"], {"sequence": {"epochs": 1}}, str(tmp_path)
    )
    loaded_models = catalog.load_models(spark, str(tmp_path), ["sequence"])
    field_df = fields.build_tournament_field(league.tourney_seeds)
    pairs_df = catalog.score_field(
        loaded_models, catalog.build_scoring_inputs(league, loaded_models), field_df
    )
    joined_df = (
        catalog.score_samples(loaded_models, training_sets)
        .toPandas()
        .merge(pairs_df.toPandas(), on=["season", "team_a", "team_b"])
    )

    assert_same_rows(
        training_sets["sequence"].samples.drop("is_val"),
        sequences.build_matchup_sequences(league, 10),
    )
    assert loaded_models["sequence"].length == 10 and len(joined_df) > 50
    np.testing.assert_allclose(joined_df.p_x, joined_df.p_y)
    with pytest.raises(
        Exception, match="trained on 10 games cannot score sequences of 15"
    ):
        catalog.score_samples(loaded_models, odd_sets).collect()
