"""Check that every job using the tree models scores in batches rather than one pair at a time."""

import pytest
from pyspark.sql.functions import spark_partition_id

from courtcast.models import catalog
from courtcast.operators import fields
from courtcast.sources.league import League
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def models(odd_sets):
    options = {
        "forest": {"n_trees": 3},
        "boosted": {"rounds": 1},
        "sequence": {"epochs": 1},
    }
    return catalog.train_models(odd_sets, catalog.ALL_MODELS, options)


@pytest.fixture(scope="module")
def league(spark, odd_dir):
    return League.from_parquet(spark, odd_dir)


@pytest.fixture(scope="module")
def teams(league):
    return catalog.build_team_inputs(league, catalog.ALL_MODELS)


def test_forest_builds_and_scores_bracket_in_same_task(models, league, teams):
    forest = {"forest": models["forest"]}
    field_df = fields.build_tournament_field(league.tourney_seeds)
    plan = get_physical_plan(catalog.build_model_brackets(forest, teams, field_df))
    assert (
        "MapInArrow" in plan
        and "UDF(" not in plan
        and "collect_list(struct(slot_b" not in plan
    )


def test_model_comparison_uses_one_arrow_eval_per_input_type(models, odd_sets):
    plan = get_physical_plan(catalog.score_samples(models, odd_sets))
    assert plan.count("ArrowEvalPython") == 2 and "UDF(" not in plan


def test_model_blending_uses_one_arrow_eval_per_input_type(models, league, teams):
    plan = get_physical_plan(
        catalog.score_games_wide(models, league.playoff_games, teams)
    )
    assert plan.count("ArrowEvalPython") == 2 and "UDF(" not in plan


def test_sequence_model_brackets_are_scored_in_first_partitions(models, league, teams):
    seeds_df = league.tourney_seeds
    valid_fields_df = fields.validate_fields(seeds_df, teams).where("status = 'ok'")
    field_df = fields.build_tournament_field(seeds_df).join(
        valid_fields_df, ["season", "league_id"], "left_semi"
    )
    brackets_df = catalog.build_model_brackets(
        models, teams, field_df
    ).localCheckpoint()
    partitions_by_model = (
        brackets_df.select("model", spark_partition_id().alias("task"))
        .toPandas()
        .groupby("model")
        .task
    )
    assert (
        partitions_by_model.max()["sequence"]
        < partitions_by_model.min()[list(catalog.TABULAR_MODELS)].min()
    )
