"""Model registry: concurrent training, persistence and scoring of tournament matchups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from courtcast.defaults import SEQUENCE_LENGTH
from courtcast.models.array_model import ArrayModel
from courtcast.models.base import WinModel, score_matchups
from courtcast.models.boosted import BoostedModel, fit_boosted, tasks_per_pass
from courtcast.models.forest import ForestModel, fit_forest
from courtcast.models.logistic import LogisticModel, fit_logistic
from courtcast.models.sequence import SequenceModel, fit_sequence_model
from courtcast.operators.brackets import brackets_from_lists, brackets_from_pairs
from courtcast.operators.fields import (
    PAIR_COLUMNS,
    build_feature_pairs,
    build_sequence_pairs,
)
from courtcast.operators.matchups import (
    SAMPLE_COLUMNS,
    SAMPLE_KEY,
    build_matchup_features,
)
from courtcast.operators.sequences import (
    build_labelled_sequences,
    build_padded_channels,
)
from courtcast.operators.training_sets import (
    TrainingSet,
    sequence_training_set,
    tabular_training_set,
    team_inputs,
)
from courtcast.session import run_together
from courtcast.sources.league import League
from courtcast.sources.schemas import BRACKET_KEY

TABULAR_MODELS = ("logistic", "forest", "boosted")
ALL_MODELS = (*TABULAR_MODELS, "sequence")

LEARNERS = {
    "logistic": fit_logistic,
    "forest": fit_forest,
    "boosted": fit_boosted,
    "sequence": fit_sequence_model,
}
MODEL_TYPES = {
    "logistic": LogisticModel,
    "forest": ForestModel,
    "boosted": BoostedModel,
    "sequence": SequenceModel,
}
MODEL_BRACKET_KEYS = ["model", *BRACKET_KEY]

_BOTH_HAVE_INPUTS = "has_inputs_a AND has_inputs_b"


def input_kind(name: str) -> str:
    """Return the model's input type: "tabular" or "sequence"."""
    if name not in ALL_MODELS:
        raise ValueError(f"Unknown model {name!r}; choose from {', '.join(ALL_MODELS)}")
    return "tabular" if name in TABULAR_MODELS else "sequence"


def build_team_inputs(
    league: League, model_names: Sequence[str], n_games: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build the team input table shared by the given models for training and scoring."""
    input_types = set(map(input_kind, model_names))
    return team_inputs(
        league, "tabular" in input_types, n_games if "sequence" in input_types else None
    )


def build_scoring_inputs(league: League, models: Mapping[str, WinModel]) -> DataFrame:
    """Build the team input table for trained models, using the sequence model's stored sequence length."""
    sequence_length = (
        models["sequence"].length if "sequence" in models else SEQUENCE_LENGTH
    )
    return build_team_inputs(league, list(models), sequence_length)


def build_training_sets(
    league: League,
    model_names: Sequence[str],
    teams: DataFrame | None = None,
    n_games: int = SEQUENCE_LENGTH,
) -> dict[str, TrainingSet]:
    """Build the training sets required by the given models, holding out the same games in each."""
    input_types = dict.fromkeys(map(input_kind, model_names))
    if teams is None and len(input_types) > 1:
        teams = build_team_inputs(league, model_names, n_games)
    builders = {
        "tabular": partial(tabular_training_set, league, teams),
        "sequence": partial(sequence_training_set, league, n_games, teams),
    }
    training_sets = run_together(
        league.games.sparkSession,
        {input_type: builders[input_type] for input_type in input_types},
    )
    return {
        input_type: training.with_holdout()
        for input_type, training in training_sets.items()
    }


def train_models(
    training_sets: Mapping[str, TrainingSet],
    model_names: Sequence[str],
    options: Mapping[str, Mapping] | None = None,
    folder: str | None = None,
) -> dict[str, WinModel]:
    """Train the given models concurrently. If `folder` is set, save each model there as soon as it finishes.

    `options` maps model names to keyword arguments for their fit functions.
    """
    spark = training_sets[input_kind(model_names[0])].samples.sparkSession
    options, done_events = dict(options or {}), {name: Event() for name in model_names}
    if "boosted" in model_names and "sequence" in model_names:
        resource_options = {
            "max_cores": _spare_cores_during_boosting(training_sets["tabular"]),
            "cores_freed": done_events["boosted"],
        }
        options["sequence"] = {**resource_options, **options.get("sequence", {})}

    def train_model(name: str) -> WinModel:
        model = LEARNERS[name](training_sets[input_kind(name)], **options.get(name, {}))
        done_events[name].set()
        if folder:
            save_models(spark, {name: model}, folder)
        return model

    return run_together(
        spark, {name: partial(train_model, name) for name in model_names}
    )


def save_models(
    spark: SparkSession, models: Mapping[str, WinModel], folder: str
) -> None:
    for name, model in models.items():
        model.save(spark, f"{folder}/{name}")


def load_models(
    spark: SparkSession, folder: str, model_names: Sequence[str] = ALL_MODELS
) -> dict[str, WinModel]:
    return {
        name: MODEL_TYPES[name].load(spark, f"{folder}/{name}") for name in model_names
    }


def score_samples(
    models: Mapping[str, WinModel], training_sets: Mapping[str, TrainingSet]
) -> DataFrame:
    """Return one row per labelled sample and model, with the `is_val` flag and predicted probability `p`."""
    keep_cols = [*SAMPLE_COLUMNS, "is_val"]
    scored_dfs = [
        score_matchups(group, training_sets[input_type].samples, keep_cols)
        for input_type, group in _group_by_input_type(models).items()
    ]
    return reduce(DataFrame.unionByName, scored_dfs)


def score_games_wide(
    models: Mapping[str, WinModel], playoff_games: DataFrame, teams: DataFrame
) -> DataFrame:
    """Score every mirrored game between active teams, with a `p_<name>` column for each of the four models.

    The sequence model also scores teams missing a conference, seed or rank, which are excluded from its training set.
    """
    tabular_df = build_matchup_features(playoff_games, teams)
    sequence_model = models["sequence"]
    for name in TABULAR_MODELS:
        tabular_df = models[name].score(tabular_df, f"p_{name}")
    sequence_df = sequence_model.score(
        build_labelled_sequences(
            playoff_games, build_padded_channels(teams, sequence_model.length)
        ),
        "p_sequence",
    )
    joined_df = tabular_df.join(
        sequence_df.select(*SAMPLE_KEY, "p_sequence"), SAMPLE_KEY
    )
    return joined_df.select(*SAMPLE_COLUMNS, *[f"p_{name}" for name in ALL_MODELS])


def score_field(
    models: Mapping[str, WinModel], teams: DataFrame, field: DataFrame
) -> DataFrame:
    """Score every possible matchup in `field` with each model. `p` is null if either team has played no games."""
    keep_cols = [*BRACKET_KEY, *PAIR_COLUMNS, "has_inputs_a", "has_inputs_b"]
    scored_dfs = [
        score_matchups(group, _build_model_pairs(group, teams, field), keep_cols)
        for group in _group_by_input_type(models).values()
    ]
    probability = expr(f"if({_BOTH_HAVE_INPUTS}, p, NULL) AS p")
    return reduce(DataFrame.unionByName, scored_dfs).select(
        "model", *BRACKET_KEY, *PAIR_COLUMNS, probability
    )


def build_model_brackets(
    models: Mapping[str, WinModel], teams: DataFrame, field: DataFrame
) -> DataFrame:
    """Build one bracket row per model and field. Each matchup is scored once, in the task that aggregates it.

    The sequence model's tasks are by far the slowest, so they go first and shorter tasks use the remaining cores.
    """

    def build_for_model(name: str, model: WinModel) -> DataFrame:
        if isinstance(model, ForestModel):
            model = model.binned or model
        if not isinstance(model, ArrayModel):
            return brackets_from_pairs(
                score_field({name: model}, teams, field), MODEL_BRACKET_KEYS
            )
        pairs_by_bracket = model.score_by_bracket(
            _build_model_pairs({name: model}, teams, field), expr(_BOTH_HAVE_INPUTS)
        )
        return brackets_from_lists(
            pairs_by_bracket.withColumn("model", lit(name)), MODEL_BRACKET_KEYS
        )

    slowest_first = sorted(models, key=lambda name: name != "sequence")
    return reduce(
        DataFrame.unionByName,
        [build_for_model(name, models[name]) for name in slowest_first],
    )


def _spare_cores_during_boosting(training: TrainingSet) -> int | None:
    """Return the number of cores unused by boosting, or None if fewer than half are free.

    If the sequence model used every core, its long passes would block boosting's many short ones, leaving boosting
    to run alone afterwards.
    """
    spark = training.samples.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_boosting_tasks = tasks_per_pass(spark, sum(training.sizes()))
    return n_cores - n_boosting_tasks if 2 * n_boosting_tasks <= n_cores else None


def _build_model_pairs(
    models: Mapping[str, WinModel], teams: DataFrame, field: DataFrame
) -> DataFrame:
    """Build a field's team pairs with the feature differences for `models`, which must share an input type."""
    if "sequence" in models:
        return build_sequence_pairs(teams, field, models["sequence"].length)
    return build_feature_pairs(teams, field)


def _group_by_input_type(
    models: Mapping[str, WinModel],
) -> dict[str, dict[str, WinModel]]:
    groups = {}
    for name, model in models.items():
        groups.setdefault(input_kind(name), {})[name] = model
    return groups
