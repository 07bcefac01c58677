"""Jobs that train, compare, analyze and apply the win probability models.

All models use the same validation set: 20% of the playoff games, each with both of its mirrored rows. This set also
drives early stopping for the boosted trees and the neural network, so their scores are slightly optimistic. Trained
models are saved under `models`, along with their preprocessing statistics.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from courtcast.defaults import FORECAST_SEASON
from courtcast.models import catalog, logistic, sequence_lengths, tree_studies
from courtcast.models.base import WinModel
from courtcast.models.blend import fit_blend
from courtcast.operators import fields, metrics, training_sets
from courtcast.operators.matchups import SAMPLE_COLUMNS
from courtcast.operators.splits import holdout_split
from courtcast.operators.training_sets import TrainingSet
from courtcast.session import create_small_df
from courtcast.sources.league import League
from courtcast.sources.stored_table import StoredTable
from courtcast.sources.workspace import materialize, output_dir

log = logging.getLogger(__name__)


def logistic_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the regularized logistic model on scaled feature differences, and score every labelled matchup."""
    return _train_and_score(spark, data_dir, "logistic", folder)


def forest_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the random forest on unscaled feature differences, and score every labelled matchup."""
    return _train_and_score(spark, data_dir, "forest", folder)


def boosted_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train boosted trees with early stopping, and score every labelled matchup."""
    return _train_and_score(spark, data_dir, "boosted", folder)


def sequence_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the neural network on recent-game sequences with early stopping, and score every labelled matchup."""
    return _train_and_score(spark, data_dir, "sequence", folder)


def blended_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train the four models, fit blend weights on the validation set, and score every labelled matchup with the blend.

    The weights are saved alongside the models and can be loaded with `Blend.load`.
    """
    league = League.from_parquet(spark, data_dir)
    names = catalog.ALL_MODELS
    models_dir = f"{output_dir(spark, 'blended_model', folder)}/models"
    team_inputs = catalog.build_team_inputs(league, names)
    models = catalog.train_models(
        catalog.build_training_sets(league, names, team_inputs),
        names,
        folder=models_dir,
    )
    scored_df = materialize(
        holdout_split(
            catalog.score_games_wide(models, league.playoff_games, team_inputs)
        )
    )
    blend = fit_blend(scored_df.filter("is_val"), names)
    blend.save(spark, models_dir)
    probability_cols = [f"p_{name}" for name in names]
    weight_cols = [lit(blend.weights[name]).alias(f"w_{name}") for name in names]
    return scored_df.select(
        *SAMPLE_COLUMNS,
        "is_val",
        *probability_cols,
        *weight_cols,
        blend.chance().alias("p"),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four models, and evaluate their log loss and accuracy on the validation set."""
    models, datasets = _train(spark, data_dir, catalog.ALL_MODELS)
    return metrics.compare_models(
        catalog.score_samples(models, datasets), catalog.ALL_MODELS
    )


def model_calibration(
    spark: SparkSession, data_dir: str, *, models: Sequence[str] = ("logistic",)
) -> DataFrame:
    """Compare each trained model's predicted probabilities with validation set win rates, in ten bins."""
    validation_df = catalog.score_samples(*_train(spark, data_dir, models)).filter(
        "is_val"
    )
    return metrics.calibration_table(validation_df, by=["model"])


def early_stopping_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss per boosting round and network epoch, flagging each model's best."""
    models, _ = _train(spark, data_dir, ["boosted", "sequence"])
    rows = [
        (name, *row) for name, model in models.items() for row in model.curve.rows()
    ]
    return create_small_df(
        spark,
        rows,
        "model string, iteration int, train_loss double, val_loss double, is_best boolean",
    )


def tabular_pair_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    season: int = FORECAST_SEASON,
) -> DataFrame:
    """Train, save and reload the three tabular models, then score a season's possible tournament matchups."""
    folder = output_dir(spark, "tabular_pair_scores", folder)
    return _score_pairs(spark, data_dir, catalog.TABULAR_MODELS, folder, season)


def sequence_pair_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    season: int = FORECAST_SEASON,
) -> DataFrame:
    """Train, save and reload the sequence model, then score a season's possible tournament matchups."""
    folder = output_dir(spark, "sequence_pair_scores", folder)
    return _score_pairs(spark, data_dir, ["sequence"], folder, season).drop("model")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficient of each scaled feature in the logistic model fitted on all playoff games."""
    model = logistic.fit_logistic(_build_tabular_set(spark, data_dir))
    return create_small_df(spark, model.weights.items(), "term string, weight double")


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model on each past season, training only on earlier seasons."""
    return logistic.backtest_by_season(_build_tabular_set(spark, data_dir))


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of five regularization strengths using leave-one-season-out cross-validation."""
    return logistic.cross_validate_penalty(_build_tabular_set(spark, data_dir))


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-gain and permutation feature importance for the random forest and the boosted trees."""
    models, datasets = _train(spark, data_dir, ["forest", "boosted"])
    return tree_studies.feature_importance(models, datasets["tabular"])


def tree_model_search(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tune depth, leaf size and learning rate around the defaults, and save the best tree model of each type."""
    folder = output_dir(spark, "tree_model_search", folder)
    candidates_df, best_models = tree_studies.search_settings(
        _build_tabular_set(spark, data_dir).with_holdout()
    )
    catalog.save_models(spark, best_models, f"{folder}/models")
    return candidates_df


def sequence_length_search(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    lengths: Sequence[int] = sequence_lengths.LENGTHS,
) -> DataFrame:
    """Train the network on each sequence length (default 10, 15 and 20), and return loss and accuracy per epoch.

    The length and epoch with the lowest validation loss are saved to the `best_length` table.
    """
    folder = output_dir(spark, "sequence_length_search", folder)
    epoch_metrics_df = sequence_lengths.search_lengths(
        League.from_parquet(spark, data_dir), f"{folder}/models", lengths
    )
    best_epoch_df = StoredTable(spark, f"{folder}/best_length").replace(
        epoch_metrics_df.orderBy("val_loss", "n_games", "epoch").limit(1)
    )
    for row in best_epoch_df.take(1):
        log.info(
            "The last %d games do best, with a held-out log loss of %s",
            row.n_games,
            row.val_loss,
        )
    return epoch_metrics_df


def _build_tabular_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return training_sets.tabular_training_set(League.from_parquet(spark, data_dir))


def _train(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    models_dir: str | None = None,
) -> tuple[dict[str, WinModel], dict[str, TrainingSet]]:
    datasets = catalog.build_training_sets(League.from_parquet(spark, data_dir), names)
    return catalog.train_models(datasets, names, folder=models_dir), datasets


def _train_and_score(
    spark: SparkSession, data_dir: str, name: str, folder: str | None
) -> DataFrame:
    folder = output_dir(spark, f"{name}_model", folder)
    return catalog.score_samples(
        *_train(spark, data_dir, [name], f"{folder}/models")
    ).drop("model")


def _score_pairs(
    spark: SparkSession, data_dir: str, names: Sequence[str], folder: str, season: int
) -> DataFrame:
    _train(spark, data_dir, names, f"{folder}/models")
    loaded_models = catalog.load_models(spark, f"{folder}/models", names)
    league = League.from_parquet(spark, data_dir).in_season(season)
    team_inputs = catalog.build_scoring_inputs(league, loaded_models)
    return catalog.score_field(
        loaded_models, team_inputs, fields.build_tournament_field(league.tourney_seeds)
    ).drop("season")
