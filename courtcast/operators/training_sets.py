"""Training sets: feature differences for the tabular models and game sequences for the neural network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from courtcast.defaults import FEATURES, HOLDOUT_FRACTION, RANDOM_SEED, SEQUENCE_LENGTH
from courtcast.operators.features import (
    fill_defaults,
    adjust_for_conference_strength,
    build_team_features,
    with_team_context,
)
from courtcast.operators.matchups import (
    DIFF_COLUMNS,
    SAMPLE_COLUMNS,
    build_matchup_features,
)
from courtcast.operators.records import season_stats
from courtcast.operators.scaling import Scaler, fit_scaler
from courtcast.operators.sequences import (
    fit_channel_scaler,
    build_labelled_sequences,
    build_matchup_sequences,
    build_padded_channels,
    build_recent_game_sequences,
)
from courtcast.operators.splits import holdout_split
from courtcast.sources.league import League
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.workspace import materialize


@dataclass(frozen=True)
class TrainingSet:
    """Labelled differences before imputation and scaling, with the fitted scaler that preprocesses them.

    Models apply the scaler themselves, so training and scoring share the same preprocessing. For sequence
    training sets, `length` is the number of games per team.
    """

    samples: DataFrame
    scaler: Scaler
    length: int = SEQUENCE_LENGTH

    def with_holdout(
        self,
        key: Sequence[str] = ("game_id",),
        share: float = HOLDOUT_FRACTION,
        seed: int = RANDOM_SEED,
    ) -> TrainingSet:
        """Flag validation samples in `is_val`. Tabular and sequence training sets assign a game to the same split."""
        return replace(self, samples=holdout_split(self.samples, key, share, seed))

    @property
    def fitting_rows(self) -> DataFrame:
        return self.samples.filter("NOT is_val")

    def sizes(self) -> tuple[int, int]:
        """Return the training and validation sample counts."""
        return tuple(
            self.samples.selectExpr("count_if(NOT is_val)", "count_if(is_val)").first()
        )


def team_inputs(
    league: League, with_features: bool = True, n: int | None = SEQUENCE_LENGTH
) -> DataFrame:
    """Materialize the model inputs for each team that played, for reuse in training and scoring.

    Each row has the team's context, its features if `with_features` is set, and its last `n` games unless `n` is None.
    """
    teams = (
        season_stats(league.games)
        if with_features
        else build_recent_game_sequences(league.games, n)
    )
    if with_features and n:
        teams = teams.join(
            build_recent_game_sequences(league.games, n), TEAM_SEASON_KEY
        )
    teams = fill_defaults(with_team_context(teams, league, flag="has_context"))
    return materialize(
        adjust_for_conference_strength(teams) if with_features else teams
    )


def build_tabular_samples(league: League, teams: DataFrame | None = None) -> DataFrame:
    """Materialize the feature differences of all mirrored playoff games, with `is_val` set to false."""
    matchups = build_matchup_features(
        league.playoff_games, build_team_features(league) if teams is None else teams
    )
    return materialize(matchups.selectExpr(*SAMPLE_COLUMNS, *DIFF_COLUMNS)).withColumn(
        "is_val", lit(False)
    )


def tabular_training_set(league: League, teams: DataFrame | None = None) -> TrainingSet:
    """Build a training set of feature differences, with the scaler fitted on all samples.

    Pass the output of `team_inputs` as `teams` if it is already computed.
    """
    samples = build_tabular_samples(league, teams)
    return TrainingSet(samples, fit_scaler(samples, FEATURES, "_diff"))


def build_leak_free_training_set(
    league: League, share: float = HOLDOUT_FRACTION, seed: int = RANDOM_SEED
) -> TrainingSet:
    """Split the feature differences by game and fit the scaler on the training split only, to avoid data leakage."""
    samples = holdout_split(build_tabular_samples(league), share=share, seed=seed)
    return TrainingSet(
        samples, fit_scaler(samples.filter("NOT is_val"), FEATURES, "_diff")
    )


def build_sequence_samples(
    league: League, n: int = SEQUENCE_LENGTH, teams: DataFrame | None = None
) -> DataFrame:
    """Build channel differences over the last `n` games, for mirrored playoff games where both teams have context."""
    if teams is None:
        return build_matchup_sequences(league, n)
    return build_labelled_sequences(
        league.playoff_games, build_padded_channels(teams.filter("has_context"), n)
    )


def sequence_training_set(
    league: League, n: int = SEQUENCE_LENGTH, teams: DataFrame | None = None
) -> TrainingSet:
    """Build a training set of channel differences over the last `n` games, with the scaler fitted on all samples.

    Pass the output of `team_inputs` as `teams` if it is already computed.
    """
    samples = materialize(build_sequence_samples(league, n, teams)).withColumn(
        "is_val", lit(False)
    )
    return TrainingSet(samples, fit_channel_scaler(samples), n)
