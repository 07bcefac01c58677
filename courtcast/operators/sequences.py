"""Fixed-length sequences of each team's latest games, and the differences between two teams' sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    expr,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from courtcast.defaults import CHANNELS, SEQUENCE_LENGTH
from courtcast.functions.sequences import append_channels, pad_sequence, sequence_diff
from courtcast.operators.features import fill_defaults, with_team_context
from courtcast.operators.matchups import (
    SAMPLE_COLUMNS,
    add_feature_diffs,
    build_labelled_matchups,
)
from courtcast.operators.records import PLAYING_ORDER, compute_game_margins
from courtcast.operators.scaling import Scaler, fit_scaler
from courtcast.operators.skew import top_n_per_group
from courtcast.sources.league import League
from courtcast.sources.schemas import TEAM_FIRST_KEY, TEAM_SEASON_KEY

# Channel columns for a team and for a pair of teams: two per-game arrays, then three per-season scalars.
SEASON_CHANNELS = CHANNELS[2:]
TEAM_CHANNELS = ["margins", "points", *SEASON_CHANNELS]
PAIR_CHANNELS = [
    "margin_diffs",
    "point_diffs",
    *[f"{name}_diff" for name in SEASON_CHANNELS],
]


def get_latest_games(margins: DataFrame, n: int = SEQUENCE_LENGTH) -> DataFrame:
    """Collect the last `n` game margins per season and team into the struct array `latest`, oldest first.

    The collecting window reuses the sort order of the top-N selection. An aggregation would add two more sorts.
    """
    newest_first = [desc(name) for name in PLAYING_ORDER]
    latest_games = top_n_per_group(
        margins.filter("season IS NOT NULL AND team_id IS NOT NULL"),
        TEAM_FIRST_KEY,
        newest_first,
        n,
        "place",
    )
    team_window = Window.partitionBy(*TEAM_FIRST_KEY).orderBy(*newest_first)
    unbounded_window = team_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collected = latest_games.withColumn(
        "latest",
        collect_list(struct(*PLAYING_ORDER, "margin", "points")).over(unbounded_window),
    )
    return collected.filter("place = 1").select(
        *TEAM_SEASON_KEY, sort_array("latest").alias("latest")
    )


def build_recent_game_sequences(
    games: DataFrame, n: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return the margins and points of each team's last `n` games per season, oldest first and unpadded."""
    return get_latest_games(compute_game_margins(games), n).selectExpr(
        *TEAM_SEASON_KEY,
        "size(latest) AS n_taken",
        "latest.margin AS margins",
        "latest.points AS points",
    )


def build_team_sequence_context(
    league: League, n: int = SEQUENCE_LENGTH, how: str = "left"
) -> DataFrame:
    """Build padded sequences with non-null strength, seed and rank. `how` is the join type for `with_team_context`."""
    return build_padded_channels(
        with_team_context(build_recent_game_sequences(league.games, n), league, how), n
    )


def build_padded_channels(teams: DataFrame, n: int = SEQUENCE_LENGTH) -> DataFrame:
    """Build `TEAM_CHANNELS` for the last `n` games, padded to length `n`.

    `teams` must hold the team context and the output of `build_recent_game_sequences` with a limit of at least `n`.
    """
    capped = teams.withColumn("n_taken", least("n_taken", lit(n)))
    padded_arrays = {
        name: pad_sequence(F.slice(name, -col("n_taken"), n), n)
        for name in ("margins", "points")
    }
    return fill_defaults(capped.withColumns(padded_arrays), conf_strength=0.0).select(
        *TEAM_SEASON_KEY, "n_taken", *TEAM_CHANNELS
    )


def add_channel_diffs(pairs: DataFrame) -> DataFrame:
    """Add `PAIR_CHANNELS` to rows that have `TEAM_CHANNELS` for both teams."""
    return add_feature_diffs(pairs, SEASON_CHANNELS).withColumns(
        {
            "margin_diffs": sequence_diff("margins_a", "margins_b"),
            "point_diffs": sequence_diff("points_a", "points_b"),
        }
    )


def build_matchup_sequences(league: League, n: int = SEQUENCE_LENGTH) -> DataFrame:
    """Build mirrored games with unscaled channel differences, where both teams have a conference, seed and rank."""
    return build_labelled_sequences(
        league.playoff_games, build_team_sequence_context(league, n, "inner")
    )


def build_labelled_sequences(playoff_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Build mirrored games with unscaled channel differences, where both teams appear in `teams`.

    `teams` is the output of `build_padded_channels`.
    """
    return add_channel_diffs(
        build_labelled_matchups(playoff_games, teams.drop("n_taken"))
    ).select(*SAMPLE_COLUMNS, *PAIR_CHANNELS)


def fit_channel_scaler(
    samples: DataFrame, columns: Sequence[str] = PAIR_CHANNELS
) -> Scaler:
    """Fit one mean and standard deviation per channel over all samples and time steps, including padding."""
    margins_column, points_column, *season_columns = columns
    steps = samples.select(
        inline(arrays_zip(margins_column, points_column)), *season_columns
    )
    return fit_scaler(steps.toDF(*CHANNELS), CHANNELS)


def standardize_sequences(
    rows: DataFrame, scaler: Scaler, columns: Sequence[str] = PAIR_CHANNELS
) -> DataFrame:
    """Add `steps`, which holds one array of the five standardized channels per time step."""
    channels = list(zip(scaler.scales, columns))
    per_game = [
        expr(f"transform({column}, x -> {scale.z_score('x')})")
        for scale, column in channels[:2]
    ]
    per_season = {
        f"_{scale.feature}_z": expr(scale.scaled(column))
        for scale, column in channels[2:]
    }
    return (
        rows.withColumns(per_season)
        .withColumn("steps", append_channels(*per_game, *per_season))
        .drop(*per_season)
    )


def explode_steps(rows: DataFrame) -> DataFrame:
    """Explode `steps` into one row per time step, numbered from 1, with a `_z` column per channel."""
    channel_exprs = [
        f"_values[{index}] AS {name}_z" for index, name in enumerate(CHANNELS)
    ]
    passthrough_columns = [name for name in rows.columns if name != "steps"]
    # Use posexplode_outer, because posexplode makes Spark evaluate `steps` twice more to filter out empty arrays.
    exploded = rows.selectExpr(
        *passthrough_columns, "posexplode_outer(steps) AS (_index, _values)"
    )
    return exploded.selectExpr(
        *passthrough_columns, "_index + 1 AS step", *channel_exprs
    )
