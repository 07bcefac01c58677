"""Validation and duplicate detection for game results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct

from courtcast.operators.skew import lookup_join
from courtcast.sources.schemas import GAME_KEY

# Ordering columns that identify the latest record for a game in each results table.
DEDUP_ORDER = {"games": ("loaded_at", "game_id"), "playoff_games": ("game_id",)}

_ERROR_STATUS_SQL = "CASE WHEN w_team = l_team THEN 'same_team' WHEN w_score <= l_score THEN 'bad_score' END"


def validate_results(results: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a validation `status` and `kept_game_id`, the ID of the game's canonical record.

    The status is `same_team` if a team plays itself and `bad_score` if the winner did not outscore the loser.
    Walkovers have no scores and are valid. Invalid rows get a null `kept_game_id`. Among a game's valid rows, the
    latest by `order_cols` is `ok` and the rest are `superseded`. Records are partially aggregated before the shuffle,
    and only games with duplicates are joined back.
    """
    duplicate_games = (
        results.filter(f"{_ERROR_STATUS_SQL} IS NULL")
        .groupBy(GAME_KEY)
        .agg(
            max_by("game_id", struct(*order_cols)).alias("last_id"),
            count("*").alias("n_reports"),
        )
        .filter("n_reports > 1")
        .drop("n_reports")
    )
    return lookup_join(results, duplicate_games, GAME_KEY).selectExpr(
        *results.columns,
        f"coalesce({_ERROR_STATUS_SQL}, if(last_id != game_id, 'superseded', 'ok')) AS status",
        f"if({_ERROR_STATUS_SQL} IS NULL, coalesce(last_id, game_id), NULL) AS kept_game_id",
    )
