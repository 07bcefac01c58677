"""The playoff stages that teams actually reached, and evaluation of predicted stage odds against them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
)

from courtcast.functions.chances import log_loss
from courtcast.functions.seeds import DRAW_SLOTS
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.skew import lookup_join
from courtcast.sources.schemas import BRACKET_KEY, TEAM_SEASON_KEY

# Playoff calendar: maps each stage (number of slots left) to the last day of the games that decide who reaches it.
STAGE_END_DAYS = {64: 135, 32: 137, 16: 139, 8: 144, 4: 146, 2: 152, 1: 154}


def get_bracket_status(
    seeds: DataFrame, playoff_games: DataFrame, final_day: int = STAGE_END_DAYS[1]
) -> DataFrame:
    """Return each bracket's `status`: `finished` if an entrant won on the final day, else `unfinished` or `unplayed`."""
    winners = playoff_games.withColumnRenamed("w_team", "team_id")
    wins = aggregate_by_team(winners, f"bool_or(day_num = {final_day}) AS won_final")
    status_expr = "CASE bool_or(won_final) WHEN true THEN 'finished' WHEN false THEN 'unfinished' ELSE 'unplayed' END"
    return (
        lookup_join(seeds, wins, TEAM_SEASON_KEY)
        .groupBy(BRACKET_KEY)
        .agg(expr(status_expr).alias("status"))
    )


def compute_stage_results(
    draw: DataFrame,
    playoff_games: DataFrame,
    stage_end_days: Mapping[int, int] = STAGE_END_DAYS,
) -> DataFrame:
    """Flag whether each entrant from `build_draw_with_play_ins` `reached` each stage not guaranteed by byes alone.

    A team has reached a stage if it has no loss on or before the stage's end day, so duplicate results have no effect.
    """
    first_losses = aggregate_by_team(
        playoff_games.withColumnRenamed("l_team", "team_id"),
        "min(day_num) AS first_loss",
    )
    # Two slots are in the same sub-bracket of 2 ** k slots if they differ only in their lowest k bits.
    bracket_window = Window.partitionBy(BRACKET_KEY).orderBy("slot")
    slot = col("slot")
    min_xor_distance = least(
        slot.bitwiseXOR(lag(slot).over(bracket_window)),
        slot.bitwiseXOR(lead(slot).over(bracket_window)),
    )
    stages = create_map(
        *[lit(value) for stage in stage_end_days.items() for value in stage]
    )
    return (
        lookup_join(
            draw.select(*BRACKET_KEY, "team_id", min_xor_distance.alias("nearest")),
            first_losses,
            TEAM_SEASON_KEY,
        )
        .select("*", explode(stages).alias("slots_left", "closing_day"))
        .filter(f"nearest < {2 * DRAW_SLOTS} div slots_left")
        .selectExpr(
            *BRACKET_KEY,
            "team_id",
            "slots_left",
            "if(first_loss <= closing_day, 0, 1) AS reached",
        )
    )


def score_stage_odds(odds: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the Brier score and log loss of each `model`'s odds per season and stage, across all leagues."""
    return (
        odds.join(results, [*BRACKET_KEY, "team_id", "slots_left"])
        .groupBy("model", "season", "slots_left")
        .agg(
            count("*").alias("n_teams"),
            F.sum("reached").alias("n_reached"),
            avg((col("odds") - col("reached")) ** 2).alias("brier"),
            log_loss(col("odds"), col("reached")).alias("log_loss"),
        )
    )
