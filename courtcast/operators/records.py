"""Derive per-team game rows, season statistics and rolling form from winner/loser results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct

from courtcast.defaults import SEQUENCE_LENGTH
from courtcast.operators.grouping import aggregate_by_team
from courtcast.operators.skew import add_rolling_aggregates
from courtcast.sources.schemas import TEAM_FIRST_KEY, TEAM_SEASON_KEY

# Maps each per-team column to its source column in the results, without the `w_` or `l_` prefix.
SIDE_COLUMNS = {
    "team_id": "team",
    "points": "score",
    "fgm": "fgm",
    "fga": "fga",
    "turnovers": "to",
}

# Maps each season mean to the team-game column it averages.
MEANS = {
    "avg_points": "points",
    "avg_opp_points": "opp_points",
    "avg_fgm": "fgm",
    "avg_fga": "fga",
    "avg_to": "turnovers",
}

# Sort order for a team's games: by day, then wins before losses, then load order.
PLAYING_ORDER = ["day_num", "lost", "game_id"]


def unpivot_team_games(games: DataFrame) -> DataFrame:
    """Unpivot each game into one row per team. `won` comes from the winner/loser columns, regardless of the scores."""
    select_exprs = []
    for name, source in SIDE_COLUMNS.items():
        select_exprs.append(f"if(won = 1, w_{source}, l_{source}) AS {name}")
        select_exprs.append(f"if(won = 1, l_{source}, w_{source}) AS opp_{name}")
    exploded = games.selectExpr("*", "explode(array(1, 0)) AS won")
    return exploded.selectExpr("game_id", "won", "season", "day_num", *select_exprs)


def compute_game_margins(games: DataFrame) -> DataFrame:
    """Return each team's margin and points per game, along with the `PLAYING_ORDER` columns."""
    return unpivot_team_games(games).selectExpr(
        *TEAM_SEASON_KEY,
        "day_num",
        "1 - won AS lost",
        "game_id",
        "points - opp_points AS margin",
        "points",
    )


def get_active_teams(games: DataFrame) -> DataFrame:
    """Return the distinct season and team pairs with at least one game."""
    return aggregate_by_team(unpivot_team_games(games), "count(*)").select(
        TEAM_SEASON_KEY
    )


def compute_season_totals(games: DataFrame) -> DataFrame:
    """Compute integer sums and counts per season and team. Totals from separate batches can be merged exactly."""
    agg_exprs = ["count(*) AS n_games", "sum(won) AS wins"]
    for column in MEANS.values():
        agg_exprs += [
            f"sum({column}) AS sum_{column}",
            f"count({column}) AS n_{column}",
        ]
    return aggregate_by_team(unpivot_team_games(games), *agg_exprs)


def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Sum existing and incoming totals, returning only the team-seasons present in `incoming`."""
    value_columns = [name for name in incoming.columns if name not in TEAM_SEASON_KEY]
    previous_totals = existing.select(
        *TEAM_SEASON_KEY, struct(*value_columns).alias("before")
    )
    # A sum over no values is null, so fall back to whichever side is non-null.
    sum_exprs = [
        f"coalesce({name} + before.{name}, {name}, before.{name}) AS {name}"
        for name in value_columns
    ]
    return incoming.join(previous_totals, TEAM_SEASON_KEY, "left").selectExpr(
        *TEAM_SEASON_KEY, *sum_exprs
    )


def add_season_means(totals: DataFrame) -> DataFrame:
    """Add per-game means to season totals. Each mean ignores nulls and is null if all of its inputs are null."""
    return totals.selectExpr(
        "*",
        *[
            f"try_divide(sum_{source}, n_{source}) AS {name}"
            for name, source in MEANS.items()
        ],
    )


def add_season_ratios(stats: DataFrame) -> DataFrame:
    """Add win percentage, field goal percentage (as a ratio of means) and mean point differential."""
    return stats.selectExpr(
        "*",
        "wins / n_games AS win_pct",
        "try_divide(avg_fgm, avg_fga) AS fg_pct",
        "avg_points - avg_opp_points AS point_diff",
    )


STAT_COLUMNS = ["n_games", "wins", *MEANS, "win_pct", "fg_pct", "point_diff"]


def season_stats(games: DataFrame) -> DataFrame:
    """Compute the win-loss record, means and ratios per season and team. Supports streaming."""
    return add_season_ratios(add_season_means(compute_season_totals(games))).select(
        *TEAM_SEASON_KEY, *STAT_COLUMNS
    )


def compute_rolling_form(
    games: DataFrame, window_size: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Compute each team's record, mean margin and mean points over up to `window_size` games before each game."""
    rolling_stats = add_rolling_aggregates(
        compute_game_margins(games),
        TEAM_FIRST_KEY,
        PLAYING_ORDER,
        window_size,
        {
            "n_prior": count("*"),
            "prior_losses": F.sum("lost"),
            "avg_margin": avg("margin"),
            "avg_points": avg("points"),
        },
    )
    return rolling_stats.selectExpr(
        "game_id",
        "1 - lost AS won",
        *TEAM_SEASON_KEY,
        "day_num",
        "int(n_prior) AS n_prior",
        "int(n_prior - coalesce(prior_losses, 0)) AS prior_wins",
        "avg_margin",
        "avg_points",
    )
