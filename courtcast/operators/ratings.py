"""Rate the teams in each league by conference-adjusted record and by mean win probability."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    try_divide,
)

from courtcast.functions.chances import SeedRankModel, win_probability
from courtcast.functions.numbers import double_literal
from courtcast.operators.features import (
    fill_defaults,
    seeds_and_ranks,
    adjust_for_conference_strength,
)
from courtcast.operators.names import DISPLAY_NAME, team_directory
from courtcast.operators.ranks import (
    compute_team_conference_strength,
    compute_consensus_rank,
)
from courtcast.operators.records import get_active_teams, season_stats
from courtcast.operators.skew import lookup_join, top_n_per_group
from courtcast.sources.league import League
from courtcast.sources.schemas import BRACKET_KEY, TEAM_SEASON_KEY
from courtcast.sources.workspace import materialize

# Over a band of width 4 in log odds, 28 Chebyshev nodes approximate the logistic function to about 1e-15. For teams
# more than 10 bands apart, the win probability is 0 or 1 to within double precision.
BAND_WIDTH = 4.0
BAND_NODES = 28
BAND_RADIUS = 10

BAND_KEY = [*BRACKET_KEY, "band"]


def build_adjusted_leaderboard(league: League, top_n: int = 25) -> DataFrame:
    """Return the `top_n` conference-adjusted records per league and season, breaking ties by lowest team id."""
    conf_strength = compute_team_conference_strength(
        league.conferences, compute_consensus_rank(league.rankings)
    )
    adjusted = adjust_for_conference_strength(
        season_stats(league.games).join(conf_strength, TEAM_SEASON_KEY)
    ).filter("adj_win_pct IS NOT NULL")
    league_teams = adjusted.join(
        team_directory(league.teams).filter("league_id IS NOT NULL"), "team_id"
    )
    top_teams = top_n_per_group(
        league_teams,
        BRACKET_KEY,
        [F.round("adj_win_pct", 7).desc(), "team_id"],
        top_n,
        "place",
    )
    name_expr = f"{DISPLAY_NAME} AS team_name"
    return top_teams.selectExpr(
        *BRACKET_KEY, "place", "team_id", name_expr, "n_games", "wins", "adj_win_pct"
    )


def compute_power_ratings(
    league: League, model: SeedRankModel = SeedRankModel()
) -> DataFrame:
    """Compute each team's mean win probability against all others in its league and season, using the seed/rank model."""
    team_leagues = (
        team_directory(league.teams).filter("league_id IS NOT NULL").drop("team_name")
    )
    active_teams = get_active_teams(league.games).join(
        seeds_and_ranks(league.tourney_seeds, league.rankings), TEAM_SEASON_KEY, "left"
    )
    teams = fill_defaults(active_teams).join(team_leagues, "team_id")
    weakness = model.weakness(col("seed"), col("rank")).alias("weakness")
    ratings = add_mean_win_probability(
        materialize(teams.select(*TEAM_SEASON_KEY, "league_id", weakness))
    )
    return ratings.select(*TEAM_SEASON_KEY, "league_id", "n_opponents", "rating")


def add_mean_win_probability(teams: DataFrame) -> DataFrame:
    """Add `n_opponents` and `rating` from each team's `weakness` in log odds, without a pairwise self-join.

    Win probability is a smooth function of the opponent's `weakness`, so the teams in each band can be replaced
    by a fixed number of weighted interpolation nodes. These give the same sum of probabilities to floating-point
    precision, and the cost is linear in league size.
    """
    banded = teams.withColumn("band", floor(col("weakness") / BAND_WIDTH))
    league_window = Window.partitionBy(BRACKET_KEY).orderBy("band")
    nearby_window = league_window.rangeBetween(-BAND_RADIUS, BAND_RADIUS)
    n_teams = F.sum("n_teams").over(
        league_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    n_stronger_or_nearby = F.sum("n_teams").over(
        league_window.rangeBetween(Window.unboundedPreceding, BAND_RADIUS)
    )
    opponents = _build_interpolation_nodes(banded).select(
        *BAND_KEY,
        (n_teams - 1).alias("n_opponents"),
        (n_teams - n_stronger_or_nearby).alias("n_hopeless"),
        flatten(collect_list("stand_ins").over(nearby_window)).alias("stand_ins"),
    )
    # The nodes include the team itself, so subtract its 0.5 win probability against itself.
    expected_wins = aggregate(
        "stand_ins",
        col("n_hopeless") - 0.5,
        lambda acc, node: acc
        + node["weight"] * win_probability(col("weakness") - node["weakness"]),
    )
    rating = try_divide(greatest(expected_wins, lit(0.0)), "n_opponents")
    return lookup_join(banded, opponents, BAND_KEY).select(
        *teams.columns, "n_opponents", rating.alias("rating")
    )


def _build_interpolation_nodes(banded: DataFrame) -> DataFrame:
    """Build each band's Chebyshev nodes, weighted by the summed interpolation weights of its teams."""
    angle = f"acos(2 * (weakness / {double_literal(BAND_WIDTH)} - band) - 1)"
    moments = ", ".join(
        f"sum(cos({degree} * angle))" for degree in range(1, BAND_NODES)
    )
    node_angles = ", ".join(
        double_literal(math.pi * (node + 0.5) / BAND_NODES)
        for node in range(BAND_NODES)
    )
    weight = f"aggregate(sequence(1, {BAND_NODES - 1}), double(n_teams), (w, k) -> w + 2 * moments[k - 1] * cos(k * a))"
    weakness = f"(band + (1 + cos(a)) / 2) * {double_literal(BAND_WIDTH)}"
    node_struct = f"struct({weakness} AS weakness, {weight} / {BAND_NODES} AS weight)"
    return (
        banded.selectExpr(*BAND_KEY, f"{angle} AS angle")
        .groupBy(BAND_KEY)
        .agg(expr("count(*) AS n_teams"), expr(f"array({moments}) AS moments"))
        .selectExpr(
            *BAND_KEY,
            "n_teams",
            f"transform(array({node_angles}), a -> {node_struct}) AS stand_ins",
        )
    )
