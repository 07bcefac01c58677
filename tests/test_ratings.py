import numpy as np
import pytest

from courtcast.operators import ratings, schedule
from courtcast.plans import reports
from courtcast.plans.teams_sql import TEAM_GAMES_SQL
from courtcast.session import create_small_df
from tests.compare import assert_same_rows, connect
from tests.leagues import make_df, make_game


def test_mean_win_probability_matches_pairwise_reference_across_value_ranges(spark):
    rng = np.random.default_rng(5)
    weakness_by_league = {
        1: rng.uniform(0, 3.3, 400),
        2: rng.uniform(-150, 150, 900),
        3: np.array([0.0, 4.0, 4.0, -1e-18, 8.0, 3e8]),
    }
    teams = [
        (league, 2026, team, x)
        for league, values in weakness_by_league.items()
        for team, x in enumerate(values)
    ]
    teams_df = create_small_df(
        spark,
        [*teams, (4, 2026, 0, 1.0)],
        "league_id bigint, season int, team_id int, weakness double",
    )
    ratings_df = (
        ratings.add_mean_win_probability(teams_df)
        .toPandas()
        .set_index(["league_id", "team_id"])
        .sort_index()
    )

    for league, weakness in weakness_by_league.items():
        win_probs = 0.5 + np.tanh((weakness - weakness[:, None]) / 2) / 2
        np.testing.assert_allclose(
            ratings_df.rating[league],
            (win_probs.sum(axis=1) - 0.5) / (len(weakness) - 1),
            atol=1e-12,
        )
        assert (ratings_df.n_opponents[league] == len(weakness) - 1).all()
    assert np.isnan(ratings_df.rating[4, 0]) and ratings_df.n_opponents[4, 0] == 0


def test_schedule_ratings_match_linear_system_solution(spark):
    # A three-team round robin with a rematch, a disconnected pair, and a team playing itself.
    results = [
        (0, 1, 80, 70),
        (0, 1, 61, 60),
        (1, 2, 90, 50),
        (2, 0, 55, 60),
        (3, 4, 70, 64),
        (5, 5, 99, 0),
    ]
    system_matrix, margins = np.eye(5), np.zeros(5)
    for winner, loser, winner_score, loser_score in results[:-1]:
        incidence = np.eye(5)[winner] - np.eye(5)[loser]
        system_matrix += np.outer(incidence, incidence)
        margins += (winner_score - loser_score) * incidence
    games_df = make_df(
        spark,
        "games",
        [make_game(game_id, *result) for game_id, result in enumerate(results)],
    )
    team_ratings = (
        schedule.compute_schedule_adjusted_margin(games_df, tolerance=1e-9)
        .orderBy("team_id")
        .collect()
    )

    assert [row.rating for row in team_ratings] == pytest.approx(
        np.linalg.solve(system_matrix, margins)
    )
    assert [row.n_games for row in team_ratings] == [3, 3, 2, 1, 1]
    with pytest.raises(RuntimeError, match="did not settle"):
        schedule.compute_schedule_adjusted_margin(games_df, max_steps=1)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_schedule_rating_equation_holds_for_every_team(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    conn = connect(data_dir)
    conn.register("rated", reports.schedule_adjusted_margin(spark, data_dir).toArrow())
    expected = conn.sql(f"""
        SELECT g.season, g.team_id, count(*) AS n, avg(points - opp_points) AS margin,
               sum(points - opp_points + rating) / (count(*) + 1) AS implied
        FROM ({TEAM_GAMES_SQL}) g LEFT JOIN rated ON rated.season = g.season AND rated.team_id = opp_team_id
        WHERE g.team_id != opp_team_id
        GROUP BY ALL""").df()
    joined_df = expected.merge(conn.sql("FROM rated").df(), how="outer")

    assert (joined_df.n == joined_df.n_games).all()
    np.testing.assert_allclose(joined_df.avg_margin, joined_df.margin)
    assert (joined_df.rating - joined_df.implied).abs().max() <= 0.01


def test_schedule_solver_materializes_once_and_is_independent_of_block_size(
    spark, monkeypatch
):
    # Team 0 plays every other team, so its games span multiple blocks.
    results = [
        (team, opponent, 60 + team % 17, 55)
        for team in range(1, 60)
        for opponent in (0, team % 59 + 1)
    ]
    games_df = make_df(
        spark,
        "games",
        [make_game(game_id, *result) for game_id, result in enumerate(results)],
    )
    two_block_df = schedule.compute_schedule_adjusted_margin(games_df, tolerance=1e-9)

    materialized_dfs = []
    original_materialize = schedule.materialize
    monkeypatch.setattr(
        schedule,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(schedule, "MAX_BLOCK_GAMES", 13)
    assert_same_rows(
        schedule.compute_schedule_adjusted_margin(games_df, tolerance=1e-9),
        two_block_df,
    )
    assert len(materialized_dfs) == 1
