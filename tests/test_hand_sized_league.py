"""Tests on a league of four teams and four games, with hand-computed expected values."""

import pytest

from courtcast.operators import features, matchups, sequences
from courtcast.sources.league import League
from tests.leagues import LOADED_AT, make_df


@pytest.fixture(scope="module")
def league(spark) -> League:
    games = [
        (1, 2025, 10, 1, 80, 2, 70, 30, 60, 10, 25, 60, 12, LOADED_AT),
        (2, 2025, 20, 3, 65, 1, 60, 24, 50, 8, 22, 55, 14, LOADED_AT),
        (3, 2025, 30, 2, 75, 4, 55, 28, 56, 9, 20, 60, 15, LOADED_AT),
        (4, 2025, 30, 1, 90, 2, 72, 35, 65, 6, 27, 54, 12, LOADED_AT),
    ]
    ranks = [
        (127, "POM", 1, 99),
        (128, "POM", 1, 4),
        (133, "POM", 1, 2),
        (133, "AAA", 1, 6),
    ]
    ranks += [(133, "POM", 2, 26), (133, "AAA", 3, 65)]
    tables = {
        "games": games,
        "playoff_games": [(1, 2025, 136, 1, 70, 2, 60), (2, 2025, 138, 3, 70, 1, 60)],
        "rankings": [(2025, *row) for row in ranks],
        "tourney_seeds": [
            (1, 1, 2025, 1, "W01"),
            (2, 1, 2025, 2, "W16a"),
            (3, 1, 2025, 3, "X08"),
        ],
        "conferences": [
            (2025, 1, "east"),
            (2025, 2, "east"),
            (2025, 3, "west"),
            (2025, 4, "solo"),
        ],
        "teams": [(1, 1, "Ash", 1), (2, 2, "Birch", 1), (3, 3, "Cedar", 1)],
    }
    return League.from_frames(
        **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def test_team_features(league):
    expected = {
        "n_games": [3, 3, 1, 1],
        "wins": [2, 1, 1, 0],
        "avg_points": [230 / 3, 217 / 3, 65, 55],
        "avg_opp_points": [69, 75, 60, 75],
        "avg_to": [10, 11, 8, 15],
        "fg_pct": [29 / 60, 80 / 170, 0.48, 1 / 3],
        "conf_strength": [350, 350, 300, None],
        "adj_win_pct": [700 / 3, 350 / 3, 300, None],
        "adj_point_diff": [8050 / 3, -2800 / 3, 1500, None],
        "seed": [1, 16, 8, 17],
        "rank": [2, 26, 362, 362],
    }
    actual = (
        features.build_team_features(league).orderBy("team_id").toArrow().to_pydict()
    )
    for column, values in expected.items():
        assert actual[column] == pytest.approx(values), column


def test_sequences_truncate_old_games_order_wins_first_and_left_pad(league):
    actual = (
        sequences.build_team_sequence_context(league, n=2).orderBy("team_id").collect()
    )
    assert [row.margins for row in actual] == [[-5, 18], [20, -18], [0, 5], [0, -20]]
    assert [row.points for row in actual] == [[60, 90], [75, 72], [0, 65], [0, 55]]
    assert actual[3].conf_strength == 0


def test_unranked_team_is_kept_in_tabular_set_but_dropped_from_sequence_set(league):
    assert (
        matchups.build_matchup_features(
            league.playoff_games, features.build_team_features(league)
        ).count()
        == 4
    )
    assert [
        tuple(row)
        for row in sequences.build_matchup_sequences(league, n=2)
        .orderBy("target")
        .collect()
    ] == [
        (1, 0, 2025, 2, 1, [25, -36], [15, -18], 0, 15, 24),
        (1, 1, 2025, 1, 2, [-25, 36], [-15, 18], 0, -15, -24),
    ]


def test_scaling_commutes_with_team_differencing(league):
    samples_df = sequences.build_matchup_sequences(league)
    scaler = sequences.fit_channel_scaler(samples_df)
    scaled_teams_df = sequences.standardize_sequences(
        sequences.build_team_sequence_context(league), scaler, sequences.TEAM_CHANNELS
    )
    steps_by_team = dict(scaled_teams_df.select("team_id", "steps").collect())
    sample = (
        sequences.standardize_sequences(samples_df, scaler).filter("target = 1").first()
    )

    assert len(sample.steps) == 15
    for difference, step_a, step_b in zip(
        sample.steps, steps_by_team[1], steps_by_team[2]
    ):
        assert difference == pytest.approx([x - y for x, y in zip(step_a, step_b)])
