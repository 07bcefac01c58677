from collections import Counter

import numpy as np
import pytest
from courtcast.plans import odds
from courtcast.plans.odds_sql import EXACT_ROUND_ODDS_SQL, PAIR_PROBABILITIES_SQL
from courtcast.plans.teams_sql import TEAM_NAME_MAP_SQL
from courtcast.sources.schemas import BRACKET_KEY
from courtcast.sources.stored_table import StoredTable
from tests.compare import assert_same_table, connect

PAIR_SCHEMA = "league_id bigint, season int, slot_a int, slot_b int, team_a bigint, team_b bigint, p double"
FOUR_TEAMS = {
    (0, 1): 0.8,
    (0, 2): 0.6,
    (0, 3): 0.9,
    (1, 2): 0.3,
    (1, 3): 0.5,
    (2, 3): 0.7,
}


def assert_within_sampling_error(counts, probabilities, n_trials):
    variance = n_trials * probabilities * (1 - probabilities)
    residuals = counts - n_trials * probabilities
    assert (residuals.abs() <= 6 * np.sqrt(variance.clip(lower=0)) + 5).all()
    assert (residuals**2).sum() <= 2 * variance.sum() + 100


def test_outcomes_are_complete_tournaments_sampled_from_pair_probabilities(
    spark, odd_dir
):
    games = odds.knockout_outcomes(spark, odd_dir).toPandas()
    pairs = connect(odd_dir).sql(PAIR_PROBABILITIES_SQL).df()
    joined = games.merge(
        pairs, on=[*BRACKET_KEY, "team_a", "team_b"], suffixes=("", "_of_pair")
    )

    assert len(joined) == len(games) == 4 * 100 * (63 + 7 + 1 + 1 + 3)
    np.testing.assert_allclose(joined.p, joined.p_of_pair, rtol=1e-9)
    first_round = joined[joined.round_no == 1]
    assert (first_round.slot_a == 2 * first_round.slot).all() and (
        first_round.slot_b == 2 * first_round.slot + 1
    ).all()
    winners = games.set_index(
        [*BRACKET_KEY, "trial", "round_no", "slot"]
    ).winner.to_dict()
    for game in games[games.round_no > 1].itertuples():
        prev_round_key = game.league_id, game.season, game.trial, game.round_no - 1
        assert (game.team_a, game.team_b) == (
            winners[*prev_round_key, 2 * game.slot],
            winners[*prev_round_key, 2 * game.slot + 1],
        )

    games = games.assign(
        miss=(games.winner == games.team_a) - games.p, variance=games.p * (1 - games.p)
    )
    for group_cols in (
        ["season"],
        ["round_no"],
        ["trial"],
        [*BRACKET_KEY, "team_a", "team_b"],
    ):
        sums = games.groupby(group_cols)[["miss", "variance"]].sum()
        assert (sums.miss.abs() <= 5 * np.sqrt(sums.variance) + 3).all()


def test_outcomes_do_not_depend_on_partitioning(spark, odd_dir, configure):
    expected = odds.knockout_outcomes(spark, odd_dir, n_trials=5).toArrow()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_table(
        odds.knockout_outcomes(spark, odd_dir, n_trials=5).toArrow(), expected
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_advancement_odds_match_exact_odds_within_sampling_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sampled = odds.advancement_odds(spark, data_dir).toPandas()
    joined = (
        connect(data_dir)
        .sql(EXACT_ROUND_ODDS_SQL)
        .df()
        .merge(sampled, how="outer")
        .fillna({"advanced": 0})
    )

    assert (sampled.advanced > 0).all() and (sampled.pct == sampled.advanced).all()
    assert_within_sampling_error(joined.advanced, joined.odds, 100)
    totals = joined.groupby([*BRACKET_KEY, "survivors"]).advanced.sum().reset_index()
    assert (totals.advanced == 100 * totals.survivors).all()
    assert (
        joined.sort_values("survivors")
        .groupby([*BRACKET_KEY, "team_id"])
        .advanced.diff()
        .dropna()
        >= 0
    ).all()


def test_leaderboards_rank_forecast_season_odds_and_include_team_names(spark, odd_dir):
    team_names = connect(odd_dir).sql(TEAM_NAME_MAP_SQL).df()
    expected = (
        odds.advancement_odds(spark, odd_dir)
        .where("season = 2026")
        .toPandas()
        .merge(team_names)
    )
    expected = expected.sort_values(["advanced", "team_id"], ascending=[False, True])
    ranks = expected.groupby(["league_id", "survivors"]).cumcount() + 1
    expected = expected.assign(place=ranks, titles=expected.advanced)
    for job, round_mask in (
        (odds.champion_board, expected.survivors == 1),
        (odds.round_board, expected.survivors > 1),
    ):
        leaderboard_df = job(spark, odd_dir)
        assert sorted(leaderboard_df.collect()) == sorted(
            expected[round_mask][leaderboard_df.columns].itertuples(
                index=False, name=None
            )
        )


def test_unplayable_fields_and_entrants_without_a_slot_are_reported(
    spark, odd_dir, tmp_path, caplog
):
    odds.exact_round_odds(spark, odd_dir, str(tmp_path))
    odds.seeded_draw_odds(spark, odd_dir, str(tmp_path))
    unplayable_df = (
        StoredTable(spark, f"{tmp_path}/unplayable_fields")
        .read()
        .where("season = 2026")
    )
    unassigned_df = (
        StoredTable(spark, f"{tmp_path}/entrants_without_slot")
        .read()
        .where("season = 2026")
    )

    assert sorted(unplayable_df.collect()) == [(3, 2026, 6), (5, 2026, 1)]
    assert Counter(row.status for row in unassigned_df.collect()) == {
        "bad_code": 12,
        "surplus": 1,
    }
    assert "Fields that cannot be played: 8" in caplog.text


def test_precise_odds_cover_every_entrant(spark, odd_dir):
    sampled = odds.precise_title_odds(spark, odd_dir).toPandas()
    exact = (
        connect(odd_dir)
        .sql(EXACT_ROUND_ODDS_SQL)
        .df()
        .query("season == 2026 and survivors == 1")
    )
    joined = sampled.merge(exact, on=["league_id", "team_id"], suffixes=("", "_exact"))

    assert len(joined) == len(sampled) == len(exact)
    assert (joined.groupby("league_id").titles.sum() == 10_000).all() and (
        joined.titles == 0
    ).any()
    assert_within_sampling_error(joined.titles, joined.odds_exact, 10_000)
    np.testing.assert_allclose(
        joined.std_error, np.sqrt(joined.titles * (10_000 - joined.titles) / 1e12)
    )
