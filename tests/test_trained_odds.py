"""Test the odds backtest and forecast update against a plain Python reference model and bracket calculation."""

import shutil
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from courtcast.defaults import FEATURES
from courtcast.operators.stage_results import STAGE_END_DAYS
from courtcast.plans import loading_sql, odds_sql, teams_sql, training_sql, updates
from courtcast.sources.stored_table import StoredTable
from tests.compare import connect
from tests.leagues import LOADED_AT, RANKING_HEADER, make_dirty_league, write_tables


def fit_reference_weights(data_dir: str, before: int) -> np.ndarray:
    samples = (
        connect(data_dir)
        .sql(training_sql.TABULAR_TRAINING_SET_SQL)
        .filter(f"season < {before}")
        .df()
    )
    diffs = samples[[f"{name}_diff" for name in FEATURES]].to_numpy(float)
    x = diffs / diffs.std(axis=0)
    weights = np.zeros(len(FEATURES))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = np.eye(len(weights)) + x.T * (p * (1 - p)) @ x
        weights -= np.linalg.solve(
            hessian, weights + x.T @ (p - samples.target.to_numpy())
        )
    return weights / diffs.std(axis=0)


def compute_reference_odds(
    data_dir: str, season: int, weights: np.ndarray | None
) -> pd.DataFrame:
    """Return each entrant's odds per stage and whether it has had an opponent. Use seed and rank if weights is None."""
    connection = connect(data_dir)

    def query_season(sql: str) -> pd.DataFrame:
        return (
            connection.sql(sql).filter(f"season = {season}").df().set_index("team_id")
        )

    features = query_season(teams_sql.TEAM_FEATURES_SQL)[list(FEATURES)].astype(float)
    features = dict(zip(features.index, features.to_numpy()))
    entrants = query_season(f"""
        SELECT draw.*, 0.15 * regexp_extract(seed_code, '[0-9]+')::DOUBLE + 0.002 * coalesce(rank, 362) AS weakness
        FROM ({odds_sql.SEEDED_DRAW_SQL}) AS draw JOIN tourney_seeds USING (season, team_id)
        LEFT JOIN (SELECT season, team_id, min(ordinal_rank) AS rank FROM rankings
                   WHERE system_name = 'POM' AND rank_day = 133 GROUP BY ALL) USING (season, team_id)
        WHERE slot IS NOT NULL""")
    weakness, rows = entrants.weakness.to_dict(), []

    def compute_win_probability(a: int, b: int) -> float:
        if weights is None or a not in features or b not in features:
            return 1 / (1 + np.exp(weakness[a] - weakness[b]))
        return 1 / (1 + np.exp(-np.nan_to_num(features[a] - features[b]) @ weights))

    def compute_advance_probability(team: int, opponents: dict[int, float]) -> float:
        """Return the probability that the team advances. For a bye, its own side is passed as `opponents`."""
        return (
            1.0
            if team in opponents
            else sum(
                p * compute_win_probability(team, opp) for opp, p in opponents.items()
            )
        )

    for league, bracket in entrants.groupby("league_id"):
        sub_brackets = [(int(slot), {team: 1.0}) for team, slot in bracket.slot.items()]
        for slots_left in STAGE_END_DAYS:
            matchups = defaultdict(list)
            for slot, sub_bracket in sub_brackets:
                matchups[slot].append(sub_bracket)
            sub_brackets = []
            for slot, sides in matchups.items():
                odds = {
                    team: reach_probability
                    * compute_advance_probability(team, opponents)
                    for side, opponents in zip(sides, reversed(sides))
                    for team, reach_probability in side.items()
                }
                rows += [
                    (league, team, slots_left, p, len(odds) > 1)
                    for team, p in odds.items()
                ]
                sub_brackets.append((slot // 2, odds))
    return pd.DataFrame(
        rows, columns=["league_id", "team_id", "slots_left", "odds", "contested"]
    )


def test_forecast_update_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    tables = make_dirty_league()
    data_dir = write_tables(tmp_path / "tables", **tables)
    state_dir = str(tmp_path / "state")
    merged_dir = shutil.copytree(data_dir, f"{tmp_path}/merged")
    for table, sql in {
        "games": loading_sql.MERGED_GAMES_SQL,
        "rankings": loading_sql.UPSERT_RANKINGS_SQL,
    }.items():
        merged = (
            connect(data_dir)
            .sql(f"SELECT row_number() OVER () AS game_id, * FROM ({sql})")
            .df()
        )
        pq.write_table(
            connect(data_dir).from_df(merged).to_arrow_table(),
            f"{merged_dir}/{table}.parquet",
        )
    weights = fit_reference_weights(data_dir, before=2027)
    before, after = (
        compute_reference_odds(source_dir, 2026, weights)
        .query("slots_left == 1")
        .sort_values("team_id")
        for source_dir in (data_dir, merged_dir)
    )

    def read_forecast() -> pd.DataFrame:
        return (
            StoredTable(spark, f"{state_dir}/forecast")
            .read()
            .orderBy("team_id")
            .toPandas()
        )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(updates.LogisticModel, "load", raise_interrupted)
        updates.forecast_update(spark, data_dir, state_dir)
    np.testing.assert_allclose(read_forecast().odds_after, before.odds, rtol=1e-6)

    monkeypatch.setattr(updates, "fit_logistic", raise_interrupted)
    updates.forecast_update(spark, data_dir, state_dir)
    result = read_forecast()
    names = dict(
        connect(data_dir)
        .sql(loading_sql.UPSERT_TEAM_NAMES_SQL)
        .project("team_id, team_name")
        .fetchall()
    )
    assert list(result.team_name) == [
        str(team) if names.get(team) is None else names[team] for team in before.team_id
    ]
    np.testing.assert_allclose(
        result[["odds_before", "odds_after"]].T, [before.odds, after.odds], rtol=1e-6
    )
    assert not np.allclose(before.odds, after.odds) and list(
        result.query("league_id == 5").odds_after
    ) == [1]
    assert {
        row.team_id
        for row in StoredTable(spark, f"{state_dir}/entrants_without_games")
        .read()
        .collect()
    } == {99, 100}
    assert (
        StoredTable(spark, f"{state_dir}/deliveries/games/quarantine").read().count()
        > 0
    )

    updates.forecast_update(spark, data_dir, state_dir)
    assert StoredTable(spark, f"{state_dir}/forecast").version == 2

    late_rankings_file = (
        500,
        "rankings",
        LOADED_AT + timedelta(days=30),
        f"{RANKING_HEADER}\n2026,133,POM,3,300",
    )
    write_tables(
        tmp_path / "tables", csv_files=[*tables["csv_files"], late_rankings_file]
    )
    updates.forecast_update(spark, data_dir, state_dir)
    assert read_forecast().odds_before.equals(result.odds_after)
    assert not np.allclose(read_forecast().odds_after, result.odds_after)
