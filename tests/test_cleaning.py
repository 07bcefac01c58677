from datetime import timedelta

import pytest

from courtcast.plans import loading, teams
from courtcast.plans.teams_sql import SEASON_STATS_SQL
from courtcast.sources import files
from courtcast.sources.editions import get_current_snapshot
from courtcast.sources.league import read_table, table_path
from tests.compare import assert_matches_sql
from tests.leagues import LOADED_AT, make_game, write_tables

LATER = LOADED_AT + timedelta(days=1)
GAMES = [
    make_game(1, 1, 2, w_score=71, loaded_at=LATER),
    make_game(2, 1, 2),
    make_game(3, 1, 2, w_score=60, loaded_at=LATER),
    make_game(4, 2, 1),
    make_game(5, 3, 3, w_score=0),
    make_game(6, 2, 1),
]
WALKOVERS = [(1, 2025, 136, 1, None, 2, None), (2, 2025, 136, 1, None, 2, 60)]


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"), games=GAMES, playoff_games=WALKOVERS
    )
    output_dir = str(tmp_path_factory.mktemp("clean"))
    return data_dir, output_dir, loading.clean_results(spark, data_dir, output_dir)


def test_keeps_latest_valid_record_per_game_and_quarantines_the_rest_unchanged(
    spark, cleaned
):
    _, output_dir, status_df = cleaned
    assert sorted(status_df.drop("season").collect()) == [
        ("games", 1, "ok", 1),
        ("games", 2, "superseded", 1),
        ("games", 3, "bad_score", None),
        ("games", 4, "superseded", 6),
        ("games", 5, "same_team", None),
        ("games", 6, "ok", 6),
        ("playoff_games", 1, "superseded", 2),
        ("playoff_games", 2, "ok", 2),
    ]
    quarantine_df = spark.read.parquet(
        table_path(get_current_snapshot(spark, output_dir), "games_quarantine")
    )
    assert sorted(quarantine_df.drop("status", "kept_game_id").collect()) == GAMES[1:5]


def test_cleaned_tables_feed_downstream_jobs_and_cleaning_is_idempotent(spark, cleaned):
    snapshot_dir = get_current_snapshot(spark, cleaned[1])
    assert_matches_sql(
        teams.season_stats(spark, snapshot_dir), SEASON_STATS_SQL, snapshot_dir
    )
    assert [
        row.status for row in loading.clean_results(spark, snapshot_dir).collect()
    ] == ["ok"] * 3


def test_interrupted_run_publishes_nothing_and_rerun_writes_no_duplicates(
    spark, cleaned, monkeypatch
):
    data_dir, output_dir, _ = cleaned
    initial_snapshot = get_current_snapshot(spark, output_dir)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", raise_interrupted)
        loading.clean_results(spark, data_dir, output_dir)
    assert get_current_snapshot(spark, output_dir) == initial_snapshot

    loading.clean_results(spark, data_dir, output_dir)
    assert sorted(
        read_table(spark, get_current_snapshot(spark, output_dir), "games").collect()
    ) == [GAMES[0], GAMES[5]]
