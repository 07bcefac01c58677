from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from courtcast.defaults import FEATURES
from courtcast.operators import features, records, running_totals
from courtcast.plans import loading
from courtcast.plans.loading_sql import MERGED_GAMES_SQL
from courtcast.plans.teams_sql import SEASON_STATS_SQL
from courtcast.sources import deliveries
from courtcast.sources.league import League, read_table
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.stored_table import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.leagues import (
    GAME_HEADER,
    LOADED_AT,
    RANKING_HEADER,
    make_arrow_table,
    make_df,
    make_game,
    write_tables,
)


def test_each_line_gets_first_matching_status(spark):
    # Synthetic, intentionally malformed files.
    expected_by_line = {
        '2026, 133 ," a,""b""",-7,': ("ok", 2026, 133, ' a,"b"', -7, None),
        "2026,133,POM,7": ("bad_width",),
        '2026,133,P"M,7,x': ("bad_width",),
        "2026,133,,7,1": ("bad_value",),
        "2026,133,POM,7,1.0": ("bad_value",),
        "2026,2147483648,POM,7,1": ("bad_value",),
        RANKING_HEADER: ("bad_value",),
    }
    files = [
        (
            1,
            "rankings",
            LOADED_AT,
            "\r\n".join([RANKING_HEADER, "", *expected_by_line]),
        ),
        (2, "rankings", LOADED_AT, "Season\n1,2"),
    ]
    parsed_df = deliveries.parse_deliveries(
        make_df(spark, "csv_files", files), "rankings"
    ).drop("arrived_at", "line")

    expected = [
        (1, line_no, *result)
        for line_no, result in enumerate(expected_by_line.values(), start=3)
    ] + [(2, 2, "bad_header")]
    assert parsed_df.orderBy("file_id", "line_no").collect() == [
        row + (None,) * (8 - len(row)) for row in expected
    ]


def test_retry_after_failure_between_table_writes_creates_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_append = StoredTable.append

    def fail_on_accepted_table(table, rows):
        if table.path.endswith("accepted"):
            raise InterruptedError
        return original_append(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", fail_on_accepted_table)
        loading.ingest_game_files(spark, odd_dir, str(tmp_path))

    resumed_df = loading.ingest_game_files(spark, odd_dir, str(tmp_path))
    assert_same_rows(resumed_df, loading.ingest_game_files(spark, odd_dir))
    quarantine_df = StoredTable(spark, f"{tmp_path}/games/quarantine").read()
    assert (100, 22, "bad_width", "2026,56,1") in quarantine_df.select(
        "file_id", "line_no", "status", "line"
    ).collect()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_upsert_games_matches_sql_and_assigns_sequential_ids_to_inserts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    merged_df = loading.upsert_games(spark, data_dir)
    max_game_id = read_table(spark, data_dir, "games").agg(F.max("game_id")).first()[0]
    new_ids = sorted(
        row.game_id for row in merged_df.filter("origin = 'inserted'").collect()
    )

    assert new_ids and new_ids == list(
        range(max_game_id + 1, max_game_id + 1 + len(new_ids))
    )
    without_new_ids_df = merged_df.withColumn(
        "game_id", expr("if(origin = 'inserted', NULL, game_id)")
    )
    assert_matches_sql(without_new_ids_df, MERGED_GAMES_SQL, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        loading.ingest_ranking_files,
        loading.upsert_games,
        loading.upsert_rankings,
        loading.upsert_team_names,
    ],
)
def test_load_jobs_are_idempotent(spark, odd_dir, tmp_path, job):
    first_run_df = job(spark, odd_dir, str(tmp_path))
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_run_df)


def test_upsert_keeps_latest_arrival_regardless_of_processing_order(spark, tmp_path):
    duplicate_games = [make_game(8, 1, 2), make_game(5, 1, 2)]
    for file_id, day, score in ((1, 2, 72), (2, 3, 73), (3, 1, 71)):
        delivery = (
            file_id,
            "games",
            LOADED_AT + timedelta(days=day),
            f"{GAME_HEADER}\n2026,10,1,{score},2,60,,,,,,",
        )
        data_dir = write_tables(
            tmp_path / f"input-{file_id}", games=duplicate_games, csv_files=[delivery]
        )
        merged_df = loading.upsert_games(spark, data_dir, f"{tmp_path}/stored")
    assert merged_df.select("game_id", "w_score", "w_fgm", "origin").collect() == [
        (5, 73, None, "replaced")
    ]


def test_incremental_stats_match_full_rebuild_without_double_counting(
    spark, odd_dir, tmp_path
):
    assert loading.incremental_season_stats(spark, odd_dir, str(tmp_path)).count() > 0
    assert loading.incremental_season_stats(spark, odd_dir, str(tmp_path)).count() == 0
    stats_df = StoredTable(spark, f"{tmp_path}/season_stats").read()
    assert_matches_sql(
        stats_df.select(*TEAM_SEASON_KEY, *records.STAT_COLUMNS),
        SEASON_STATS_SQL,
        odd_dir,
    )


def test_incremental_stats_support_games_partitioned_by_season(
    spark, odd_dir, tmp_path
):
    read_table(spark, odd_dir, "games").write.partitionBy("season").parquet(
        f"{tmp_path}/games.parquet"
    )
    assert_same_rows(
        *(
            loading.incremental_season_stats(spark, data_dir)
            for data_dir in (str(tmp_path), odd_dir)
        )
    )


def test_stats_update_needs_only_new_games_and_accepts_equal_load_timestamps(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), TEAM_SEASON_KEY)
    running_totals.update_season_stats(table, make_df(spark, "games", []))
    running_totals.update_season_stats(
        table, make_df(spark, "games", [make_game(1, 1, 2, 80, 60)])
    )
    changed_df = running_totals.update_season_stats(
        table, make_df(spark, "games", [make_game(2, 1, 3, 70, 60)])
    )
    actual = changed_df.select("team_id", "n_new", "n_games", "avg_points").collect()
    assert sorted(actual) == [(1, 1, 2, 75), (3, 1, 1, 60)]


@pytest.mark.parametrize("rewritten", [False, True], ids=["new file", "rewritten file"])
def test_late_arriving_games_count_once_regardless_of_id_and_load_time(
    spark, tmp_path, rewritten
):
    def make_timestamped_game(game_id, offset_seconds):
        return *make_game(game_id, 1, game_id, 60 + game_id, 50)[
            :-1
        ], LOADED_AT + timedelta(seconds=offset_seconds)

    def run_update():
        return dict(
            loading.incremental_season_stats(spark, data_dir, state_dir)
            .select("team_id", "n_new")
            .collect()
        )

    initial_games = [make_timestamped_game(10, 0)]
    late_games = [make_timestamped_game(5, 0), make_timestamped_game(11, -1)]
    data_dir = str(tmp_path)
    state_dir = f"{tmp_path}/kept"
    games_dir = tmp_path / "games.parquet"
    games_dir.mkdir()
    pq.write_table(
        make_arrow_table("games", initial_games), games_dir / "first load.parquet"
    )
    run_update()
    file_name, rows = (
        ("first load.parquet", initial_games + late_games)
        if rewritten
        else ("late.parquet", late_games)
    )
    pq.write_table(make_arrow_table("games", rows), games_dir / file_name)

    unprocessed_df, _ = running_totals.read_unprocessed_files(
        StoredTable(spark, f"{state_dir}/season_stats"), str(games_dir)
    )
    assert unprocessed_df.count() == len(rows)
    assert (run_update(), run_update()) == ({1: 2, 5: 1, 11: 1}, {})
    stats_df = StoredTable(spark, f"{state_dir}/season_stats").read()
    assert_matches_sql(
        stats_df.select(*TEAM_SEASON_KEY, *records.STAT_COLUMNS),
        SEASON_STATS_SQL,
        data_dir,
    )


@pytest.mark.parametrize(
    ("job", "kind", "text"),
    [
        (loading.upsert_games, "games", f"{GAME_HEADER}\n2026,11,1,70,2,60,,,,,,"),
        (loading.upsert_rankings, "rankings", f"{RANKING_HEADER}\n2026,133,POM,1,9"),
        (
            loading.refresh_team_features,
            "rankings",
            f"{RANKING_HEADER}\n2026,133,POM,1,9",
        ),
    ],
)
def test_load_does_not_read_or_rewrite_unaffected_season_partitions(
    spark, tmp_path, job, kind, text
):
    tables = {
        "games": [(season, season, *make_game(1, 1, 2)[2:]) for season in (2025, 2026)],
        "rankings": [(season, 133, "POM", 1, 3) for season in (2025, 2026)],
        "conferences": [(season, 1, "east") for season in (2025, 2026)],
        "tourney_seeds": [],
    }
    state_dir = Path(tmp_path, "kept")
    job(
        spark, write_tables(tmp_path / "before", **tables, csv_files=[]), str(state_dir)
    )
    initial_partitions = set(state_dir.glob("*/parts/*/slice=*"))
    # Corrupt the unaffected season's files so that any attempt to read them fails.
    corrupted = [
        file.write_text("spoiled")
        for file in state_dir.glob("*/parts/*/slice=2025/*.parquet")
    ]
    job(
        spark,
        write_tables(
            tmp_path / "after", **tables, csv_files=[(1, kind, LOADED_AT, text)]
        ),
        str(state_dir),
    )

    assert corrupted and {
        path.name
        for path in set(state_dir.glob("*/parts/*/slice=*")) - initial_partitions
    } == {"slice=2026"}


def test_feature_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert loading.refresh_team_features(spark, odd_dir, str(tmp_path)).count() > 0
    assert loading.refresh_team_features(spark, odd_dir, str(tmp_path)).count() == 0

    merged_df = loading.upsert_rankings(spark, odd_dir)
    league = League(
        lambda name: (
            merged_df if name == "rankings" else read_table(spark, odd_dir, name)
        )
    )
    rebuilt_df = features.build_team_features(league)
    columns = [*TEAM_SEASON_KEY, "conf", *FEATURES]
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/features").read().select(columns),
        rebuilt_df.select(columns),
    )
