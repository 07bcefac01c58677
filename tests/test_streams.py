"""Streams give the batch result whatever the order of arrival, and wherever they are stopped."""

import random
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from courtcast.plans import streams, streams_sql, teams_sql
from courtcast.sources.stored_table import StoredTable
from tests.compare import assert_matches_sql
from tests.leagues import make_arrow_table, make_dirty_league, write_tables

STREAMS = [
    (streams.stream_season_stats, "games", teams_sql.SEASON_STATS_SQL),
    (streams.stream_recent_games, "games", streams_sql.CURRENT_RECENT_GAMES_SQL),
    (streams.stream_latest_ranks, "rankings", streams_sql.LATEST_RANKS_SQL),
    (
        streams.stream_conference_strength,
        "rankings",
        streams_sql.CURRENT_CONFERENCE_STRENGTH_SQL,
    ),
    (
        streams.stream_playoff_metrics,
        "playoff_games",
        streams_sql.DAILY_PLAYOFF_METRICS_SQL,
    ),
]


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_a_stream_survives_a_stop_and_picks_up_later_files(
    spark, tmp_path, monkeypatch, job, table, sql
):
    tables = make_dirty_league()
    rows = tables.pop(table)
    random.Random(1).shuffle(rows)
    data_dir = write_tables(tmp_path / "input", **tables)
    folder = f"{tmp_path}/kept"
    arrivals = Path(data_dir, f"{table}.parquet")
    arrivals.mkdir()

    def deliver(*parts):
        for part in parts:
            pq.write_table(
                make_arrow_table(table, rows[part::4]),
                arrivals / f"part-{part}.parquet",
            )

    upsert, stored_batches = StoredTable.upsert, []

    def stop_after_storing_the_second_batch(stored, changed, mark=None):
        written = upsert(stored, changed, mark)
        if stored.path.endswith("current"):
            stored_batches.append(mark)
            if len(stored_batches) == 2:
                raise InterruptedError("stopped before the batch was marked as done")
        return written

    monkeypatch.setattr(StoredTable, "upsert", stop_after_storing_the_second_batch)
    deliver(0, 1, 2)
    with pytest.raises(StreamingQueryException):
        job(spark, data_dir, folder)
    deliver(3)
    assert_matches_sql(job(spark, data_dir, folder), sql, data_dir)


def test_a_single_file_is_read_in_several_batches_and_only_once(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        result = streams.stream_season_stats(spark, odd_dir, str(tmp_path))
        assert len(list(tmp_path.glob("current/versions/*.json"))) == 3
    assert_matches_sql(result, teams_sql.SEASON_STATS_SQL, odd_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_recent_games, "games"),
        (streams.stream_conference_strength, "rankings"),
    ],
)
def test_a_batch_reads_only_the_stored_seasons_that_it_touches(
    spark, tmp_path, job, table
):
    tables = make_dirty_league()
    rows = make_arrow_table(table, tables.pop(table))
    data_dir = write_tables(tmp_path / "input", **tables)
    folder = tmp_path / "kept"
    arrivals = Path(data_dir, f"{table}.parquet")
    arrivals.mkdir()
    pq.write_table(rows, arrivals / "all.parquet")
    job(spark, data_dir, str(folder))

    # The other seasons' files are spoiled on purpose, so that reading them would fail.
    spoiled = [
        file.write_text("spoiled")
        for file in folder.glob("*/parts/*/slice=202[0-5]/*.parquet")
    ]
    pq.write_table(rows.filter(pc.field("season") == 2026), arrivals / "more.parquet")
    job(spark, data_dir, str(folder))
    assert spoiled and [
        added.name for added in folder.glob("current/parts/00000002-*/slice=*")
    ] == ["slice=2026"]
