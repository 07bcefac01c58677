import csv
import gzip
from pathlib import Path

import pytest

from courtcast import cli
from courtcast.sources import league_csv
from courtcast.sources.league import League, read_table
from courtcast.sources.schemas import HEADERS, LEAGUE_TABLES, SCHEMAS
from tests.compare import assert_same_rows
from tests.leagues import make_df, make_dirty_league

# Synthetic team names covering CSV parsing edge cases.
NAMES = [
    " padded ",
    " ",
    "a,b",
    '"',
    '"a" "b"',
    "back\\",
    '\\"',
    "#1",
    "Ясень 🏀",
    "null",
    "\t\x01\u2028",
]
MULTILINE_NAMES = ["one\ntwo", "one\r\ntwo", "cr\r"]


def write_csv(path: Path, header, rows, line_ending="\n", encoding="utf-8") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_ending).writerows([header, *rows])
    return str(path)


@pytest.mark.parametrize("names", [NAMES, NAMES + MULTILINE_NAMES])
@pytest.mark.parametrize(
    ("ending", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_preserves_text_and_maps_columns_by_name(
    spark, tmp_path, ending, encoding, names
):
    header = ["team_name", "note", "league_id", "team_id", "row_pos"]
    rows = [(name, "x", 2**40, i, i) for i, name in enumerate([*names, ""])]
    path = write_csv(tmp_path / "teams.csv", header, rows, ending, encoding)
    loaded_df = league_csv.read_league_csv(
        spark, path, "teams", multi_line=names != NAMES
    )

    assert loaded_df.schema == SCHEMAS["teams"]
    assert sorted(loaded_df.collect()) == [
        (i, i, name, 2**40) for i, name in enumerate([*names, None])
    ]


@pytest.mark.parametrize("names", [NAMES, NAMES + MULTILINE_NAMES, ["lone\rreturn"]])
def test_spark_csv_round_trips_with_same_options(spark, tmp_path, names):
    teams_df = make_df(
        spark,
        "teams",
        [(i, 1, name, None) for i, name in enumerate([*names, None, ""])],
    )
    reordered_df = teams_df.select("league_id", "team_id", "row_pos", "team_name")
    reordered_df.write.options(**league_csv.CSV_OPTIONS).csv(f"{tmp_path}/teams")
    loaded_df = league_csv.read_league_csv(
        spark, f"{tmp_path}/teams", "teams", multi_line=names != NAMES
    )
    assert_same_rows(loaded_df, teams_df.replace("", None))


def test_large_file_splits_into_partitions_and_preserves_row_order(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    path = write_csv(
        tmp_path / "teams.csv",
        ["TeamID", "TeamName"],
        [(team_id, 'a,"b"') for team_id in range(3_000)],
    )
    loaded_df = league_csv.read_league_csv(spark, path, "teams", HEADERS)

    assert loaded_df.rdd.getNumPartitions() > 8
    assert [row.team_id for row in loaded_df.orderBy("row_pos").collect()] == list(
        range(3_000)
    )


def test_header_error_lists_missing_columns(spark, tmp_path):
    path = write_csv(tmp_path / "conferences.csv", ["season", "TEAM_ID"], [(2026, 1)])
    with pytest.raises(ValueError, match="header lacks team_id, conf"):
        league_csv.read_league_csv(spark, path, "conferences")


def test_type_mismatch_fails_load(spark, tmp_path):
    path = write_csv(
        tmp_path / "conferences.csv",
        ["season", "team_id", "conf"],
        [("n/a", 1, "east")],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        league_csv.read_league_csv(spark, path, "conferences").collect()


@pytest.mark.parametrize("multi_line", [False, True])
def test_directory_read_resolves_headers_per_file(spark, tmp_path, multi_line):
    write_csv(tmp_path / "a.csv", ["season", "team_id", "conf"], [(2026, 1, "east")])
    write_csv(
        tmp_path / "b [2] 5%.csv", ["team_id", "season", "conf"], [(2, 2026, "east")]
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"conf,extra,team_id,season\nwest,x,3,2025\n")
    )
    (tmp_path / "empty.csv").touch()
    loaded_df = league_csv.read_league_csv(
        spark, str(tmp_path), "conferences", multi_line=multi_line
    )
    assert sorted(loaded_df.collect()) == [
        (2025, 3, "west"),
        (2026, 1, "east"),
        (2026, 2, "east"),
    ]


def write_malformed_teams(path: Path, name_overrides: dict[int, str]) -> str:
    """Write a CSV of 1,000 synthetic teams, inserting `name_overrides` unescaped to produce malformed rows."""
    path.write_text(
        "TeamID,TeamName\n"
        + "".join(f"{n},{name_overrides.get(n, f'Team {n}')}\n" for n in range(1_000))
    )
    return str(path)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "more", [{}, {5: 'c"1'}, {500: 'c"1'}, {500: '"a,b"'}, {500: '"Team 500'}]
)
def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path, multi_line, more):
    path = write_malformed_teams(tmp_path / "damaged.csv", {10: '"Team 10', **more})
    with pytest.raises(Exception, match="damaged.csv"):
        league_csv.read_league_csv(spark, path, "teams", HEADERS, multi_line).collect()


def test_quote_in_unquoted_field_is_preserved_and_file_stays_splittable(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    path = write_malformed_teams(tmp_path / "teams.csv", {10: 'c"1'})
    single_line_df, multi_line_df = (
        league_csv.read_league_csv(spark, path, "teams", HEADERS, mode)
        for mode in (False, True)
    )

    assert single_line_df.rdd.getNumPartitions() > 8
    for loaded_df in (single_line_df, multi_line_df):
        names = dict(loaded_df.select("team_id", "team_name").collect())
        assert (len(names), names[10]) == (1_000, 'c"1')


def test_published_league_is_stored_with_rows_numbered_in_file_order(spark, tmp_path):
    tables = make_dirty_league()
    for table, file_name in league_csv.PUBLISHED_FILES.items():
        header = [
            HEADERS.get(column, f"Unused_{column}") for column in SCHEMAS[table].names
        ]
        write_csv(tmp_path / "csv" / file_name, header, tables[table])
    published = league_csv.published_league(
        spark, f"{tmp_path}/csv", multi_line=["tourney_seeds", "teams"]
    )
    league = league_csv.store_league(spark, published, f"{tmp_path}/tables")

    assert [league.table(table).count() for table in LEAGUE_TABLES] == [
        len(tables[table]) for table in LEAGUE_TABLES
    ]
    seeds = (
        league.tourney_seeds.orderBy("row_pos")
        .select("league_id", "season", "team_id", "seed_code")
        .collect()
    )
    assert seeds == [
        (1, season, team, code or None)
        for _, _, season, team, code in tables["tourney_seeds"]
    ]
    games = (
        league.games.filter("loaded_at IS NOT NULL")
        .orderBy("game_id")
        .drop("game_id", "loaded_at")
        .collect()
    )
    assert games == [row[1:-1] for row in tables["games"]]


def test_load_command_round_trips_all_tables_with_reordered_and_extra_columns(
    spark, odd_dir, tmp_path
):
    source_dfs = {
        table: read_table(spark, odd_dir, table).drop("loaded_at")
        for table in LEAGUE_TABLES
    }
    for table, df in source_dfs.items():
        reordered_df = df.selectExpr("'x' AS note", *reversed(df.columns))
        reordered_df.write.options(**league_csv.CSV_OPTIONS).csv(
            f"{tmp_path}/csv/{table}"
        )
    layout_args = ["--layout", "tables", "--multi-line", "tourney_seeds", "teams"]
    cli.main(["load", f"{tmp_path}/csv", f"{tmp_path}/tables", *layout_args])

    for table, df in source_dfs.items():
        assert_same_rows(
            read_table(spark, f"{tmp_path}/tables", table).drop("loaded_at"),
            df.replace("", None),
        )


def test_loaded_tables_are_stored_with_zstd(spark, odd_dir, tmp_path):
    stored = league_csv.store_league(
        spark, League.from_parquet(spark, odd_dir), str(tmp_path)
    )
    assert {
        path.split(".")[-2]
        for table in LEAGUE_TABLES
        for path in stored.table(table).inputFiles()
    } == {"zstd"}
