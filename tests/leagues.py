"""Test data builders for small leagues. All teams, results and malformed files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from courtcast.sources.schemas import SCHEMAS

SEASONS = (2023, 2024, 2025, 2026)
UNKNOWN_TEAM_ID = 0
TEAMS = range(1, 101)
LOADED_AT = datetime(2026, 2, 27)
GAME_HEADER = "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WFGM,WFGA,WTO,LFGM,LFGA,LTO"
RANKING_HEADER = "Season,RankingDayNum,SystemName,TeamID,OrdinalRank"


def make_arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)


def make_game(
    game_id: int,
    w_team: int,
    l_team: int,
    w_score=70,
    l_score=60,
    season=2026,
    day=10,
    loaded_at=LOADED_AT,
) -> tuple:
    return (
        game_id,
        season,
        day,
        w_team,
        w_score,
        l_team,
        l_score,
        25,
        55,
        10,
        22,
        56,
        12,
        loaded_at,
    )


def make_dirty_league() -> dict[str, list[tuple]]:
    """Build all seven tables with every kind of data quality issue that their schemas allow."""
    rng = random.Random(7)
    return {
        "games": _make_games(rng),
        "playoff_games": _make_playoff_games(rng),
        "rankings": _make_rankings(rng),
        "tourney_seeds": _make_seeds(rng),
        "conferences": _make_conferences(),
        "teams": _make_teams(),
        "csv_files": _make_csv_files(),
    }


def _make_games(rng: random.Random) -> list[tuple]:
    rows, ids = [], iter(rng.sample(range(100, 10**12), 5_000))
    for season in SEASONS:
        for _ in range(900):
            # Teams 99 and 100 never play, and a third of all games are against the unknown team.
            winner, loser = sorted(
                rng.sample(TEAMS[:-2], 2), key=lambda team: team + rng.gauss(0, 40)
            )
            loser = rng.choices([loser, UNKNOWN_TEAM_ID, winner], [65, 34, 1])[0]
            box_score = [rng.choice([None, 0, *range(20, 60)]) for _ in range(6)]
            for offset, team in ((0, winner), (3, loser)):
                box_score[offset : offset + 3] = {5: [None] * 3, 6: [0] * 3}.get(
                    team, box_score[offset : offset + 3]
                )
            result = (
                season,
                rng.randint(-1, 30),
                winner,
                rng.randint(55, 99),
                loser,
                rng.randint(40, 60),
            )
            rows.append(
                (
                    next(ids),
                    *result,
                    *box_score,
                    LOADED_AT + timedelta(hours=rng.randint(0, 50)),
                )
            )
    rows += [(next(ids), *row[1:]) for row in rows[:40]]
    rows += [make_game(game_id, 1, 2, day=50) for game_id in (9, 3, 7)]
    return [*rows, make_game(11, 2**40, -3, 2, 0, loaded_at=datetime(2026, 3, 1))]


def _make_playoff_games(rng: random.Random) -> list[tuple]:
    rows, ids = [], count(1)
    for season in SEASONS[:-1]:
        for _ in range(150):
            winner, loser = sorted(
                rng.sample(TEAMS, 2), key=lambda team: team + rng.gauss(0, 25)
            )
            rows.append(
                (
                    next(ids),
                    season,
                    rng.choice([134, 139, 140]),
                    winner,
                    None,
                    loser,
                    None,
                )
            )
        for winner, loser in ((1, 2), (2, 1), (2, 1), (3, 3), (4, 555), (61, 65)):
            rows.append((next(ids), season, 136, winner, 70, loser, 60))
    return rows


def _make_rankings(rng: random.Random) -> list[tuple]:
    rows = [
        (
            season,
            day,
            system,
            team,
            None if rng.random() < 0.1 else team + rng.randint(0, 9),
        )
        for season in SEASONS
        for day in (0, 20, 127, 128, 133, 134)
        for system in ("POM", "pom", "POM ", "AAA")
        for team in TEAMS
        if rng.random() < 0.9 and team % 10 != 7
    ]
    return [*rows, *rows[::50], *[(*row[:4], rng.randint(1, 99)) for row in rows[::7]]]


def _make_seeds(rng: random.Random) -> list[tuple]:
    full_bracket = [f"{region}{seed:02d}" for seed in range(1, 17) for region in "WXYZ"]
    brackets = [
        [*full_bracket, "W16b", "w16A", " X11b ", "Z17"],
        [None, "", "TBD", "X-11", "Y3 (was 12)", "W٠٣", "W99999999999", "W300"],
        ["W01", "W16", "W08", "Z02\n", "Z15", "Z15"],
        ["X01", "X01"],
        ["Y05"],
    ]
    rows = []
    positions = iter(rng.sample(range(10_000), 2_000))
    for season in SEASONS:
        teams = iter(TEAMS)
        for league_id, codes in enumerate(brackets, start=1):
            rows += [
                (next(positions), league_id, season, next(teams), code)
                for code in codes
            ]
        # One bracket of two evenly matched teams, and one that includes teams with no games.
        rows += [(next(positions), 6, season, team, None) for team in (87, 97)]
        rows += [
            (next(positions), 7, season, team, code)
            for team, code in zip((95, 96, 99, 100), full_bracket)
        ]
    return rows


def _make_conferences() -> list[tuple]:
    codes = [
        "east",
        "EAST",
        "east ",
        "éast",
        "",
        None,
        "west",
        "unranked",
        "wide",
        "wide",
    ]
    rows = [
        (season, team, codes[team % 10])
        for season in SEASONS
        for team in TEAMS
        if team % 23
    ]
    return [*rows, *rows[::9]]


def _make_teams() -> list[tuple]:
    names = {
        1: None,
        2: "",
        3: "  Padded ",
        4: 'Comma, "Quote"',
        5: "Ясень 🏀",
        6: "x" * 5_000,
    }
    team_ids = [team for team in TEAMS if team % 31]
    rows = [
        (team, team, names.get(team, f"Team {team}"), 1 + (team >= 70) + (team >= 98))
        for team in team_ids
    ]
    return [
        *rows,
        (0, UNKNOWN_TEAM_ID, "Outside", None),
        (200, 8, "Renamed", 2),
        (201, 9, None, None),
        (-1, 10, "Older", 2),
    ]


def _make_csv_files() -> list[tuple]:
    box_score = "20,50,9,19,51,8"
    invalid_scores = (
        "",
        "n/a",
        "7.0",
        "+7",
        "7 1",
        "\t7",
        "٧",
        "1e2",
        '7"1',
        '"7"1',
        '"7',
    )
    game_lines = [
        f"2026,50,1,71,2,60,{box_score}",
        f"2026,50,1,72,2,60,{box_score}",
        "2026,51, 3 ,71,4,60,, ,,,,",
        f'"2026","52",5,71,6,60,{box_score}',
        "",
        GAME_HEADER,
        f"2026,53,9223372036854775807,-0,-9223372036854775808,0060,{box_score}",
        f"2026,54,9223372036854775808,71,2,60,{box_score}",
        f"2147483648,54,1,71,2,60,{box_score}",
        *[f"2026,55,1,{score},2,60,{box_score}" for score in invalid_scores],
        "2026,56,1",
        f"2026,57,1,71,2,60,{box_score},",
        " ",
    ]
    extra_column_lines = [
        f'"a,b",2026,50,1,73,2,60,{box_score},1999',
        f",2025,58,1,73,2,60,{box_score},",
    ]
    ranking_lines = ["2026,133,POM,1,90", "2026,133,POM,2,", "2026,133,POM,7,3"]
    ranking_lines += ['2026,130," a,""b"" ",3,4', "2026,130,,3,4", "2026,5,POM,4,1"]
    team_lines = ["1,First", '3,"  Padded "', "2,", '4,"A, ""B"""', "500,New", "501,"]
    team_lines += [" 8 ,Again", "x,No", '5,Stray"', f'6,"{"y,"* 4_000}"']
    csv_files = [
        ("games", "\n".join([GAME_HEADER, *game_lines])),
        (
            "games",
            "\r\n".join(
                [
                    f"\N{BYTE ORDER MARK}Note,{GAME_HEADER},Season",
                    *extra_column_lines,
                    "",
                ]
            ),
        ),
        ("games", f"{GAME_HEADER.lower()}\n{game_lines[0]}\n"),
        ("games", f"{GAME_HEADER}\n{game_lines[0]}\r"),
        ("games", f"\n{GAME_HEADER}\n{game_lines[0]}"),
        ("games", GAME_HEADER),
        ("games", ""),
        ("games", None),
        ("Games", f"{GAME_HEADER}\n{game_lines[0]}"),
        ("rankings", "\n".join([RANKING_HEADER, *ranking_lines]) + "\n"),
        (
            "rankings",
            '"OrdinalRank","TeamID",SystemName,RankingDayNum,Season,,X,X\n80,1,POM,133,2026,,,\n',
        ),
        ("teams", "\r\n".join(["TeamID,TeamName", *team_lines])),
        ("teams", "TeamName,TeamID\nSecond,1\n"),
        ("teams", "TeamID, TeamName\n1,Ignored\n"),
    ]
    return [
        (100 - i, kind, LOADED_AT + timedelta(days=i // 2), text)
        for i, (kind, text) in enumerate(csv_files)
    ]
