"""Input table schemas and the mapping from their columns to published CSV headers."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

TEAM_SEASON_KEY = ["season", "team_id"]
BRACKET_KEY = ["league_id", "season"]

# The team-season key for sorts. Spark resolves most comparisons on the first column, and season has low cardinality.
TEAM_FIRST_KEY = ["team_id", "season"]

# Natural keys that identify a game and a ranking entry.
GAME_KEY = ["w_team", "l_team", "season", "day_num"]
RANKING_KEY = ["team_id", "system_name", "season", "rank_day"]

LEAGUE_TABLES = (
    "games",
    "playoff_games",
    "rankings",
    "tourney_seeds",
    "conferences",
    "teams",
)
BOX_SCORE = ("w_fgm", "w_fga", "w_to", "l_fgm", "l_fga", "l_to")


def _build_schema(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RESULT_COLUMNS = dict(
    game_id=BIGINT,
    season=INT,
    day_num=INT,
    w_team=BIGINT,
    w_score=INT,
    l_team=BIGINT,
    l_score=INT,
)

SCHEMAS = {
    "games": _build_schema(
        **_RESULT_COLUMNS, **dict.fromkeys(BOX_SCORE, INT), loaded_at=TIME
    ),
    "playoff_games": _build_schema(**_RESULT_COLUMNS),
    "rankings": _build_schema(
        season=INT, rank_day=INT, system_name=TEXT, team_id=BIGINT, ordinal_rank=INT
    ),
    "tourney_seeds": _build_schema(
        row_pos=BIGINT, league_id=BIGINT, season=INT, team_id=BIGINT, seed_code=TEXT
    ),
    "conferences": _build_schema(season=INT, team_id=BIGINT, conf=TEXT),
    "teams": _build_schema(
        row_pos=BIGINT, team_id=BIGINT, team_name=TEXT, league_id=BIGINT
    ),
    "csv_files": _build_schema(
        file_id=BIGINT, kind=TEXT, arrived_at=TIME, csv_text=TEXT
    ),
}

# Maps column names to published CSV headers. Unmapped columns are generated at load time.
HEADERS = {
    "season": "Season",
    "day_num": "DayNum",
    "w_team": "WTeamID",
    "w_score": "WScore",
    "l_team": "LTeamID",
    "l_score": "LScore",
    "w_fgm": "WFGM",
    "w_fga": "WFGA",
    "w_to": "WTO",
    "l_fgm": "LFGM",
    "l_fga": "LFGA",
    "l_to": "LTO",
    "rank_day": "RankingDayNum",
    "system_name": "SystemName",
    "team_id": "TeamID",
    "ordinal_rank": "OrdinalRank",
    "seed_code": "Seed",
    "conf": "ConfAbbrev",
    "team_name": "TeamName",
}


def published_fields(table: str) -> list[StructField]:
    """Return the fields required in a table's published CSV file, in schema order."""
    return [field for field in SCHEMAS[table] if field.name in HEADERS]
