"""DuckDB SQL queries that reproduce the results of the loading jobs from the input tables."""

from courtcast.plans.teams_sql import (
    SEASON_STATS_SQL,
    TEAM_DIRECTORY_SQL,
    TEAM_FEATURES_SQL,
)
from courtcast.sources.deliveries import NULLABLE_COLUMNS
from courtcast.sources.schemas import HEADERS, TEXT, published_fields

_QUOTED = '"(?:[^"]|"")*"'


def _split_fields_sql(line: str) -> str:
    return f"""
    [if(regexp_full_match(cell, '{_QUOTED}'), replace(cell[2:-2], '""', '"'), cell)
     FOR cell IN regexp_extract_all({line} || ',', '({_QUOTED}|[^,]*),', 1)]"""


DELIVERED_FILES_SQL = rf"""
SELECT *, if(lines[1] = '', [], {_split_fields_sql("lines[1]")}) AS header
FROM (SELECT file_id, kind, arrived_at,
             regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''), '\r?\n') AS lines
      FROM csv_files)
"""


def _delivered_lines_sql(kind: str) -> str:
    fields = published_fields(kind)
    select_exprs, checks = [], []
    for field in fields:
        raw_value = f"cells[list_position(header, '{HEADERS[field.name]}')]"
        if field.dataType == TEXT:
            parsed_value = f"nullif({raw_value}, '')"
        else:
            raw_value = f"trim({raw_value}, ' ')"
            parsed_value = f"try_cast(regexp_extract({raw_value}, '^-?[0-9]+$') AS {field.dataType.simpleString()})"
        select_exprs.append(f"if(status = 'ok', {parsed_value}, NULL) AS {field.name}")
        checks.append(
            f"({parsed_value} IS NOT NULL OR ({field.name in NULLABLE_COLUMNS} AND {raw_value} = ''))"
        )
    return f"""
    SELECT arrived_at, file_id, line_no,
           CASE WHEN NOT list_has_all(header, {[HEADERS[field.name] for field in fields]}) THEN 'bad_header'
                WHEN NOT regexp_full_match(line || ',', '(({_QUOTED}|[^",]*),)*') THEN 'bad_width'
                WHEN len(cells) != len(header) THEN 'bad_width'
                WHEN {" AND ".join(checks)} THEN 'ok'
                ELSE 'bad_value' END AS status,
           {", ".join(select_exprs)}
    FROM (SELECT *, {_split_fields_sql("line")} AS cells
          FROM (SELECT arrived_at, file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
                FROM ({DELIVERED_FILES_SQL})
                WHERE kind = '{kind}')
          WHERE line_no > 1 AND line != '')
    """


def _latest_delivered_sql(kind: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (arrived_at, file_id, line_no, status)
    FROM ({_delivered_lines_sql(kind)})
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
    """


INGEST_GAME_FILES_SQL = (
    f"SELECT * EXCLUDE (arrived_at) FROM ({_delivered_lines_sql('games')})"
)
INGEST_RANKING_FILES_SQL = (
    f"SELECT * EXCLUDE (arrived_at) FROM ({_delivered_lines_sql('rankings')})"
)
INGEST_TEAM_FILES_SQL = (
    f"SELECT * EXCLUDE (arrived_at) FROM ({_delivered_lines_sql('teams')})"
)

_GAME_KEY = "season, day_num, w_team, l_team"
_RANKING_KEY = "season, rank_day, system_name, team_id"

# The order in which ids are assigned to inserted games is unspecified, so their ids are null here.
MERGED_GAMES_SQL = f"""
WITH delivered AS ({_latest_delivered_sql("games", _GAME_KEY)})
SELECT * EXCLUDE (loaded_at), 'kept' AS origin FROM games ANTI JOIN delivered USING ({_GAME_KEY})
UNION ALL BY NAME
SELECT *, if(game_id IS NULL, 'inserted', 'replaced') AS origin
FROM delivered LEFT JOIN (SELECT {_GAME_KEY}, min(game_id) AS game_id FROM games GROUP BY ALL) USING ({_GAME_KEY})
"""

UPSERT_RANKINGS_SQL = f"""
WITH delivered AS ({_latest_delivered_sql("rankings", _RANKING_KEY)})
SELECT *, 'kept' AS origin FROM rankings ANTI JOIN delivered USING ({_RANKING_KEY})
UNION ALL
SELECT *, 'replaced' FROM delivered SEMI JOIN rankings USING ({_RANKING_KEY})
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN rankings USING ({_RANKING_KEY})
"""

UPSERT_TEAM_NAMES_SQL = f"""
SELECT team_id, listed.team_name AS old_name,
       if(delivered.team_id IS NULL, listed.team_name, delivered.team_name) AS team_name,
       CASE WHEN listed.team_id IS NULL THEN 'inserted'
            WHEN delivered.team_id IS NOT NULL AND delivered.team_name IS DISTINCT FROM listed.team_name THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({TEAM_DIRECTORY_SQL}) listed FULL JOIN ({_latest_delivered_sql("teams", "team_id")}) delivered USING (team_id)
"""

INCREMENTAL_SEASON_STATS_SQL = f"""
SELECT season, team_id, if(n_new = n_games, 'inserted', 'updated') AS outcome, n_new, stats.* EXCLUDE (season, team_id)
FROM (SELECT season, team_id, count(*) AS n_new
      FROM (SELECT season, unnest([w_team, l_team]) AS team_id FROM games WHERE loaded_at >= TIMESTAMP '2026-03-01')
      GROUP BY ALL)
JOIN ({SEASON_STATS_SQL}) stats USING (season, team_id)
"""

REFRESH_TEAM_FEATURES_SQL = f"""
WITH merged AS MATERIALIZED ({UPSERT_RANKINGS_SQL})
SELECT season, team_id, was.rank AS old_rank, now.rank, was.conf_strength AS old_conf_strength, now.conf_strength,
       now.adj_win_pct, now.adj_point_diff
FROM ({TEAM_FEATURES_SQL}) was
JOIN ({TEAM_FEATURES_SQL.replace("FROM rankings", "FROM merged")}) now USING (season, team_id)
WHERE was.rank != now.rank
   OR abs(was.conf_strength - now.conf_strength) > 1e-9
   OR (was.conf_strength IS NULL) != (now.conf_strength IS NULL)
"""

RESULT_STATUSES_SQL = """
WITH results AS (
    SELECT *, CASE WHEN w_team = l_team THEN 'same_team' WHEN w_score <= l_score THEN 'bad_score' END AS fault
    FROM (SELECT 'games' AS table_name, * FROM games
          UNION ALL BY NAME
          SELECT 'playoff_games' AS table_name, * FROM playoff_games)),
ranked AS (
    SELECT *, first(game_id) OVER (PARTITION BY table_name, season, day_num, w_team, l_team, fault
                                   ORDER BY loaded_at DESC, game_id DESC) AS last_id
    FROM results)
SELECT table_name, game_id, season, coalesce(fault, if(game_id = last_id, 'ok', 'superseded')) AS status,
       if(fault IS NULL, last_id, NULL) AS kept_game_id
FROM ranked
"""
