"""DuckDB SQL queries that reproduce the results of the exact data quality checks from the input tables."""

from courtcast.plans.loading_sql import DELIVERED_FILES_SQL
from courtcast.plans.odds_sql import TOURNAMENT_FIELD_SQL
from courtcast.plans.teams_sql import ACTIVE_TEAMS_SQL, RANK_SNAPSHOT_SQL

CSV_HEADER_CHECK_SQL = f"""
SELECT *, kind IN ('games', 'rankings', 'teams') AND missing_names = [] AND n_lines > 0 AS loadable
FROM (
    SELECT file_id, kind,
           [n FOR n IN needed IF NOT list_contains(header, n)] AS missing_names,
           [n FOR n IN header IF NOT list_contains(needed, n)] AS extra_names,
           len([l FOR l IN lines[2:] IF l != ''])::INT AS n_lines
    FROM (SELECT *, CASE kind
                    WHEN 'games' THEN ['Season', 'DayNum', 'WTeamID', 'WScore', 'LTeamID', 'LScore',
                                       'WFGM', 'WFGA', 'WTO', 'LFGM', 'LFGA', 'LTO']
                    WHEN 'rankings' THEN ['Season', 'RankingDayNum', 'SystemName', 'TeamID', 'OrdinalRank']
                    WHEN 'teams' THEN ['TeamID', 'TeamName']
                    ELSE [] END AS needed
          FROM ({DELIVERED_FILES_SQL})))
"""


def _either_team_missing_sql(teams_sql: str) -> str:
    """Build a predicate that is true if either team in playoff game `g` has no row in `teams_sql` for that season."""
    missing_conditions = [
        f"NOT EXISTS (FROM ({teams_sql}) t WHERE t.season = g.season AND t.team_id = g.{side}_team)"
        for side in "wl"
    ]
    return f"({' OR '.join(missing_conditions)})"


_BAD_CODE = "NOT regexp_matches(coalesce(seed_code, ''), '[0-9]')"

_VIOLATION_QUERIES = {
    "repeated_game": """
        FROM games QUALIFY game_id > min(game_id) OVER (PARTITION BY season, day_num, w_team, l_team)""",
    "bad_score": "FROM games WHERE w_score <= l_score",
    "same_team": "FROM games WHERE w_team = l_team",
    "missing_box": "FROM games WHERE w_fgm + w_fga + w_to + l_fgm + l_fga + l_to IS NULL",
    "bad_box": "FROM games WHERE w_fgm > w_fga OR l_fgm > l_fga",
    "playoff_without_games": f"FROM playoff_games g WHERE {_either_team_missing_sql(ACTIVE_TEAMS_SQL)}",
    "rank_conflict": """
        SELECT 1 FROM rankings
        GROUP BY season, rank_day, system_name, team_id HAVING count(DISTINCT ordinal_rank) > 1""",
    "bad_seed_code": f"FROM tourney_seeds WHERE {_BAD_CODE}",
    "no_conference": f"""
        FROM ({ACTIVE_TEAMS_SQL}) ANTI JOIN (FROM conferences WHERE conf IS NOT NULL) USING (season, team_id)""",
    "unknown_team": f"SELECT team_id FROM ({ACTIVE_TEAMS_SQL}) EXCEPT SELECT team_id FROM teams",
}

LEAGUE_INPUT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_bad FROM ({query})"
    for name, query in _VIOLATION_QUERIES.items()
)

FIELD_CHECK_SQL = f"""
SELECT league_id, season, n_entrants, count(*) AS field_size, n_entrants - count(*) AS n_cut,
       count(*) FILTER (active.team_id IS NULL) AS n_without_games, count(*) FILTER ({_BAD_CODE}) AS n_bad_codes,
       CASE WHEN count(*) NOT IN (2, 4, 8, 16, 32, 64) THEN 'bad_size'
            WHEN n_without_games > 0 THEN 'missing_games' ELSE 'ok' END AS status
FROM ({TOURNAMENT_FIELD_SQL})
JOIN (SELECT league_id, season, count(*) AS n_entrants FROM tourney_seeds GROUP BY ALL) USING (league_id, season)
LEFT JOIN ({ACTIVE_TEAMS_SQL}) active USING (season, team_id)
GROUP BY league_id, season, n_entrants
"""

TRAINING_COVERAGE_SQL = f"""
SELECT season, count(*) AS n_games, count(*) FILTER (no_games) AS n_no_games,
       count(*) FILTER (no_conference) AS n_no_conference, count(*) FILTER (no_seed) AS n_no_seed,
       count(*) FILTER (no_rank) AS n_no_rank, count(*) FILTER (NOT no_games) AS n_tabular,
       count(*) FILTER (NOT (no_games OR no_conference OR no_seed OR no_rank)) AS n_sequence
FROM (SELECT season, {_either_team_missing_sql(ACTIVE_TEAMS_SQL)} AS no_games,
             {_either_team_missing_sql("FROM conferences")} AS no_conference,
             {_either_team_missing_sql("FROM tourney_seeds")} AS no_seed, {_either_team_missing_sql(RANK_SNAPSHOT_SQL)} AS no_rank
      FROM playoff_games g)
GROUP BY season
"""
