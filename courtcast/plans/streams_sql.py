"""DuckDB reference queries for the expected output of the streaming jobs once all input is processed.

The reference query for the streamed season statistics is `teams_sql.SEASON_STATS_SQL`.
"""

from courtcast.plans.reports_sql import CLIPPED_PROBABILITY, SEEDED_MATCHUPS_SQL
from courtcast.plans.teams_sql import (
    CONSENSUS_RANK_SQL,
    MEMBERSHIPS_SQL,
    RECENT_GAMES_SQL,
    TEAM_GAMES_SQL,
)

CURRENT_RECENT_GAMES_SQL = f"""
SELECT season, team_id, n_games, last_day, margins, points
FROM (SELECT season, team_id, count(*) AS n_games, max(day_num) AS last_day FROM ({TEAM_GAMES_SQL}) GROUP BY ALL)
JOIN ({RECENT_GAMES_SQL}) USING (season, team_id)
"""

LATEST_RANKS_SQL = """
SELECT season, system_name, team_id, rank_day, ordinal_rank
FROM rankings
WHERE ordinal_rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, system_name, team_id ORDER BY rank_day DESC, ordinal_rank) = 1
"""

CURRENT_CONFERENCE_STRENGTH_SQL = f"""
SELECT season, conf, count(*) AS n_ranked, sum(n_ranks)::BIGINT AS n_ranks, 365 - avg(consensus) AS conf_strength
FROM ({MEMBERSHIPS_SQL}) JOIN ({CONSENSUS_RANK_SQL}) USING (season, team_id)
WHERE conf IS NOT NULL AND consensus IS NOT NULL
GROUP BY season, conf
"""

DAILY_PLAYOFF_METRICS_SQL = f"""
SELECT season, day_num, count(*) AS n_games, count(*) FILTER (round(p, 9) > 0.5) AS n_right,
       avg(-ln({CLIPPED_PROBABILITY})) AS log_loss
FROM ({SEEDED_MATCHUPS_SQL}) JOIN playoff_games USING (game_id, season)
WHERE target = 1
GROUP BY season, day_num
"""
