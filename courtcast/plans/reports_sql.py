"""DuckDB reference queries that compute the expected output of the report jobs from the input tables."""

from courtcast.plans.odds_sql import WIN_PROBABILITY_SQL
from courtcast.plans.teams_sql import (
    ACTIVE_TEAMS_SQL,
    CONFERENCE_STRENGTH_SQL,
    SEASON_STATS_SQL,
    TEAM_DIRECTORY_SQL,
    TEAM_GAMES_SQL,
    per_feature,
    with_seed_and_rank,
)
from courtcast.plans.training_sql import MIRRORED_MATCHUPS_SQL, TABULAR_TRAINING_SET_SQL

ADJUSTED_LEADERBOARD_SQL = f"""
SELECT league_id, season,
       (row_number() OVER (PARTITION BY league_id, season
                           ORDER BY round(win_pct * conf_strength, 7) DESC, team_id))::INT AS place,
       team_id, coalesce(team_name, team_id::VARCHAR) AS team_name, n_games, wins,
       win_pct * conf_strength AS adj_win_pct
FROM ({SEASON_STATS_SQL})
JOIN ({CONFERENCE_STRENGTH_SQL}) USING (season, team_id)
JOIN ({TEAM_DIRECTORY_SQL}) USING (team_id)
WHERE conf_strength IS NOT NULL AND league_id IS NOT NULL
QUALIFY place <= 25
"""

LEAGUE_POWER_RATINGS_SQL = f"""
WITH members AS (
    SELECT * FROM ({with_seed_and_rank(ACTIVE_TEAMS_SQL)}) JOIN ({TEAM_DIRECTORY_SQL}) USING (team_id)
    WHERE league_id IS NOT NULL)
SELECT a.season, a.team_id, a.league_id, count(b.team_id) AS n_opponents, avg({WIN_PROBABILITY_SQL}) AS rating
FROM members a LEFT JOIN members b ON a.league_id = b.league_id AND a.season = b.season AND a.team_id != b.team_id
GROUP BY ALL
"""

PREGAME_RANKS_SQL = """
WITH daily AS (
    SELECT season, team_id, rank_day, min(ordinal_rank) AS rank
    FROM rankings WHERE system_name = 'POM' AND ordinal_rank IS NOT NULL GROUP BY ALL)
SELECT game_id, g.season, day_num, w_team, l_team, w.rank_day AS w_rank_day, w.rank AS w_rank,
       l.rank_day AS l_rank_day, l.rank AS l_rank, w.rank > l.rank AS upset
FROM games g
ASOF LEFT JOIN daily w ON w.season = g.season AND w.team_id = g.w_team AND g.day_num >= w.rank_day
ASOF LEFT JOIN daily l ON l.season = g.season AND l.team_id = g.l_team AND g.day_num >= l.rank_day
"""

CROSS_CONFERENCE_RECORD_SQL = f"""
WITH members AS ({CONFERENCE_STRENGTH_SQL})
SELECT g.season, own.conf, count(*) AS n_games, sum(won)::BIGINT AS wins, avg(won) AS win_pct,
       avg(points - opp_points) AS avg_margin, max(own.conf_strength) AS conf_strength
FROM ({TEAM_GAMES_SQL}) g
JOIN members own ON own.season = g.season AND own.team_id = g.team_id
JOIN members other ON other.season = g.season AND other.team_id = g.opp_team_id
WHERE own.conf != other.conf
GROUP BY g.season, own.conf
"""

RANKING_SYSTEM_ACCURACY_SQL = """
WITH last_ranks AS (
    SELECT * FROM rankings
    WHERE rank_day BETWEEN 128 AND 133 AND ordinal_rank IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, system_name, team_id ORDER BY rank_day DESC, ordinal_rank) = 1)
SELECT w.system_name, count(DISTINCT g.season) AS n_seasons, count(*) AS n_games,
       count(*) FILTER (w.ordinal_rank < l.ordinal_rank) AS n_right,
       count(*) FILTER (w.ordinal_rank = l.ordinal_rank) AS n_tied, n_right / n_games AS accuracy
FROM playoff_games g
JOIN last_ranks w ON w.season = g.season AND w.team_id = g.w_team
JOIN last_ranks l ON l.season = g.season AND l.team_id = g.l_team AND l.system_name = w.system_name
GROUP BY w.system_name
"""

SEEDED_MATCHUPS_SQL = f"""
WITH matchups AS ({MIRRORED_MATCHUPS_SQL}),
sides AS ({with_seed_and_rank("SELECT DISTINCT season, team_a AS team_id FROM matchups")})
SELECT m.*, a.seed AS seed_a, b.seed AS seed_b, a.rank AS rank_a, b.rank AS rank_b, {WIN_PROBABILITY_SQL} AS p
FROM matchups m
JOIN sides a ON a.season = m.season AND a.team_id = m.team_a
JOIN sides b ON b.season = m.season AND b.team_id = m.team_b
"""

SEED_MATCHUP_HISTORY_SQL = f"""
SELECT least(seed_a, seed_b) AS better_seed, greatest(seed_a, seed_b) AS worse_seed, count(*) AS n_games,
       count(*) FILTER (seed_a > seed_b) AS n_upsets, n_upsets / n_games AS upset_rate
FROM ({SEEDED_MATCHUPS_SQL})
WHERE target = 1
GROUP BY better_seed, worse_seed
"""

CLIPPED_PROBABILITY = "least(greatest(p, pow(2, -52)), 1 - pow(2, -52))"

BASELINE_METRICS_SQL = f"""
SELECT model, count(*) AS n_samples, avg(-ln(if(target = 1, {CLIPPED_PROBABILITY}, 1 - {CLIPPED_PROBABILITY}))) AS log_loss,
       avg(((round(p, 9) > 0.5) = (target = 1))::INT) AS accuracy
FROM (SELECT target, unnest(['coin', 'seed', 'rank', 'seed_rank']) AS model,
             1 / (1 + exp(unnest([0, by_seed, by_rank, by_seed + by_rank]))) AS p
      FROM (SELECT target, 0.15::DOUBLE * (seed_a - seed_b) AS by_seed, 0.002::DOUBLE * (rank_a - rank_b) AS by_rank
            FROM ({SEEDED_MATCHUPS_SQL})))
GROUP BY model
"""

CALIBRATION_TABLE_SQL = f"""
SELECT least(floor(10 * round(p, 9)), 9)::INT AS bin, count(*) AS n_samples, avg(p) AS mean_p, avg(target) AS win_rate
FROM ({SEEDED_MATCHUPS_SQL})
GROUP BY bin
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT game_id, target AS side, target::DOUBLE AS target, {per_feature("{f}_diff")}
             FROM ({TABULAR_TRAINING_SET_SQL}))
    ON COLUMNS(* EXCLUDE (game_id, side)) INTO NAME var VALUE x)
SELECT a.var AS var_a, b.var AS var_b, count(*) AS n_rows,
       if(least(stddev_pop(a.x), stddev_pop(b.x)) < 1e-9, NULL, corr(a.x, b.x)) AS correlation
FROM cells a JOIN cells b USING (game_id, side)
WHERE a.var < b.var
GROUP BY a.var, b.var
"""
