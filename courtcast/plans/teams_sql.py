"""DuckDB reference queries that compute the expected output of the team jobs from the input tables."""

from courtcast.defaults import FEATURES


def per_feature(template: str, separator: str = ", ") -> str:
    """Render a SQL template once per feature, substituting its name for `{f}`, and join the results."""
    return separator.join(template.format(f=name) for name in FEATURES)


TEAM_GAMES_SQL = """
SELECT game_id, 1 AS won, season, day_num, w_team AS team_id, l_team AS opp_team_id,
       w_score AS points, l_score AS opp_points, w_fgm AS fgm, l_fgm AS opp_fgm,
       w_fga AS fga, l_fga AS opp_fga, w_to AS turnovers, l_to AS opp_turnovers
FROM games
UNION ALL
SELECT game_id, 0, season, day_num, l_team, w_team, l_score, w_score, l_fgm, w_fgm, l_fga, w_fga, l_to, w_to
FROM games
"""

ACTIVE_TEAMS_SQL = (
    "SELECT season, w_team AS team_id FROM games UNION SELECT season, l_team FROM games"
)

SEASON_STATS_SQL = f"""
SELECT season, team_id, count(*) AS n_games, sum(won)::BIGINT AS wins,
       avg(points) AS avg_points, avg(opp_points) AS avg_opp_points,
       avg(fgm) AS avg_fgm, avg(fga) AS avg_fga, avg(turnovers) AS avg_to,
       avg(won) AS win_pct, avg(fgm) / nullif(avg(fga), 0) AS fg_pct, avg(points) - avg(opp_points) AS point_diff
FROM ({TEAM_GAMES_SQL})
GROUP BY season, team_id
"""

ROLLING_FORM_SQL = f"""
SELECT game_id, won, season, team_id, day_num,
       (count(*) OVER form)::INT AS n_prior, coalesce(sum(won) OVER form, 0)::INT AS prior_wins,
       avg(points - opp_points) OVER form AS avg_margin, avg(points) OVER form AS avg_points
FROM ({TEAM_GAMES_SQL})
WINDOW form AS (PARTITION BY season, team_id ORDER BY day_num, won DESC, game_id
                ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
"""

RECENT_GAMES_SQL = f"""
SELECT season, team_id, count(*)::INT AS n_taken,
       list(g.points - opp_points ORDER BY age DESC) AS margins, list(g.points ORDER BY age DESC) AS points
FROM (SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY day_num DESC, won, game_id DESC) AS age
      FROM ({TEAM_GAMES_SQL})) g
WHERE age <= 15
GROUP BY season, team_id
"""

CONSENSUS_RANK_SQL = """
SELECT season, team_id, count(ordinal_rank) AS n_ranks,
       count(DISTINCT system_name) FILTER (ordinal_rank IS NOT NULL) AS n_systems, avg(ordinal_rank) AS consensus
FROM rankings
WHERE rank_day >= 128
GROUP BY season, team_id
"""

RANK_SNAPSHOT_SQL = """
SELECT season, team_id, min(ordinal_rank) AS rank
FROM rankings
WHERE system_name = 'POM' AND rank_day = 133
GROUP BY season, team_id
"""

MEMBERSHIPS_SQL = "SELECT DISTINCT season, team_id, conf FROM conferences"

CONFERENCE_RANK_SQL = f"""
SELECT season, conf, count(*) AS n_members, count(consensus) AS n_ranked, avg(consensus) AS conf_avg_rank
FROM ({MEMBERSHIPS_SQL}) LEFT JOIN ({CONSENSUS_RANK_SQL}) USING (season, team_id)
WHERE conf IS NOT NULL
GROUP BY season, conf
"""

CONFERENCE_STRENGTH_SQL = f"""
SELECT season, team_id, conf, 365 - conf_avg_rank AS conf_strength
FROM ({MEMBERSHIPS_SQL}) LEFT JOIN ({CONFERENCE_RANK_SQL}) USING (season, conf)
"""

SEED_NUMBERS_SQL = """
SELECT season, team_id, seed_code, try_cast(regexp_extract(seed_code, '[0-9]+') AS INT) AS seed,
       seed IS NOT NULL AS is_valid
FROM tourney_seeds
"""

TEAM_DIRECTORY_SQL = """
SELECT team_id, team_name, league_id FROM teams QUALIFY row_pos = max(row_pos) OVER (PARTITION BY team_id)
"""

TEAM_NAME_MAP_SQL = f"""
SELECT team_id, coalesce(d.team_name, team_id::VARCHAR) AS team_name, d.team_name IS NULL AS is_fallback
FROM (SELECT team_id FROM teams UNION SELECT team_id FROM tourney_seeds UNION SELECT team_id FROM ({ACTIVE_TEAMS_SQL}))
LEFT JOIN ({TEAM_DIRECTORY_SQL}) d USING (team_id)
"""


def with_seed_and_rank(teams_query: str) -> str:
    """Return SQL that left-joins seed and rank onto a query by season and team, with defaults for missing values."""
    return f"""
    SELECT t.*, coalesce(s.seed, 17) AS seed, coalesce(r.rank, 362) AS rank
    FROM ({teams_query}) t
    LEFT JOIN ({SEED_NUMBERS_SQL}) s USING (season, team_id)
    LEFT JOIN ({RANK_SNAPSHOT_SQL}) r USING (season, team_id)
    """


TEAM_FEATURES_SQL = with_seed_and_rank(f"""
SELECT season, team_id, conf, win_pct * conf_strength AS adj_win_pct, fg_pct,
       point_diff * conf_strength AS adj_point_diff, avg_points, avg_opp_points, avg_fgm, avg_fga, avg_to, conf_strength
FROM ({SEASON_STATS_SQL}) LEFT JOIN ({CONFERENCE_STRENGTH_SQL}) USING (season, team_id)
""")

INFERENCE_FEATURES_SQL = f"SELECT team_id, * EXCLUDE (team_id) FROM ({TEAM_FEATURES_SQL}) WHERE season = 2026"


def fit_scaler_sql(values_query: str) -> str:
    """Return SQL for each feature's imputation value, mean and standard deviation, given (`feature`, `x`) rows."""
    return f"""
    WITH cells AS ({values_query}),
    fills AS (SELECT feature, coalesce(median(x), 0) AS fill FROM cells GROUP BY feature),
    filled AS (SELECT *, coalesce(x, fill) AS y FROM cells JOIN fills USING (feature))
    SELECT feature, count(*) AS n_rows, count(*) - count(x) AS n_missing, fill, avg(y) AS mean,
           if(stddev_pop(y) < 1e-9, 1, stddev_pop(y)) AS sd
    FROM filled
    GROUP BY feature, fill
    """


STANDARDIZED_TEAM_FEATURES_SQL = f"""
WITH features AS ({TEAM_FEATURES_SQL}),
past AS (SELECT * FROM features WHERE season < 2026),
scaler AS ({fit_scaler_sql(per_feature("SELECT '{f}' AS feature, {f}::DOUBLE AS x FROM past", " UNION ALL "))})
SELECT season, team_id, {per_feature("({f} IS NULL)::INT", " + ")} AS n_filled,
       {per_feature("(SELECT (coalesce({f}, fill) - mean) / sd FROM scaler WHERE feature = '{f}') AS {f}_z")}
FROM features
"""

TEAM_SEQUENCE_CONTEXT_SQL = with_seed_and_rank(f"""
SELECT season, team_id, n_taken, repeat([0], 15 - n_taken) || margins AS margins,
       repeat([0], 15 - n_taken) || points AS points, coalesce(conf_strength, 0) AS conf_strength
FROM ({RECENT_GAMES_SQL}) LEFT JOIN ({CONFERENCE_STRENGTH_SQL}) USING (season, team_id)
""")
