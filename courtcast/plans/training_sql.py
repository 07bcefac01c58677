"""DuckDB reference queries that compute the expected output of the training-set jobs from the input tables."""

from courtcast.defaults import CHANNELS
from courtcast.plans.teams_sql import (
    RANK_SNAPSHOT_SQL,
    TEAM_FEATURES_SQL,
    TEAM_SEQUENCE_CONTEXT_SQL,
    per_feature,
    fit_scaler_sql,
)

MIRRORED_MATCHUPS_SQL = """
SELECT game_id, 1 AS target, season, w_team AS team_a, l_team AS team_b FROM playoff_games
UNION ALL
SELECT game_id, 0, season, l_team, w_team FROM playoff_games
"""

MATCHUP_FEATURES_SQL = f"""
WITH features AS ({TEAM_FEATURES_SQL})
SELECT m.*, {per_feature("a.{f} AS {f}_a")}, {per_feature("b.{f} AS {f}_b")}, {per_feature("a.{f} - b.{f} AS {f}_diff")}
FROM ({MIRRORED_MATCHUPS_SQL}) m
JOIN features a ON a.season = m.season AND a.team_id = m.team_a
JOIN features b ON b.season = m.season AND b.team_id = m.team_b
"""

_FITTED_MATCHUPS = f"""
WITH matchups AS ({MATCHUP_FEATURES_SQL}),
scaler AS ({fit_scaler_sql(per_feature("SELECT '{f}' AS feature, {f}_diff::DOUBLE AS x FROM matchups", " UNION ALL "))})
"""

FEATURE_SCALER_FIT_SQL = f"{_FITTED_MATCHUPS} SELECT * FROM scaler"

TABULAR_TRAINING_SET_SQL = f"""
{_FITTED_MATCHUPS}
SELECT game_id, target, season, team_a, team_b,
       {per_feature("coalesce({f}_diff, (SELECT fill FROM scaler WHERE feature = '{f}')) AS {f}_diff")},
       {per_feature("(SELECT (coalesce(m.{f}_diff, fill) - mean) / sd FROM scaler WHERE feature = '{f}') AS {f}_z")}
FROM matchups m
"""

MATCHUP_SEQUENCES_SQL = f"""
WITH complete AS (
    SELECT * FROM ({TEAM_SEQUENCE_CONTEXT_SQL})
    SEMI JOIN conferences USING (season, team_id)
    SEMI JOIN tourney_seeds USING (season, team_id)
    SEMI JOIN ({RANK_SNAPSHOT_SQL}) USING (season, team_id))
SELECT m.*,
       [a.margins[i] - b.margins[i] FOR i IN range(1, 16)] AS margin_diffs,
       [a.points[i] - b.points[i] FOR i IN range(1, 16)] AS point_diffs,
       a.conf_strength - b.conf_strength AS conf_strength_diff,
       a.seed - b.seed AS seed_diff, a.rank - b.rank AS rank_diff
FROM ({MIRRORED_MATCHUPS_SQL}) m
JOIN complete a ON a.season = m.season AND a.team_id = m.team_a
JOIN complete b ON b.season = m.season AND b.team_id = m.team_b
"""

_CHANNEL_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {name}::DOUBLE AS x FROM steps" for name in CHANNELS
)

_FITTED_STEPS = f"""
WITH steps AS (
    SELECT game_id, target, unnest(range(1, 16))::INT AS step, season, team_a, team_b,
           unnest(margin_diffs) AS margin, unnest(point_diffs) AS points,
           conf_strength_diff AS conf_strength, seed_diff AS seed, rank_diff AS rank
    FROM ({MATCHUP_SEQUENCES_SQL})),
scaler AS ({fit_scaler_sql(_CHANNEL_VALUES)})
"""

_CHANNEL_Z = ", ".join(
    f"""({name} - coalesce((SELECT mean FROM scaler WHERE feature = '{name}'), 0))
        / coalesce((SELECT sd FROM scaler WHERE feature = '{name}'), 1) AS {name}_z"""
    for name in CHANNELS
)

SEQUENCE_SCALER_FIT_SQL = f"{_FITTED_STEPS} SELECT feature AS channel, n_rows AS n_values, mean, sd FROM scaler"

SEQUENCE_TRAINING_SET_SQL = f"""
{_FITTED_STEPS}
SELECT game_id, target, step, season, team_a, team_b, {_CHANNEL_Z} FROM steps
"""

INFERENCE_SEQUENCES_SQL = f"""
{_FITTED_STEPS}
SELECT team_id, step, {_CHANNEL_Z}
FROM (SELECT team_id, unnest(range(1, 16))::INT AS step, unnest(margins) AS margin, unnest(points) AS points,
             conf_strength, seed, rank
      FROM ({TEAM_SEQUENCE_CONTEXT_SQL})
      WHERE season = 2026)
"""
