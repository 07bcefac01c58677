"""DuckDB SQL queries that reproduce the results of the deterministic bracket jobs from the input tables."""

from courtcast.plans.teams_sql import (
    INFERENCE_FEATURES_SQL,
    per_feature,
    with_seed_and_rank,
)

WIN_PROBABILITY_SQL = "(1 / (1 + exp(0.15::DOUBLE * (a.seed - b.seed) + 0.002::DOUBLE * (a.rank - b.rank))))"

TOURNAMENT_FIELD_SQL = """
SELECT league_id, season, (row_number() OVER (bracket ORDER BY row_pos) - 1)::INT AS slot, team_id, seed_code,
       least(count(*) OVER bracket, 64)::INT AS field_size
FROM tourney_seeds
WINDOW bracket AS (PARTITION BY league_id, season)
QUALIFY slot < 64
"""

FIELD_PAIRS_SQL = f"""
WITH members AS (
    SELECT league_id, slot, team_id, f.season IS NOT NULL AS known, {per_feature("{f}")}
    FROM ({TOURNAMENT_FIELD_SQL}) m LEFT JOIN ({INFERENCE_FEATURES_SQL}) f USING (team_id)
    WHERE m.season = 2026)
SELECT a.league_id, a.slot AS slot_a, b.slot AS slot_b, a.team_id AS team_a, b.team_id AS team_b,
       a.known AND b.known AS has_features, {per_feature("a.{f} - b.{f} AS {f}_diff")}
FROM members a JOIN members b ON a.league_id = b.league_id AND a.slot < b.slot
"""

PAIR_PROBABILITIES_SQL = f"""
WITH members AS ({with_seed_and_rank(TOURNAMENT_FIELD_SQL)})
SELECT league_id, season, a.slot AS slot_a, b.slot AS slot_b, a.team_id AS team_a, b.team_id AS team_b, {WIN_PROBABILITY_SQL} AS p
FROM members a JOIN members b USING (league_id, season)
WHERE a.slot < b.slot
"""

_PLAYABLE = with_seed_and_rank(
    f"SELECT * FROM ({TOURNAMENT_FIELD_SQL}) WHERE field_size IN (2, 4, 8, 16, 32, 64)"
)

_FAVOURITE_ROUNDS = "".join(f""",
    games_{n} AS (
        SELECT league_id, season, {n} AS round_no, a.slot // 2 AS slot, a.team_id AS team_a, b.team_id AS team_b,
               {WIN_PROBABILITY_SQL} AS p, if(round(p, 9) > 0.5, a.team_id, b.team_id) AS winner
        FROM alive_{n - 1} a JOIN alive_{n - 1} b USING (league_id, season)
        WHERE a.slot < b.slot AND a.slot // 2 = b.slot // 2),
    alive_{n} AS (
        SELECT league_id, season, g.slot, team_id, seed, rank
        FROM games_{n} g JOIN alive_0 USING (league_id, season)
        WHERE team_id = winner)""" for n in range(1, 7))

FAVOURITE_BRACKET_SQL = f"""
WITH alive_0 AS ({_PLAYABLE}) {_FAVOURITE_ROUNDS}
{" UNION ALL ".join(f"SELECT * FROM games_{n}" for n in range(1, 7))}
"""

_NO_RESULTS = "SELECT season, w_team, l_team FROM playoff_games WHERE false"


def _odds_by_round_sql(entrants_sql: str, results_sql: str = _NO_RESULTS) -> str:
    """Build SQL for each entrant's probability of advancing past each round of a bracket with `field_size` slots."""
    round_ctes = "".join(
        f""",
        round_{n} AS (
            SELECT a.league_id, a.season, a.team_id, a.seed, a.rank, a.slot // 2 AS slot, a.survivors // 2 AS survivors,
                   any_value(a.odds) * coalesce(sum(b.odds * CASE WHEN won.season IS NOT NULL THEN 1
                                                                  WHEN lost.season IS NOT NULL THEN 0
                                                                  ELSE {WIN_PROBABILITY_SQL} END), 1) AS odds
            FROM round_{n - 1} a
            LEFT JOIN round_{n - 1} b ON a.league_id = b.league_id AND a.season = b.season AND b.slot = xor(a.slot, 1)
            LEFT JOIN results won ON won.season = a.season AND won.w_team = a.team_id AND won.l_team = b.team_id
            LEFT JOIN results lost ON lost.season = a.season AND lost.l_team = a.team_id AND lost.w_team = b.team_id
            WHERE a.survivors > 1
            GROUP BY a.league_id, a.season, a.team_id, a.seed, a.rank, a.slot, a.survivors)"""
        for n in range(1, 8)
    )
    return f"""
    WITH results AS ({results_sql}),
    round_0 AS (SELECT *, field_size AS survivors, 1::DOUBLE AS odds FROM ({entrants_sql})) {round_ctes}
    {" UNION ALL ".join(f"SELECT league_id, season, team_id, survivors, odds FROM round_{n}" for n in range(1, 8))}
    """


EXACT_ROUND_ODDS_SQL = _odds_by_round_sql(_PLAYABLE)

_CLAIMS = """
SELECT *, row_number() OVER (place ORDER BY row_pos) AS claim, count(*) OVER place AS n_claims
FROM (SELECT *, trim(seed_code, ' ') AS code,
             CASE WHEN regexp_full_match(code, '[W-Zw-z](0[1-9]|1[0-6])[abAB]?')
                  THEN 16 * (instr('WXYZ', upper(code[1])) - 1) - 1
                       + list_position([1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15], code[2:3]::INT)
             END::INT AS claimed
      FROM tourney_seeds)
WINDOW place AS (PARTITION BY league_id, season, claimed)
"""

SEEDED_DRAW_SQL = f"""
SELECT season, team_id, league_id, if(claim <= 2, claimed, NULL) AS slot,
       CASE WHEN claimed IS NULL THEN 'bad_code' WHEN claim > 2 THEN 'surplus'
            WHEN n_claims = 1 THEN 'direct' ELSE 'play_in' END AS status
FROM ({_CLAIMS})
"""

_SLOT_HOLDERS = with_seed_and_rank(f"""
SELECT league_id, season, team_id, 2 * claimed + claim - 1 AS slot, 128 AS field_size
FROM ({_CLAIMS})
WHERE claimed IS NOT NULL AND claim <= 2
""")

SEEDED_DRAW_ODDS_SQL = f"""
SELECT league_id, season, team_id, survivors AS slots_left, odds FROM ({_odds_by_round_sql(_SLOT_HOLDERS)})
"""

_KNOWN_RESULTS = """
SELECT season, w_team, l_team
FROM playoff_games
WHERE day_num <= 139
QUALIFY game_id = max(game_id) OVER (PARTITION BY season, least(w_team, l_team), greatest(w_team, l_team))
"""

LIVE_TITLE_ODDS_SQL = f"""
SELECT league_id, season, team_id, unplayed.odds AS odds_before, live.odds AS odds_now
FROM ({_odds_by_round_sql(_SLOT_HOLDERS)}) unplayed
JOIN ({_odds_by_round_sql(_SLOT_HOLDERS, _KNOWN_RESULTS)}) live USING (league_id, season, team_id, survivors)
WHERE survivors = 1
"""
