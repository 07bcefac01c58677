"""Check every job expressible in SQL against its reference query, on both typical and edge-case tables."""

import re

import pytest

from courtcast.plans import (
    loading,
    loading_sql,
    odds,
    odds_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    teams,
    teams_sql,
    training,
    training_sql,
)
from tests.compare import assert_same_table, connect, get_physical_plan

JOBS_WITH_SQL = [
    (teams.team_games, teams_sql.TEAM_GAMES_SQL),
    (teams.season_stats, teams_sql.SEASON_STATS_SQL),
    (teams.rolling_form, teams_sql.ROLLING_FORM_SQL),
    (teams.recent_games, teams_sql.RECENT_GAMES_SQL),
    (teams.consensus_rank, teams_sql.CONSENSUS_RANK_SQL),
    (teams.rank_snapshot, teams_sql.RANK_SNAPSHOT_SQL),
    (teams.conference_rank, teams_sql.CONFERENCE_RANK_SQL),
    (teams.conference_strength, teams_sql.CONFERENCE_STRENGTH_SQL),
    (teams.seed_numbers, teams_sql.SEED_NUMBERS_SQL),
    (teams.team_name_map, teams_sql.TEAM_NAME_MAP_SQL),
    (teams.team_features, teams_sql.TEAM_FEATURES_SQL),
    (teams.inference_features, teams_sql.INFERENCE_FEATURES_SQL),
    (teams.standardized_team_features, teams_sql.STANDARDIZED_TEAM_FEATURES_SQL),
    (teams.team_sequence_context, teams_sql.TEAM_SEQUENCE_CONTEXT_SQL),
    (training.mirrored_matchups, training_sql.MIRRORED_MATCHUPS_SQL),
    (training.matchup_features, training_sql.MATCHUP_FEATURES_SQL),
    (training.tabular_training_set, training_sql.TABULAR_TRAINING_SET_SQL),
    (training.feature_scaler_fit, training_sql.FEATURE_SCALER_FIT_SQL),
    (training.matchup_sequences, training_sql.MATCHUP_SEQUENCES_SQL),
    (training.sequence_training_set, training_sql.SEQUENCE_TRAINING_SET_SQL),
    (training.sequence_scaler_fit, training_sql.SEQUENCE_SCALER_FIT_SQL),
    (training.inference_sequences, training_sql.INFERENCE_SEQUENCES_SQL),
    (odds.tournament_field, odds_sql.TOURNAMENT_FIELD_SQL),
    (odds.seeded_draw, odds_sql.SEEDED_DRAW_SQL),
    (odds.field_pairs, odds_sql.FIELD_PAIRS_SQL),
    (odds.pair_probabilities, odds_sql.PAIR_PROBABILITIES_SQL),
    (odds.exact_round_odds, odds_sql.EXACT_ROUND_ODDS_SQL),
    (odds.favourite_bracket, odds_sql.FAVOURITE_BRACKET_SQL),
    (odds.seeded_draw_odds, odds_sql.SEEDED_DRAW_ODDS_SQL),
    (odds.live_title_odds, odds_sql.LIVE_TITLE_ODDS_SQL),
    (reports.adjusted_leaderboard, reports_sql.ADJUSTED_LEADERBOARD_SQL),
    (reports.league_power_ratings, reports_sql.LEAGUE_POWER_RATINGS_SQL),
    (reports.pregame_ranks, reports_sql.PREGAME_RANKS_SQL),
    (reports.cross_conference_record, reports_sql.CROSS_CONFERENCE_RECORD_SQL),
    (reports.ranking_system_accuracy, reports_sql.RANKING_SYSTEM_ACCURACY_SQL),
    (reports.seed_matchup_history, reports_sql.SEED_MATCHUP_HISTORY_SQL),
    (reports.baseline_metrics, reports_sql.BASELINE_METRICS_SQL),
    (reports.calibration_table, reports_sql.CALIBRATION_TABLE_SQL),
    (reports.feature_correlations, reports_sql.FEATURE_CORRELATIONS_SQL),
    (quality.csv_header_check, quality_sql.CSV_HEADER_CHECK_SQL),
    (quality.league_input_audit, quality_sql.LEAGUE_INPUT_AUDIT_SQL),
    (quality.field_check, quality_sql.FIELD_CHECK_SQL),
    (quality.training_coverage, quality_sql.TRAINING_COVERAGE_SQL),
    (loading.ingest_game_files, loading_sql.INGEST_GAME_FILES_SQL),
    (loading.ingest_ranking_files, loading_sql.INGEST_RANKING_FILES_SQL),
    (loading.ingest_team_files, loading_sql.INGEST_TEAM_FILES_SQL),
    (loading.upsert_rankings, loading_sql.UPSERT_RANKINGS_SQL),
    (loading.upsert_team_names, loading_sql.UPSERT_TEAM_NAMES_SQL),
    (loading.clean_results, loading_sql.RESULT_STATUSES_SQL),
    (loading.incremental_season_stats, loading_sql.INCREMENTAL_SEASON_STATS_SQL),
    (loading.refresh_team_features, loading_sql.REFRESH_TEAM_FEATURES_SQL),
    (streams.stream_season_stats, teams_sql.SEASON_STATS_SQL),
    (streams.stream_recent_games, streams_sql.CURRENT_RECENT_GAMES_SQL),
    (streams.stream_latest_ranks, streams_sql.LATEST_RANKS_SQL),
    (streams.stream_conference_strength, streams_sql.CURRENT_CONFERENCE_STRENGTH_SQL),
    (streams.stream_playoff_metrics, streams_sql.DAILY_PLAYOFF_METRICS_SQL),
]


@pytest.fixture(scope="module")
def runs(spark, small_dir, odd_dir, side_by_side):
    def run_job_and_sql(job, sql, tables):
        data_dir = {"small": small_dir, "odd": odd_dir}[tables]
        result_df = job(spark, data_dir)
        return (
            get_physical_plan(result_df),
            result_df.toArrow(),
            connect(data_dir).sql(sql).to_arrow_table(),
        )

    return side_by_side(run_job_and_sql)


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)
def test_job_matches_reference_sql_with_scalable_plan(runs, request, job, sql, tables):
    plan, actual, expected = runs[request.node.name].result()

    assert_same_table(actual, expected)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    # Only the partial results of a global aggregation may be shuffled to a single partition.
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )
