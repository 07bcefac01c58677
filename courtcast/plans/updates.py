"""Refresh the published title odds as new files are delivered."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import FORECAST_SEASON
from courtcast.models.logistic import LogisticModel, fit_logistic
from courtcast.operators import brackets, features, fields, names
from courtcast.operators.training_sets import tabular_training_set, team_inputs
from courtcast.plans import loading
from courtcast.session import run_together
from courtcast.sources.league import League, read_table, filter_season
from courtcast.sources.schemas import TEAM_SEASON_KEY
from courtcast.sources.stored_table import StoredTable, report_rejected_rows
from courtcast.sources.workspace import materialize, get_state_dir

_MERGES = {
    "games": loading.merge_games,
    "rankings": loading.merge_rankings,
    "teams": loading.merge_team_names,
}
_ENTRANT_KEY = ["league_id", "team_id"]


def forecast_update(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    season: int = FORECAST_SEASON,
) -> DataFrame:
    """Ingest the delivered files and publish exact title odds with team names, alongside the previous odds.

    The first run in a folder fits the logistic model and saves it with the `features` and `forecast` computed from the
    input tables. The model is never retrained. Every run merges new files into stored copies of the tables, then
    atomically replaces `forecast` if those tables changed. Rejected lines are quarantined under `deliveries`.
    Reports `entrants_without_slot` and `entrants_without_games`; predictions for the latter fall back to seed and rank.
    """
    league, folder = League.from_parquet(spark, data_dir), get_state_dir(
        spark, "forecast_update", folder
    )
    seeds = filter_season(league.tourney_seeds, season)
    draw = materialize(fields.build_draw_with_play_ins(seeds))
    published = StoredTable(spark, f"{folder}/forecast")
    if not published.exists:
        _publish_initial_forecast(published, league, draw, season, folder)
    if published.mark["season"] != season:
        raise ValueError(
            f"{folder} holds the forecast of {published.mark['season']}; give {season} its own folder"
        )
    report_rejected_rows(
        fields.find_unassigned_entrants(seeds),
        f"{folder}/entrants_without_slot",
        "Entrants without a slot in the draw",
    )

    def ingest_and_merge(kind: str) -> StoredTable:
        accepted, _ = loading.ingest_lines(
            read_table(spark, data_dir, "csv_files"), kind, f"{folder}/deliveries"
        )
        return _MERGES[kind](league, accepted.read(), folder)

    merged_tables = run_together(
        spark, {kind: partial(ingest_and_merge, kind) for kind in _MERGES}
    )
    versions = {kind: table.version for kind, table in merged_tables.items()}
    if versions != published.mark["versions"]:
        updated_league = league.replacing(
            **{
                kind: merged_tables[kind].read([season])
                for kind in ("games", "rankings")
            }
        )
        teams = _store_features(
            features.build_team_features(updated_league.in_season(season)), draw, folder
        )
        model = LogisticModel.load(spark, f"{folder}/{published.mark['model']}")
        previous_odds = published.read().selectExpr(
            *_ENTRANT_KEY, "odds_after AS odds_before"
        )
        updated_odds = _compute_title_odds(
            model, teams, draw, updated_league.rankings
        ).join(previous_odds, _ENTRANT_KEY, "left")
        forecast = names.with_names_from(updated_odds, merged_tables["teams"].read())
        published.replace(
            forecast.select(published.columns),
            mark=published.mark | {"versions": versions},
        )
    return published.read()


def _publish_initial_forecast(
    published: StoredTable, league: League, draw: DataFrame, season: int, folder: str
) -> None:
    """Fit the model and publish the initial forecast.

    The forecast metadata records the model directory, so an orphaned model from an interrupted run is never used.
    """
    all_teams = team_inputs(league, n=None)
    model_dir = f"models/{uuid.uuid4().hex[:8]}"
    model = fit_logistic(tabular_training_set(league, all_teams))
    model.save(published.spark, f"{folder}/{model_dir}")
    teams = _store_features(
        filter_season(all_teams, season).drop("has_context"), draw, folder
    )
    odds = names.with_team_names(
        _compute_title_odds(model, teams, draw, filter_season(league.rankings, season)),
        league.teams,
    )
    initial_forecast = odds.selectExpr(
        *_ENTRANT_KEY, "team_name", "odds_after AS odds_before", "odds_after"
    )
    published.replace(
        initial_forecast, mark={"season": season, "model": model_dir, "versions": None}
    )


def _store_features(teams: DataFrame, draw: DataFrame, folder: str) -> DataFrame:
    stored_features = StoredTable(teams.sparkSession, f"{folder}/features").replace(
        teams
    )
    report_rejected_rows(
        draw.join(stored_features, TEAM_SEASON_KEY, "left_anti"),
        f"{folder}/entrants_without_games",
        "Entrants without games",
    )
    return stored_features


def _compute_title_odds(
    model: LogisticModel, teams: DataFrame, draw: DataFrame, rankings: DataFrame
) -> DataFrame:
    entrants = materialize(fields.with_seed_and_rank(draw, rankings))
    odds = brackets.draw_odds(brackets.scored_brackets(entrants, teams, model.score))
    return odds.filter("slots_left = 1").selectExpr(*_ENTRANT_KEY, "odds AS odds_after")
