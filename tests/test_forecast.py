import pytest

from courtcast import cli
from courtcast.models import catalog
from courtcast.models.catalog import ALL_MODELS
from courtcast.plans.odds_sql import EXACT_ROUND_ODDS_SQL, SEEDED_DRAW_ODDS_SQL
from courtcast.plans.quality_sql import FIELD_CHECK_SQL
from courtcast.plans.teams_sql import SEASON_STATS_SQL, TEAM_NAME_MAP_SQL
from courtcast.sources.stored_table import StoredTable
from tests.compare import assert_matches_sql, connect


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "season_stats " in capsys.readouterr().out

    cli.main(["run", "season_stats", odd_dir, "--output", f"{tmp_path}/stats"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/stats"), SEASON_STATS_SQL, odd_dir
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "season_stats", odd_dir, "--season", "2025"])


def test_cli_forecasts_requested_season(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "forecast",
            odd_dir,
            str(tmp_path),
            "--models",
            "logistic",
            "--season",
            "2025",
            "--trials",
            "7",
        ]
    )
    champions = (
        StoredTable(spark, f"{tmp_path}/champion_board")
        .read()
        .filter("league_id = 1")
        .collect()
    )

    assert "log_loss" in capsys.readouterr().out
    assert {(row.model, row.season) for row in champions} == {("logistic", 2025)}
    assert sum(row.titles for row in champions) == 7
