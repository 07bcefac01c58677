"""The command line: load CSV files, run the forecast, or run any single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtcast.defaults import FORECAST_SEASON, NUM_TRIALS
from courtcast.models.catalog import ALL_MODELS
from courtcast.plans import (
    forecast,
    loading,
    modelling,
    odds,
    quality,
    reports,
    streams,
    teams,
    training,
    updates,
)
from courtcast.session import build_session
from courtcast.sources import league_csv
from courtcast.sources.league import League
from courtcast.sources.schemas import LEAGUE_TABLES

JOB_MODULES = (
    forecast,
    teams,
    training,
    modelling,
    odds,
    reports,
    quality,
    loading,
    updates,
    streams,
)
CSV_LAYOUTS = {
    "published": league_csv.published_league,
    "tables": league_csv.csv_league,
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions in `courtcast.plans` that take a session and `data_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "run":
        unknown_args = (
            _get_job_arguments(options).keys()
            - inspect.signature(jobs()[options.job]).parameters.keys()
        )
        if unknown_args:
            parser.error(f"{options.job} takes no {', '.join(sorted(unknown_args))}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("courtcast").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.action(build_session(options.master, spark_conf), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    league = CSV_LAYOUTS[options.layout](spark, options.csv_dir, options.multi_line)
    league_csv.store_league(spark, league, options.data_dir)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    league = League.from_parquet(spark, options.data_dir)
    result = forecast.forecast(
        league,
        options.folder,
        season=options.season,
        n_trials=options.n_trials,
        models=options.models,
    )
    result.comparison.orderBy("log_loss").show(truncate=False)
    result.champion_board.orderBy("league_id", "place", "model").show(
        options.rows, truncate=40
    )
    result.round_board.orderBy("league_id", "place", "survivors", "model").show(
        options.rows, truncate=40
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    result = jobs()[options.job](spark, options.data_dir, **_get_job_arguments(options))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _get_job_arguments(options: argparse.Namespace) -> dict:
    return {
        name: value
        for name in ("folder", "season", "n_trials")
        if (value := getattr(options, name)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtcast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    load_parser = subparsers.add_parser(
        "load", help="turn CSV files into a folder of input tables"
    )
    load_parser.set_defaults(action=_load)
    load_parser.add_argument("csv_dir")
    load_parser.add_argument("data_dir")
    load_parser.add_argument("--layout", choices=CSV_LAYOUTS, default="published")
    load_parser.add_argument(
        "--multi-line",
        nargs="+",
        choices=LEAGUE_TABLES,
        default=(),
        help="tables whose fields may hold line breaks",
    )

    forecast_parser = subparsers.add_parser(
        "forecast", help="train and compare the models, and play every bracket"
    )
    forecast_parser.set_defaults(action=_forecast)
    forecast_parser.add_argument("data_dir")
    forecast_parser.add_argument(
        "folder", help="a new folder for the models and results"
    )
    forecast_parser.add_argument("--season", type=int, default=FORECAST_SEASON)
    forecast_parser.add_argument(
        "--trials", dest="n_trials", type=int, default=NUM_TRIALS
    )
    forecast_parser.add_argument(
        "--models", nargs="+", choices=ALL_MODELS, default=ALL_MODELS
    )
    forecast_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of each board to print"
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(action=_run)
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--folder", help="where a job that stores tables or models keeps them"
    )
    run_parser.add_argument("--season", type=int)
    run_parser.add_argument("--trials", dest="n_trials", type=int)
    run_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    run_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print if there is no --output",
    )
    return parser
