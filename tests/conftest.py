from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from courtcast.models import catalog
from courtcast.operators.training_sets import TrainingSet
from courtcast.session import build_session
from courtcast.sources.league import League
from tests.leagues import make_dirty_league, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(original_settings.items()):
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def side_by_side(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[Callable], dict[str, Future]]]:
    """Run a function concurrently with the parameters of each selected test in a module; return futures by test name.

    Jobs on small tables are dominated by single-threaded query planning, so running them concurrently saves minutes.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield lambda func: {
        case.name: pool.submit(func, **case.callspec.params) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_dirty_league())


@pytest.fixture(scope="session")
def odd_sets(spark: SparkSession, odd_dir: str) -> dict[str, TrainingSet]:
    return catalog.build_training_sets(
        League.from_parquet(spark, odd_dir), catalog.ALL_MODELS
    )
