"""Access to the six input tables that describe one or more leagues."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtcast.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def filter_season(df: DataFrame, season: int) -> DataFrame:
    """Filter to one season. Tables without a season column, such as `teams`, apply to all seasons and are unchanged."""
    return df.filter(col("season") == season) if "season" in df.columns else df


def list_seasons(df: DataFrame) -> list[int]:
    return sorted(row.season for row in df.select("season").distinct().collect())


class League:
    """The input tables by name. Each is loaded lazily, so a job requires only the tables it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> League:
        return cls(lambda table: read_table(spark, data_dir, table))

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> League:
        return cls(lambda table: tables[table])

    def in_season(self, season: int) -> League:
        """Return a league filtered to one season, so that the predicate is pushed down to every scan."""
        return League(lambda table: filter_season(self.table(table), season))

    def replacing(self, **tables: DataFrame) -> League:
        """Return a copy of this league with the given tables replaced."""
        return League(
            lambda table: tables[table] if table in tables else self.table(table)
        )

    @property
    def games(self) -> DataFrame:
        return self.table("games")

    @property
    def playoff_games(self) -> DataFrame:
        return self.table("playoff_games")

    @property
    def rankings(self) -> DataFrame:
        return self.table("rankings")

    @property
    def tourney_seeds(self) -> DataFrame:
        return self.table("tourney_seeds")

    @property
    def conferences(self) -> DataFrame:
        return self.table("conferences")

    @property
    def teams(self) -> DataFrame:
        return self.table("teams")
