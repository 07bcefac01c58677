"""Aggregate to the grain shared by most tables: one row per season and team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.sources.schemas import TEAM_FIRST_KEY


def aggregate_by_team(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Compute SQL aggregates per season and team. All results are co-partitioned and join without a shuffle.

    Rows with a null season or team are dropped up front. Otherwise only some joins would push down that filter,
    and the differing plans would prevent Spark from reusing the scan and the shuffle.
    """
    valid_df = df.filter("season IS NOT NULL AND team_id IS NOT NULL")
    return (
        valid_df.groupBy(TEAM_FIRST_KEY)
        .agg(*map(expr, agg_exprs))
        .selectExpr("season", "* EXCEPT (season)")
    )
