"""Summaries of tables and features: column profiles, quantiles, coverage and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, percentile_approx
from pyspark.sql.types import IntegralType

from courtcast.defaults import FEATURES, FINAL_WEEK_DAY
from courtcast.functions.numbers import snap_to_zero
from courtcast.operators.scaling import fit_scaler, standardize

PERCENTILES = (5, 25, 50, 75, 95)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count and total string length per table and column."""
    return reduce(
        DataFrame.unionByName, [_profile_table(name, df) for name, df in tables.items()]
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    # Cast integers to strings after grouping, so only distinct values are formatted.
    struct_exprs = [
        (
            f"struct({index} AS i, bigint(`{field.name}`) AS number, string(NULL) AS text)"
            if isinstance(field.dataType, IntegralType)
            else f"struct({index} AS i, bigint(NULL) AS number, string(`{field.name}`) AS text)"
        )
        for index, field in enumerate(df.schema)
    ]
    value_counts = (
        df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("i", "number", "text")
        .agg(F.expr("count(*) AS n"))
        .selectExpr("i", "coalesce(text, string(number)) AS value", "n")
    )
    # Add zero-count placeholders so that an empty table still produces one row per column.
    placeholders = df.sparkSession.range(len(struct_exprs), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    return (
        value_counts.union(placeholders)
        .groupBy(
            lit(table_name).alias("table_name"),
            lit(df.columns)[col("i")].alias("column_name"),
        )
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr("coalesce(sum(n * char_length(value)), 0) AS n_chars"),
        )
    )


def estimate_feature_quantiles(
    team_features: DataFrame,
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate feature percentiles per season using mergeable sketches, with relative rank error at most 1 / `accuracy`."""
    exploded_estimates = inline(arrays_zip(lit(list(percentiles)), "estimates")).alias(
        "pct", "estimate"
    )
    return (
        team_features.unpivot("season", list(features), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("season", "feature")
        .agg(
            count("*").alias("n_values"),
            percentile_approx(
                "value", [pct / 100 for pct in percentiles], accuracy
            ).alias("estimates"),
        )
        .select("*", exploded_estimates)
        .select("season", "feature", "pct", "n_values", "estimate")
    )


def estimate_system_coverage(
    rankings: DataFrame, from_day: int = FINAL_WEEK_DAY, sketch_bits: int = 14
) -> DataFrame:
    """Estimate how many distinct teams each system ranks overall, and how many team-seasons in the final week.

    Distinct counts use HyperLogLog, so only sketches are shuffled; 14 bits give a relative error of about 0.8%.
    """

    def approx_distinct_expr(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {sketch_bits}))"

    final_week_key = f"if(rank_day >= {from_day}, xxhash64(season, team_id), NULL)"
    return (
        rankings.filter("ordinal_rank IS NOT NULL")
        .groupBy("system_name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"{approx_distinct_expr('team_id')} AS approx_teams"),
            F.expr(
                f"{approx_distinct_expr(final_week_key)} AS approx_late_team_seasons"
            ),
        )
    )


def feature_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations after imputing missing values; null if either column is constant.

    Each correlation is the mean product of the standardized values, which requires one sum per pair.
    """
    scaler = fit_scaler(df, columns)
    pairs = list(combinations(sorted(columns), 2))
    # A standardized column has a mean square of 1, unless it is constant.
    has_variance_exprs = [
        f"sum({name}_z * {name}_z) > count(*) / 2 AS {name}_varies" for name in columns
    ]
    product_exprs = [f"sum({a}_z * {b}_z) AS {a}_by_{b}" for a, b in pairs]
    struct_exprs = [
        f"struct('{a}' AS var_a, '{b}' AS var_b, if({a}_varies AND {b}_varies, {a}_by_{b}, NULL) AS product)"
        for a, b in pairs
    ]
    return (
        standardize(df, scaler)
        .selectExpr("count(*) AS n_rows", *has_variance_exprs, *product_exprs)
        .selectExpr("n_rows", f"inline(array({', '.join(struct_exprs)}))")
        .selectExpr(
            "var_a",
            "var_b",
            "n_rows",
            f"{snap_to_zero('try_divide(product, n_rows)')} AS correlation",
        )
    )
