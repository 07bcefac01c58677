"""Jobs that run data quality checks on the input before loading, training or simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.operators import audit, features, fields, profiles, records
from courtcast.sources import deliveries
from courtcast.sources.league import League, read_table


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header against its table's required columns."""
    return deliveries.check_headers(read_table(spark, data_dir, "csv_files"))


def league_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations in the six input tables that would distort features or drop training rows."""
    return audit.audit_inputs(League.from_parquet(spark, data_dir))


def field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each bracket is playable before any model scores it."""
    league = League.from_parquet(spark, data_dir)
    return fields.validate_fields(
        league.tourney_seeds, records.get_active_teams(league.games)
    )


def training_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the playoff games included in each training set per season, and the excluded games by reason."""
    return audit.training_coverage(League.from_parquet(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of every feature per season, for drift checks."""
    return profiles.estimate_feature_quantiles(
        features.build_team_features(League.from_parquet(spark, data_dir))
    )


def approx_system_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many teams each rating system covers, overall and in the final week."""
    return profiles.estimate_system_coverage(read_table(spark, data_dir, "rankings"))
