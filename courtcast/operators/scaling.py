"""Median imputation and standardization, with statistics that are fitted once and reused for scoring."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero, double_literal
from courtcast.operators.medians import Bin, compute_exact_medians, compute_sign_bins
from courtcast.session import create_small_df
from courtcast.sources import files


@dataclass(frozen=True)
class FeatureScale:
    """A feature's imputation value, with its mean and population standard deviation after imputation."""

    feature: str
    n_rows: int
    n_missing: int
    fill: float
    mean: float
    sd: float

    def filled(self, expr: str) -> str:
        return f"coalesce({expr}, {double_literal(self.fill)})"

    def z_score(self, expr: str) -> str:
        return f"({expr} - {double_literal(self.mean)}) / {double_literal(self.sd)}"

    def scaled(self, expr: str) -> str:
        return snap_to_zero(self.z_score(self.filled(expr)))


@dataclass(frozen=True)
class Scaler:
    """Fitted statistics in feature order."""

    scales: tuple[FeatureScale, ...]

    def __getitem__(self, feature: str) -> FeatureScale:
        return {scale.feature: scale for scale in self.scales}[feature]

    def filled_array(self, suffix: str = "") -> Column:
        """Return an array column of the imputed, unscaled values in feature order."""
        return F.expr(
            f"array({', '.join(scale.filled(scale.feature + suffix) for scale in self.scales)})"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "feature string, n_rows bigint, n_missing bigint, fill double, mean double, sd double"
        return create_small_df(spark, map(astuple, self.scales), schema)

    def save(self, spark: SparkSession, directory: str) -> None:
        files.write_json(
            spark, f"{directory}/scaler.json", [asdict(scale) for scale in self.scales]
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Scaler:
        return cls(
            tuple(
                FeatureScale(**scale)
                for scale in files.read_json(spark, f"{directory}/scaler.json")
            )
        )


def fit_scaler(df: DataFrame, features: Sequence[str], suffix: str = "") -> Scaler:
    """Fit imputation and scaling statistics for each feature on the column `feature + suffix`.

    MLlib's transformers are unsuitable: Imputer does not interpolate the median and StandardScaler uses the
    sample standard deviation. `df` may be scanned several times, so materialize it first.
    """
    n_rows, bins = compute_sign_bins(df, [name + suffix for name in features])
    medians = compute_exact_medians(df, bins)
    return Scaler(
        tuple(
            _pool_moments(
                name, n_rows, bins[name + suffix], medians.get(name + suffix, 0.0)
            )
            for name in features
        )
    )


def _pool_moments(
    feature: str, n_rows: int, bins: list[Bin], fill_value: float
) -> FeatureScale:
    """Pool the moments of a column's bins, adding one bin for the imputed values. A constant column gets sd 1."""
    n_missing = n_rows - sum(bin_.size for bin_ in bins)
    bins = [*bins, Bin(n_missing, fill_value, fill_value, fill_value, 0.0)]
    mean = math.fsum(bin_.size * bin_.mean for bin_ in bins) / max(n_rows, 1)
    sd = math.sqrt(
        math.fsum(
            bin_.size * (bin_.variance + (bin_.mean - mean) ** 2) for bin_ in bins
        )
        / max(n_rows, 1)
    )
    return FeatureScale(
        feature,
        n_rows,
        n_missing,
        fill_value,
        0.0 if abs(mean) < ZERO_TOLERANCE else mean,
        1.0 if sd < ZERO_TOLERANCE else sd,
    )


def impute_median(df: DataFrame, scaler: Scaler, suffix: str = "") -> DataFrame:
    """Replace nulls in each column `feature + suffix` with the fitted median."""
    return df.withColumns(
        {
            s.feature + suffix: F.expr(s.filled(s.feature + suffix))
            for s in scaler.scales
        }
    )


def standardize(df: DataFrame, scaler: Scaler, suffix: str = "") -> DataFrame:
    """Add `feature_z`, the z-score after imputation, for each column `feature + suffix`."""
    return df.selectExpr(
        "*",
        *[f"{s.scaled(s.feature + suffix)} AS {s.feature}_z" for s in scaler.scales],
    )
