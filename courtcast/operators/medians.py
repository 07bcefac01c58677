"""Compute exact medians of arbitrarily large columns by iterative histogram refinement.

Spark's `median` collects every distinct value of a column in one task. This module aggregates values into
bins instead, and each subsequent pass subdivides only the bin that contains the median.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtcast.functions.numbers import double_literal

BINS_PER_PASS = 512


class Bin(NamedTuple):
    """Summary statistics for one histogram bin of a column."""

    size: int
    low: float
    high: float
    mean: float
    variance: float


def compute_sign_bins(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, list[Bin]]]:
    """Return the row count and up to three bins per column, ordered negative, zero, positive."""
    return _summarize_bins(df, {column: f"signum({column})" for column in columns})


def compute_exact_medians(
    df: DataFrame, bins: Mapping[str, list[Bin]]
) -> dict[str, float]:
    """Compute the median of each column that has non-null values, starting from bins that cover its full range.

    For an even count, the median is the mean of the two middle values. Columns that are symmetric around zero,
    such as differences of mirrored games, are resolved from their sign bins without another pass.
    """
    counts = {
        column: sum(bin_stats.size for bin_stats in column_bins)
        for column, column_bins in bins.items()
    }
    median_indices = {
        column: ((count - 1) // 2, count // 2)
        for column, count in counts.items()
        if count
    }
    medians = {}
    while True:
        bin_exprs = {}
        for column in median_indices.keys() - medians.keys():
            (lower_bin, lower_offset), (upper_bin, upper_offset) = (
                _find_bin(bins[column], index) for index in median_indices[column]
            )
            middle_values = _value_at(lower_bin, lower_offset), _value_at(
                upper_bin, upper_offset
            )
            if None not in middle_values:
                medians[column] = sum(middle_values) / 2
            else:
                median_indices[column] = lower_offset, upper_offset
                bin_exprs[column] = _bin_index_expr(column, lower_bin)
        if not bin_exprs:
            return medians
        _, bins = _summarize_bins(df, dict(sorted(bin_exprs.items())))


def _find_bin(bins: list[Bin], index: int) -> tuple[Bin, int]:
    """Return the bin containing the value at zero-based `index` in sorted order, and its offset within that bin."""
    for bin_stats in bins:
        if index < bin_stats.size:
            return bin_stats, index
        index -= bin_stats.size
    raise RuntimeError(
        "The rows changed between two passes; materialize them before taking medians"
    )


def _value_at(bin_stats: Bin, offset: int) -> float | None:
    if offset == 0 or bin_stats.low == bin_stats.high:
        return bin_stats.low
    return bin_stats.high if offset == bin_stats.size - 1 else None


def _bin_index_expr(column: str, bin_stats: Bin) -> str:
    low = double_literal(bin_stats.low)
    high = double_literal(bin_stats.high)
    normalized = f"({column} - {low}) / ({high} - {low})"
    return f"if({column} BETWEEN {low} AND {high}, floor({normalized} * {BINS_PER_PASS}), NULL)"


def _summarize_bins(
    df: DataFrame, bin_exprs: Mapping[str, str]
) -> tuple[int, dict[str, list[Bin]]]:
    """Compute the row count and all columns' bins in one pass. Values with a null bin add only to the row count."""
    columns = list(bin_exprs)
    struct_exprs = [
        f"struct({i} AS i, int({bin_exprs[name]}) AS bin, double({name}) AS x)"
        for i, name in enumerate(columns)
    ]
    summary = (
        df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        .groupBy("i", "bin")
        .agg(*map(expr, ["count(*)", "min(x)", "max(x)", "avg(x)", "var_pop(x)"]))
        .collect()
    )
    bins = {name: [] for name in columns}
    for row in sorted(row for row in summary if row.bin is not None):
        bins[columns[row.i]].append(Bin(*row[2:]))
    return sum(row[2] for row in summary if row.i == 0), bins
