"""Expressions for game sequences: arrays with one value, or one array of channels, per game."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, array_size, concat, lit, zip_with

from courtcast.defaults import SEQUENCE_LENGTH


def pad_sequence(values: Column | str, length: int = SEQUENCE_LENGTH) -> Column:
    """Left-pad with zeros to `length`, so that the latest game is always the last time step."""
    return concat(array_repeat(lit(0), length - array_size(values)), values)


def sequence_diff(a: Column | str, b: Column | str) -> Column:
    """Return the element-wise difference `a - b`, aligned by position rather than by date."""
    return zip_with(a, b, lambda left, right: left - right)


def append_channels(
    margins: Column | str, points: Column | str, *static_features: Column | str
) -> Column:
    """Build one array per time step: the margin, the points and then the season-level features."""
    return zip_with(
        margins, points, lambda margin, score: array(margin, score, *static_features)
    )
