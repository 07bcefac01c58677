"""Salted joins for skewed keys, such as a large duplicate group or a hot bucket.

Each row's salt is a hash of a column that varies within its key. The lookup row for a key is replicated only to the
salts present for that key, so rare keys add no overhead. Adaptive query execution can split the salted joins further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, explode, getbit, lit, pmod, sequence

# The salts present for each key are stored as a bitmask in a single long.
NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    aggregates: dict[str, Column],
    having: str = "true",
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but without shuffling a key into one partition.

    Only rows whose group satisfies `having` are returned. Keys must not be null.
    """
    salted_df = _with_salt(df, spread_by)
    agg_df = salted_df.groupBy(*keys).agg(
        _salt_bitmask(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_df.join(
        _replicate_per_salt(agg_df.filter(having)), [*keys, "salt"]
    ).drop("salt")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join against a lookup table with one row per join key."""
    salted_df = _with_salt(df, spread_by)
    matched_df = (
        salted_df.groupBy(join_key).agg(_salt_bitmask()).join(lookup_df, join_key)
    )
    return salted_df.join(
        _replicate_per_salt(matched_df), [join_key, "salt"], how
    ).drop("salt")


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))


def _salt_bitmask() -> Column:
    return bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    all_salts = explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    return (
        df.withColumn("salt", all_salts)
        .filter(getbit("salts", "salt") == 1)
        .drop("salts")
    )
