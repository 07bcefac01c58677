"""Exact deduplication with salted aggregation to handle skew, using only built-in DataFrame functions.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. They are
aggregated in three stages: map-side within each task, per digest and salt, and across salts. Every stage groups by
the full content; the digest only determines the number of salts, so a hash collision never merges distinct texts.
Infrequent digests are not salted and are fully aggregated by the second stage, so most text is shuffled only once.

Null text is treated as an empty string, and texts are never truncated. Rows with duplicate ids are counted
separately, and exactly one row per group is kept. Null ids sort last. Empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from courtcast.llm.frames import checkpoint_with_row_ids
from courtcast.sources.workspace import materialize

ROWS_PER_SALT = 500
# Caps the number of salted digests, and thus the broadcast size. Rows per salt is raised as needed to stay within it.
MAX_SALTED_DIGESTS = 1_000_000

# Matches whitespace runs except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_text(column: str) -> Column:
    return regexp_replace(
        coalesce(col(column).cast("string"), lit("")),
        _IRREGULAR_WHITESPACE_PATTERN,
        " ",
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_salt: int = ROWS_PER_SALT,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalized text) for each input row.

    The row with the smallest id in each duplicate group is kept. Other input columns are ignored regardless of name.
    """
    normalized = docs.select(
        col(id_col).alias("id"), normalize_text(text_col).alias("content")
    )
    partial_groups = checkpoint_with_row_ids(
        _with_salted_digest(normalized, rows_per_salt, digest)
        .groupBy("digest", "salt", "content")
        .agg(sort_array(collect_list(_dedup_sort_key("id"))).alias("members"))
        .select(
            "digest",
            "members",
            col("members")[0].alias("winner"),
            size("members").cast("long").alias("size"),
            sha2("content", 256).alias("text_sha256"),
            when(col("salt").isNotNull(), col("content")).alias("unsettled"),
        ),
        "share",
    )
    merged_groups = (
        partial_groups.filter("unsettled IS NOT NULL")
        .groupBy("digest", "unsettled")
        .agg(
            F.min(struct("winner", "share")).alias("best"),
            F.sum("size").alias("total"),
            collect_list("share").alias("shares"),
        )
        .select(explode("shares").alias("share"), "best", "total")
    )
    canonical = coalesce("best", struct("winner", "share"))
    return (
        partial_groups.join(merged_groups, "share", "left")
        .select("*", posexplode("members").alias("place", "member"))
        .select(
            col("member.id").alias(id_col),
            canonical["winner"]["id"].alias("keep_id"),
            coalesce("total", "size").alias("group_size"),
            ((canonical["share"] == col("share")) & (col("place") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_salt: int = ROWS_PER_SALT,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return the deduplicated rows unchanged. Full rows are carried through the aggregations to avoid a join."""
    normalized = docs.select(
        struct("*").alias("row"),
        _dedup_sort_key(id_col).alias("rank"),
        normalize_text(text_col).alias("content"),
    )
    agg_exprs = min_by("row", "rank").alias("row"), F.min("rank").alias("rank")
    partial_groups = (
        _with_salted_digest(normalized, rows_per_salt, digest)
        .groupBy("digest", "salt", "content")
        .agg(*agg_exprs)
    )
    merged_groups = (
        partial_groups.filter("salt IS NOT NULL")
        .groupBy("digest", "content")
        .agg(*agg_exprs)
    )
    return (
        partial_groups.filter("salt IS NULL")
        .select("row.*")
        .union(merged_groups.select("row.*"))
    )


def _dedup_sort_key(id_col: str) -> Column:
    return struct(isnull(id_col).alias("missing"), col(id_col).alias("id"))


def _with_salted_digest(
    df: DataFrame, rows_per_salt: int, digest: Callable[[Column], Column]
) -> DataFrame:
    """Add `digest`, plus `salt` for hot keys. Salts are assigned per partition so duplicates combine map-side."""
    df = df.withColumn("digest", digest(col("content")))
    bucket_size = max(rows_per_salt, df.count() // MAX_SALTED_DIGESTS)
    hot_keys = df.groupBy("digest").count().filter(col("count") > bucket_size)
    salt_counts = materialize(
        hot_keys.select("digest", ceil(col("count") / bucket_size).alias("salts"))
    )
    salt = pmod(F.hash(spark_partition_id()), "salts")
    return df.join(broadcast(salt_counts), "digest", "left").withColumn("salt", salt)
