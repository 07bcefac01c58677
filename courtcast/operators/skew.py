"""Skew-resistant joins, top-N selection and sliding windows.

All opponents from outside a league share one team id, and one conference spans all leagues, so hot keys are
the normal case here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from courtcast.functions.draws import uniform
from courtcast.session import get_shuffle_partitions, create_small_df

SALT_COLUMN = "_route"
ROWS_PER_SALT = 50_000

# Caps the broadcast list of hot keys. Any further key has under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1_000

# A key sets one bit in each 64-bit word of one Bloom filter block. At this load, the false positive rate is 1%.
FILTER_WORDS = 8
KEYS_PER_FILTER_BLOCK = 48
# Caps the broadcast filter's bit array at 32 MB. Further keys send more false positives to the exact join.
MAX_FILTER_BLOCKS = 1 << 19
# Below this threshold, Spark broadcasts the keys automatically.
MIN_FILTER_KEYS = 5_000


@dataclass(frozen=True)
class Salting:
    """Adds an extra join key, `SALT_COLUMN`, to both sides of a join to distribute hot keys across many tasks.

    The column is added even without hot keys. Adaptive query execution splits a skewed join only if both sides come
    directly from a shuffle, and a side that was just grouped by the join keys would otherwise skip its shuffle.
    """

    hot_keys: DataFrame | None = None
    spread_by: str | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        join_key: Sequence[str],
        spread_by: str,
        rows_per_salt: int = ROWS_PER_SALT,
    ) -> Salting:
        """Detect the hot keys in `df` and assign each a number of salts proportional to its row count."""
        spark = df.sparkSession
        counts = (
            df.groupBy(_key_hash(df, join_key).alias(SALT_COLUMN))
            .count()
            .filter(col("count") > rows_per_salt)
        )
        salt_counts = [
            (
                key_hash,
                min(count // rows_per_salt + 1, 4 * get_shuffle_partitions(spark)),
            )
            for key_hash, count in counts.orderBy(desc("count"), SALT_COLUMN).take(
                MAX_HOT_KEYS
            )
        ]
        return (
            cls(
                create_small_df(
                    spark, salt_counts, f"{SALT_COLUMN} bigint, _salts int"
                ),
                spread_by,
            )
            if salt_counts
            else cls()
        )

    def spread(self, df: DataFrame, join_key: Sequence[str]) -> DataFrame:
        """Salt the large side of the join by assigning each row of a hot key one of that key's salts."""
        return self._routed(
            df, join_key, f"int(pmod(xxhash64({self.spread_by}), coalesce(_salts, 1)))"
        )

    def replicate(self, lookup_df: DataFrame, join_key: Sequence[str]) -> DataFrame:
        """Salt the lookup side of the join by replicating each row of a hot key once per salt."""
        return self._routed(
            lookup_df, join_key, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )

    def _routed(
        self, df: DataFrame, join_key: Sequence[str], salt_expr: str
    ) -> DataFrame:
        df = df.withColumn(SALT_COLUMN, _key_hash(df, join_key))
        if self.hot_keys is None:
            return df
        salted = df.join(broadcast(self.hot_keys), SALT_COLUMN, "left").withColumn(
            "_salt", expr(salt_expr)
        )
        return salted.withColumn(SALT_COLUMN, xxhash64(SALT_COLUMN, "_salt")).drop(
            "_salt", "_salts"
        )


def _key_hash(df: DataFrame, join_key: Sequence[str]) -> Column:
    """Hash the join key, casting integers to bigint so that equal keys hash the same regardless of integer width."""
    widened = [
        (
            f"bigint({name})"
            if isinstance(df.schema[name].dataType, IntegralType)
            else name
        )
        for name in join_key
    ]
    return expr(f"xxhash64({', '.join(widened)})")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: Sequence[str],
    how: str = "left",
    *,
    condition: str = "true",
    salting: Salting = Salting(),
) -> DataFrame:
    """Join `lookup_df`, which has few rows per key, onto `df`, which may be heavily skewed.

    Spark broadcasts the lookup table if it is small enough, and otherwise shuffles and splits skewed partitions.
    """
    lookup_aliases = {name: f"_their_{name}" for name in [SALT_COLUMN, *join_key]}
    lookup_df = salting.replicate(lookup_df, join_key).withColumnsRenamed(
        lookup_aliases
    )
    join_condition = " AND ".join(
        [
            *(f"{left} = {right}" for left, right in lookup_aliases.items()),
            f"({condition})",
        ]
    )
    return (
        salting.spread(df, join_key)
        .join(lookup_df, expr(join_condition), how)
        .drop(SALT_COLUMN, *lookup_aliases.values())
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match `keys_df` on all of its columns, prefiltering to reduce the shuffle.

    `keys_df` is scanned several times, so materialize it first.
    """
    return lookup_join(
        _split_by_bloom_filter(df, keys_df)[0], keys_df, keys_df.columns, "left_semi"
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows of `semi_join`, possibly with a few false positives, without shuffling a large key set.

    Intended for callers that join on the same keys next.
    """
    return (
        semi_join(df, keys_df)
        if keys_df.count() < MIN_FILTER_KEYS
        else _split_by_bloom_filter(df, keys_df)[0]
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that `semi_join` excludes. `df` is scanned twice so that nearly all of them skip the shuffle."""
    candidates, unmatched = _split_by_bloom_filter(df, keys_df)
    return unmatched.unionByName(
        lookup_join(candidates, keys_df, keys_df.columns, "left_anti")
    )


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, using a blocked Bloom filter built from `keys_df`."""
    n_keys = keys_df.count()
    if n_keys < MIN_FILTER_KEYS:
        return df, df.limit(0)
    n_blocks = min(n_keys // KEYS_PER_FILTER_BLOCK + 1, MAX_FILTER_BLOCKS)

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        hashed = input_df.withColumn("_hash", _key_hash(input_df, keys_df.columns))
        return hashed.selectExpr(
            "*", f"pmod(_hash, {n_blocks}) AS _block", "xxhash64(_hash) AS _bits"
        )

    bit_masks = {
        f"_word_{i}": f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
        for i in range(FILTER_WORDS)
    }
    bloom_filter = (
        add_hash_columns(keys_df)
        .groupBy("_block")
        .agg(*[expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()])
    )
    probed = add_hash_columns(df).join(broadcast(bloom_filter), "_block", "left")
    might_match = expr(
        " AND ".join(
            f"(coalesce({word}, 0L) & {mask}) != 0" for word, mask in bit_masks.items()
        )
    )
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based row number in `rank_column` if it is given.

    Spark applies the limit in every input task before the shuffle, so a skewed group never lands in one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("_place", row_number).filter(f"_place <= {n}")
    return (
        top_rows.withColumnRenamed("_place", rank_column)
        if rank_column
        else top_rows.drop("_place")
    )


def add_rolling_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    n: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over the `n` preceding rows in each row's group. `order_by` must be unique within a group.

    A plain window would sort a whole group in one task. Instead, groups are split into chunks, and each chunk gets
    a copy of the rows just before it, so chunks are processed independently and the result is still exact.
    """
    chunked = _assign_chunks(df, group_by, order_by)
    chunk_key = [*group_by, "_chunk"]
    chunk_tails = top_n_per_group(
        chunked.filter("_chunk < _last_chunk"),
        chunk_key,
        [desc(name) for name in order_by],
        n,
    )
    # A chunk may contain only one row, so each of the next n chunks may need a given chunk's tail.
    overlap_rows = chunk_tails.withColumn(
        "_chunk",
        expr(f"explode(sequence(_chunk + 1, least(_chunk + {n}, _last_chunk)))"),
    )
    window = Window.partitionBy(*chunk_key).orderBy(*order_by).rowsBetween(-n, -1)
    return (
        chunked.withColumn("_is_copy", lit(False))
        .unionByName(overlap_rows.withColumn("_is_copy", lit(True)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter("NOT _is_copy")
        .drop("_chunk", "_last_chunk", "_is_copy")
    )


def _assign_chunks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each row a chunk index within its group, based on sampled range boundaries.

    A fixed number of boundaries is sampled from the whole table, so a group gets boundaries in proportion to its
    size and most groups get none. The choice of boundaries does not affect the final result.
    """
    n_boundaries = 8 * get_shuffle_partitions(df.sparkSession)
    sort_key = f"struct({', '.join(order_by)})"
    random_value = uniform(xxhash64(*group_by, *order_by))
    boundaries = (
        df.filter(random_value < 2 * n_boundaries / max(df.count(), 1))
        .orderBy(random_value, *group_by, *order_by)
        .limit(n_boundaries)
        .groupBy(*group_by)
        .agg(expr(f"sort_array(collect_list({sort_key})) AS _cuts"))
    )
    chunked = df.join(broadcast(boundaries), list(group_by), "left").withColumn(
        "_chunk", lit(0)
    )
    # Binary search for the number of boundaries at or before each row.
    for power in reversed(range(n_boundaries.bit_length())):
        reached_boundary = f"get(_cuts, _chunk + {2**power - 1}) <= {sort_key}"
        chunked = chunked.withColumn(
            "_chunk", expr(f"if({reached_boundary}, _chunk + {2**power}, _chunk)")
        )
    # The generator blocks predicate pushdown, which would inline every step of the search into later filters.
    chunk_expr = "inline(array(struct(_chunk, array_size(_cuts) AS _last_chunk)))"
    return chunked.selectExpr(*df.columns, chunk_expr)
