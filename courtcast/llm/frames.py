"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from courtcast.functions.draws import uniform
from courtcast.sources.workspace import get_shared_dir


def sanitize_text(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_derived_columns(
    docs: DataFrame, expr: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add columns derived from a single expensive expression, overwriting input columns with the same names."""
    temp_col = f"result_{uuid.uuid4().hex}"
    return (
        docs.withColumn(temp_col, expr)
        .withColumns(derive(col(temp_col)))
        .drop(temp_col)
    )


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to the shared directory and reading it back.

    Unlike a native checkpoint, this supports column pruning. If checkpoint cleanup is enabled for the session, the
    files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/stash-{uuid.uuid4().hex}"
    df.write.parquet(path, mode="errorifexists")
    if (
        spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", "false")
        == "true"
    ):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
            hadoop_path
        )
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_row_ids(df: DataFrame, row_id_col: str) -> DataFrame:
    """Add a unique row id and checkpoint to Parquet, so rows with null or duplicate ids can be distinguished."""
    return checkpoint_to_parquet(
        df.withColumn(row_id_col, monotonically_increasing_id())
    )


def bounded_sample(
    df: DataFrame, key_col: str, sample_size: int, n_rows: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest key hashes, filtering out rows far above the cutoff first."""
    hash_fraction = uniform(xxhash64(key_col))
    return (
        df.filter(hash_fraction * n_rows < 2 * sample_size + 100)
        .orderBy(hash_fraction, key_col)
        .limit(sample_size)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    per_class: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, float]:
    """Build a stratified (text, label) training sample with up to `per_class` documents for each of labels 0 and 1.

    The ids with the lowest hashes are selected. They are small enough to broadcast, so the corpus is not shuffled.
    Null ids and other labels are ignored. Texts are deduplicated, and those with conflicting labels are dropped.
    Also returns the prior correction: the log odds of label 1 among all labels minus that among the sampled labels.
    """
    labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    class_counts = {0: 0, 1: 0} | dict(
        labels.filter("label IN (0, 1)").groupBy("label").count().collect()
    )
    negatives, positives = (
        bounded_sample(labels.filter(col("label") == label), "id", per_class, n)
        for label, n in class_counts.items()
    )
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    sample = checkpoint_to_parquet(
        texts.join(broadcast(negatives.union(positives)), "id")
        .groupBy("text")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    return sample, math.log(
        max(class_counts[1], per_class) / max(class_counts[0], per_class)
    )
