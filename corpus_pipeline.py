"""Turn raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Results are checkpointed to shared storage, so losing an
executor only recomputes part of one stage. Every stage handles texts of any length without truncation and returns no
rows for empty input. All but the last pass the input columns through unchanged, regardless of their names or nulls.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from courtcast import build_session
from courtcast.llm import exact_dedup, jobs, language_id, minhash, quality
from courtcast.llm.frames import checkpoint_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a compression-based quality classifier fitted on the labels table.

    Null text is scored as an empty string, duplicate rows get the same result, and the threshold is inclusive.
    Null labels are ignored. If there are no labels, all rows are kept.
    """
    return quality.filter_by_quality(
        docs, quality.fit_quality(docs, jobs.read_table(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or cannot be confidently identified as one of the corpus languages.

    Null and empty texts are dropped. Rows with a null language are excluded from training but still scored, and
    duplicate rows get the same result. Texts tied between two languages are kept. If there are no language labels,
    only texts without letters are dropped.
    """
    return language_id.filter_by_language(docs, language_id.fit_language_id(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id.

    Null text is treated as an empty string, null ids sort last, and identical rows are reduced to one.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null and blank texts never match and are always kept. Null ids sort last, and identical rows are reduced to one.
    """
    return minhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into sequences.

    Null or empty text yields only the end-of-text token. Rows with null or duplicate ids are packed as usual.
    """
    return jobs.pack_with_checksums(docs)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed chunks of the documents that pass every filter."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)
