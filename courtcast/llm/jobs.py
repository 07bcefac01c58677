"""Jobs that run each corpus operator on a full table, given a Spark session and an input directory.

The directory contains `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, quality, toxic) and
`embeddings.parquet` (vec_id, embedding). Jobs that train a model hold out a fixed fold of the ids and flag it in the
output, so the output can also be used to evaluate the model.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    greatest,
    lit,
    size,
    sort_array,
)

from courtcast.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    language_model,
    licenses,
    minhash,
    packing,
    quality,
    sentence_pieces,
    toxicity,
)

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and neural models trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic passages with a model trained on 3/4 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(), "passages"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its token ids and their checksum."""
    chunks = packing.pack_documents(
        docs, _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, detected by explicit name (the baseline) or by notice text.

    The score is the maximum notice containment. It is 1 if a license is named and 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "blocks.label")).alias("labels"),
        greatest(
            array_max("blocks.containment"), (size("phrases") > 0).cast("double")
        ).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose word shingles have Jaccard similarity of at least 0.75."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings, linking pairs with cosine similarity of at least 0.9."""
    return embedding_dedup.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a model trained on 4/5 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(), "gain"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 4/5 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = language_id.fit_language_id(docs.filter(~held_out))
    return language_id.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to the original text."""
    model = sentence_pieces.load_piece_model(
        _tokenizer_path(tokenizer_dir, PIECE_MODEL)
    )
    encoded = sentence_pieces.encode_pieces(
        read_table(spark, data_dir, "documents"), model
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_pieces"), "round_trip", "ids"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predicted_label() -> Column:
    return (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
