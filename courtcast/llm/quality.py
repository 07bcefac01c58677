"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference in compressed size
is divided by the square root of the text size, so that noise is comparable across lengths, and calibrated to the
probability that the text is good. Repetitive text compresses well without either dictionary and shows no difference,
so the calibration also uses the compression ratio as a feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from courtcast.llm.batches import make_batch_udf, iter_text_slices
from courtcast.llm.calibration import Calibration, fit_calibration
from courtcast.llm.frames import labelled_sample, sanitize_text, with_derived_columns

DOCUMENTS_PER_CLASS = 10_000
PASSAGES_PER_CLASS = 8192
PASSAGE_BYTES = 512
DICTIONARY_BYTES = 1 << 18
MIN_SCORE = 0.3

_COMPRESSION_LEVEL = 3
# Compress long texts frame by frame, because the compressor soon relies more on earlier input than on the dictionary.
_FRAME_BYTES = 1024
# Segment size (k) and match size (d) for dictionary training.
_SEGMENT_BYTES, _MATCH_BYTES = 256, 6
_MIN_PASSAGES = 16


@dataclass(frozen=True)
class QualityModel:
    bad_dictionary: bytes
    good_dictionary: bytes
    calibration: Calibration


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    documents_per_class: int = DOCUMENTS_PER_CLASS,
    passages_per_class: int = PASSAGES_PER_CLASS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on up to `documents_per_class` documents per label (1 = good, 0 = bad).

    Half of the texts are split into passages, and each dictionary is trained on up to `passages_per_class` of them.
    The other half is held out for calibration. Null labels are ignored. If there are no labels, every text scores 0.5.
    """
    sample_df, shift = labelled_sample(
        docs, labels, label_col, documents_per_class, id_col, text_col
    )
    is_train = pmod(xxhash64("text"), lit(2)) == 0
    class_passages = [
        _sample_passages(
            sample_df.filter(is_train & (col("label") == label)), passages_per_class
        )
        for label in (0, 1)
    ]
    # A larger dictionary compresses all text better, so cap both at a size the smaller class has enough data for.
    dict_size = min(
        dictionary_bytes, *(sum(map(len, passages)) // 2 for passages in class_passages)
    )
    bad_dictionary, good_dictionary = (
        _train_dictionary(passages, dict_size) for passages in class_passages
    )
    holdout_df = sample_df.filter(~is_train).select(
        "label",
        _compression_metrics(col("text"), bad_dictionary, good_dictionary).alias(
            "sizes"
        ),
    )
    return QualityModel(
        bad_dictionary,
        good_dictionary,
        fit_calibration(holdout_df, *_calibration_features(col("sizes")), shift=shift),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add `gain` (the normalised difference in compressed size) and `score` (the probability that the text is good).

    Texts are never truncated, and null or empty text has a gain of 0. Scores depend only on the text, so duplicates
    score the same. Existing `gain` and `score` columns are overwritten; all others are preserved, including nulls.
    Empty input returns no rows.
    """

    def build_columns(metrics: Column) -> dict[str, Column]:
        return {
            "gain": metrics["gain"],
            "score": model.calibration.chance(*_calibration_features(metrics)),
        }

    return with_derived_columns(
        docs,
        _compression_metrics(
            sanitize_text(text_col), model.bad_dictionary, model.good_dictionary
        ),
        build_columns,
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score at least `min_score`, with all columns unchanged."""
    nested_df = docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    return (
        score_quality(nested_df, model)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _sample_passages(text_df: DataFrame, limit: int) -> list[bytes]:
    """Split the texts into passages and return up to `limit` distinct ones with the lowest hashes."""
    binary_df = text_df.filter("text != ''").select(
        col("text").cast("binary").alias("data")
    )
    starts = explode(sequence(lit(1), length("data"), lit(PASSAGE_BYTES))).alias(
        "start"
    )
    passages_df = binary_df.select("data", starts).select(
        substring("data", "start", PASSAGE_BYTES).alias("passage")
    )
    return (
        passages_df.distinct()
        .orderBy(xxhash64("passage"), "passage")
        .limit(limit)
        .toArrow()["passage"]
        .to_pylist()
    )


def _train_dictionary(passages: list[bytes], dict_size: int) -> bytes:
    """Train a zstandard dictionary, falling back to raw content if there is too little training data."""
    if len(passages) < _MIN_PASSAGES or dict_size < 4 * _SEGMENT_BYTES:
        return b"\n" + b"".join(passages)[: 2 * dict_size]
    return zstandard.train_dictionary(
        dict_size, passages, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _calibration_features(metrics: Column) -> tuple[Column, Column]:
    return asinh(metrics["gain"]), metrics["ratio"]


def _compression_metrics(
    text: Column, bad_dictionary: bytes, good_dictionary: bytes
) -> Column:
    """Return a struct with the good dictionary's `gain` over the bad one and its compressed-to-raw size `ratio`."""

    def compute_metrics(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            )
            for dictionary in (bad_dictionary, good_dictionary)
        ]

        def compute_sizes(data: bytes) -> list[int]:
            frames = [
                data[start : start + _FRAME_BYTES]
                for start in range(0, len(data), _FRAME_BYTES)
            ]
            return [
                max(len(data), 1),
                *(
                    sum(map(len, map(compressor.compress, frames)))
                    for compressor in compressors
                ),
            ]

        for texts in iter_text_slices(arrays):
            raw_sizes, bad_sizes, good_sizes = np.array(
                [compute_sizes(data) for data in texts.cast(pa.binary()).to_pylist()]
            ).T
            metrics = (bad_sizes - good_sizes) / np.sqrt(raw_sizes), np.minimum(
                good_sizes / raw_sizes, 1
            )
            yield pa.StructArray.from_arrays(metrics, ["gain", "ratio"])

    return make_batch_udf(compute_metrics, "gain double, ratio double")(text)
