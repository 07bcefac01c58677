"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and each run of non-letter characters is collapsed to one space, so digits and markup do not
affect the result. Training counts the n-grams of all labelled texts. The log-probability matrix has a fixed size per
language; it is broadcast and multiplied by the sparse n-gram counts of each batch of texts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from courtcast.llm.batches import (
    make_batch_udf,
    to_code_points,
    build_letter_mask,
    offsets_to_parent_indices,
    iter_row_slices,
    iter_text_slices,
)
from courtcast.llm.frames import (
    checkpoint_to_parquet,
    sanitize_text,
    with_derived_columns,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
SMOOTHING = 0.1
MIN_SCORE = 0.5
MIN_FIT = 0.0
# With the default bucket count, this caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

_SLICE_BYTES = 1 << 17
_WINDOW = 2 * _SLICE_BYTES
_HASH_FACTOR = 0x9E3779B1


@dataclass(frozen=True)
class LanguageIdModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    bucket_bits: int


def fit_language_id(
    docs: DataFrame,
    longest_ngram: int = LONGEST_NGRAM,
    bucket_bits: int = BUCKET_BITS,
    smoothing: float = SMOOTHING,
    max_languages: int = MAX_LANGUAGES,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageIdModel:
    """Train on all labelled rows that contain a letter. Raise ValueError for more than `max_languages` languages."""
    n_buckets = 1 << bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_mask = build_letter_mask()
        counts_by_lang = {}
        for batch in iter_row_slices(batches, 16 * _SLICE_BYTES):
            for lang in batch["lang"].unique().to_pylist():
                # The extra slot after the last bucket holds the document count.
                lang_counts = counts_by_lang.setdefault(
                    lang, np.zeros(n_buckets + 1, np.int64)
                )
                _validate_language_count(len(counts_by_lang), max_languages)
                for texts in iter_text_slices(
                    [batch["text"].filter(pc.equal(batch["lang"], lang))], _SLICE_BYTES
                ):
                    has_letters = np.zeros(len(texts), bool)
                    for text_indices, ngrams in iter_hashed_ngrams(
                        texts, letter_mask, longest_ngram, bucket_bits
                    ):
                        lang_counts[:n_buckets] += np.bincount(
                            ngrams, minlength=n_buckets
                        )
                        has_letters[text_indices] = True
                    lang_counts[n_buckets] += has_letters.sum()
        for lang, lang_counts in counts_by_lang.items():
            nonzero = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "n": lang_counts[nonzero],
                }
            )

    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    partial_counts = labelled.filter("lang IS NOT NULL").mapInArrow(
        count_ngrams, "lang string, bucket long, n long"
    )
    total_counts = checkpoint_to_parquet(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang
        for row in total_counts.filter(col("bucket") == n_buckets).take(
            max_languages + 1
        )
    )
    _validate_language_count(len(languages), max_languages)

    sparse_counts = total_counts.toArrow()
    counts = np.zeros((len(languages), n_buckets + 1))
    lang_indices = pc.index_in(sparse_counts["lang"], pa.array(languages, pa.string()))
    counts[lang_indices.to_numpy(), sparse_counts["bucket"].to_numpy()] = sparse_counts[
        "n"
    ].to_numpy()
    doc_counts = counts[:, n_buckets]
    smoothed_counts = counts[:, :n_buckets] + smoothing
    log_likelihoods = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageIdModel(
        tuple(languages), log_priors, log_likelihoods, longest_ngram, bucket_bits
    )


def identify_language(
    docs: DataFrame, model: LanguageIdModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language, and `score`, its posterior probability.

    The result is "und" with a score of 0 if the text is null or has no letters, or if the model has no languages. Ties
    are broken alphabetically. Texts are never truncated, and each prediction depends only on the row's text. Other
    columns pass through unchanged, including nulls, but existing `lang_pred` and `score` columns are overwritten.
    Empty input returns no rows.
    """
    prediction = _predict(docs.sparkSession, sanitize_text(text_col), model)
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {"lang_pred": result["lang"], "score": result["score"]},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all model languages) with at least `min_score`, unchanged.

    The posterior only compares the model's languages, so it can be high even for an unseen script or random letters.
    Each text must therefore also meet `min_fit`, the minimum mean log-likelihood ratio (in nats) of its n-grams
    against a uniform distribution.

    If the model has no languages and `languages` is None, only texts without letters are dropped.
    """
    if languages is None and not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _predict(docs.sparkSession, sanitize_text(text_col), model)
    scored = docs.select(struct("*").alias("row"), prediction.alias("found"))
    meets_thresholds = (col("found.score") >= min_score) & (col("found.fit") >= min_fit)
    return scored.filter(
        col("found.lang").isin(allowed_languages) & meets_thresholds
    ).select("row.*")


def iter_hashed_ngrams(
    texts: pa.Array, letter_mask: np.ndarray, longest_ngram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's text index and hash bucket, one character window at a time. Space unigrams are skipped."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    )
    is_letter = letter_mask.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    is_letter = is_letter[keep_mask]
    text_indices = offsets_to_parent_indices(offsets).astype(np.uint32)[keep_mask]
    code_points = np.where(is_letter, code_points[keep_mask], ord(" "))

    for start in range(0, len(code_points), _WINDOW):
        window = slice(start, start + _WINDOW + longest_ngram - 1)
        chars, char_text_indices = code_points[window], text_indices[window]
        hashes, is_valid, ngrams = chars * _HASH_FACTOR, is_letter[window], []
        for length in range(1, longest_ngram + 1):
            ngrams.append(
                [
                    arr[:_WINDOW][is_valid[:_WINDOW]]
                    for arr in (char_text_indices[: len(hashes)], hashes)
                ]
            )
            hashes = ((hashes ^ (hashes >> 15))[:-1] + chars[length:]) * _HASH_FACTOR
            is_valid = char_text_indices[length:] == char_text_indices[:-length]
        ngram_text_indices, ngram_hashes = map(np.concatenate, zip(*ngrams))
        yield ngram_text_indices, ngram_hashes >> (32 - bucket_bits)


def _predict(spark: SparkSession, text: Column, model: LanguageIdModel) -> Column:
    """Predict `lang`, its posterior `score`, and `fit`, its mean log-likelihood ratio per n-gram against uniform."""
    broadcast_weights = spark.sparkContext.broadcast(model.log_likelihoods)
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors
    longest_ngram = model.longest_ngram
    bucket_bits = model.bucket_bits

    def predict_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_mask = build_letter_mask()
        for texts in iter_text_slices(arrays, _SLICE_BYTES):
            log_likelihoods = np.zeros((len(texts), len(log_priors)))
            n_ngrams = np.zeros(len(texts))
            for text_indices, ngrams in iter_hashed_ngrams(
                texts, letter_mask, longest_ngram, bucket_bits
            ):
                if len(ngrams) and len(log_priors):
                    rows, sums = _sparse_product(
                        text_indices, ngrams, bucket_bits, broadcast_weights.value
                    )
                    log_likelihoods[rows] += sums
                    n_ngrams += np.bincount(text_indices, minlength=len(texts))
            # All n-gram orders cover the same characters, so average over them to avoid overcounting evidence.
            log_joint = log_priors + log_likelihoods / longest_ngram
            has_ngrams = n_ngrams > 0
            pred = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            fit = np.zeros(len(texts))
            if has_ngrams.any():
                pred[has_ngrams] = log_joint[has_ngrams].argmax(axis=1)
                score[has_ngrams] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                )[has_ngrams].sum(axis=1)
                fit[has_ngrams] = log_likelihoods[
                    has_ngrams, pred[has_ngrams]
                ] / n_ngrams[has_ngrams] + np.log(1 << bucket_bits)
            yield pa.StructArray.from_arrays(
                [labels.take(pred), score, fit], ["lang", "score", "fit"]
            )

    return make_batch_udf(predict_batches, "lang string, score double, fit double")(
        text
    )


def _sparse_product(
    text_indices: np.ndarray, ngrams: np.ndarray, bucket_bits: int, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of texts with n-grams and the dot products of their bucket counts with each matrix row."""
    key_dtype = (
        np.uint32 if int(text_indices.max()) < 1 << (32 - bucket_bits) else np.uint64
    )
    keys, counts = np.unique(
        text_indices.astype(key_dtype) << bucket_bits | ngrams, return_counts=True
    )
    rows = (keys >> bucket_bits).astype(np.intp)
    buckets = (keys & ((1 << bucket_bits) - 1)).astype(np.intp)
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[starts], np.column_stack(
        [np.add.reduceat(weights[buckets] * counts, starts) for weights in matrix]
    )


def _validate_language_count(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
