"""Detect toxic passages by finding the maximal scoring segments of a text.

Each word's score is its toxic-versus-clean log-odds under a Dirichlet prior (Monroe et al., 2008), minus a small
penalty that gives ordinary text a negative drift. The Ruzzo-Tompa algorithm (1999) finds all maximal segments in linear
time. Under the null hypothesis, segment scores have an exponential tail and their maximum follows an extreme-value
distribution (Karlin and Altschul, 1990). Fitting it on clean documents gives each segment an E-value: the expected
number of segments scoring at least as high in a clean text of the same length. A document's E-values are aggregated
into an evidence score, which is then calibrated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    expm1,
    lit,
    log,
    log1p,
    size,
    transform,
)

from courtcast.llm.batches import (
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    build_letter_mask,
    iter_text_slices,
)
from courtcast.llm.calibration import Calibration, fit_calibration
from courtcast.llm.frames import (
    labelled_sample,
    checkpoint_to_parquet,
    sanitize_text,
    with_derived_columns,
)
from courtcast.llm.toxic_lexicon import Lexicon, fit_lexicon, tokenize_letter_runs

DOCUMENTS_PER_CLASS = 50_000
LEXICON_SIZE = 100_000
PRIOR_COUNT = 5.0
STEM_LETTERS = 5
WORD_COST = 0.25
MAX_E_VALUE = 0.05

# Word scores are quantised to integer thousandths so that sums are exact regardless of batching.
_SCORE_UNIT = 1e-3
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class NullDistribution:
    """Null model: a clean text of n words has on average `rate * n * exp(-decay * s)` segments scoring at least s."""

    rate: float
    decay: float

    def log_e_value(self, segment: Column, n_words: Column) -> Column:
        return log(n_words * self.rate) - segment["log_odds"] * self.decay

    def evidence(self, scan: Column) -> Column:
        """Sum -ln P over segments, where P = 1 - exp(-E) is the probability of a maximum score at least as high."""

        def compute_surprisal(segment: Column) -> Column:
            log_e = self.log_e_value(segment, scan["n_words"])
            return -coalesce(log(-expm1(-exp(log_e))), log_e)

        return aggregate(
            scan["segments"],
            lit(0.0),
            lambda acc, segment: acc + compute_surprisal(segment),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    word_cost: float
    law: NullDistribution
    calibration: Calibration


class _Segment(NamedTuple):
    first: int
    last: int
    low: int
    high: int
    lower: int


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    documents_per_class: int = DOCUMENTS_PER_CLASS,
    lexicon_size: int = LEXICON_SIZE,
    prior_count: float = PRIOR_COUNT,
    stem_letters: int = STEM_LETTERS,
    word_cost: float = WORD_COST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on up to `documents_per_class` documents per label (1 = toxic, 0 = clean).

    The model uses up to `lexicon_size` of the most significant words and stems, where a stem is the first
    `stem_letters` letters of a word. The null distribution and calibration are fitted on leave-one-out scans of the
    labelled texts. Null labels are ignored.
    If either class is missing, no word is significant and all texts get the same score.
    """
    sample_df, shift = labelled_sample(
        docs, labels, label_col, documents_per_class, id_col, text_col
    )
    lexicon = fit_lexicon(sample_df, lexicon_size, prior_count, stem_letters)
    clean_df, toxic_df = (
        sample_df.filter(col("label") == label).select(
            "label",
            _scan(
                docs.sparkSession, col("text"), lexicon, word_cost, counted_as=label
            ).alias("scan"),
        )
        for label in (0, 1)
    )
    scans_df = checkpoint_to_parquet(clean_df.union(toxic_df))
    null_distribution = _fit_null_distribution(
        scans_df.filter("label = 0").select("scan.*")
    )
    calibration = fit_calibration(
        scans_df, log1p(null_distribution.evidence(col("scan"))), shift=shift
    )
    return ToxicityModel(lexicon, word_cost, null_distribution, calibration)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    max_e_value: float = MAX_E_VALUE,
    text_col: str = "text",
) -> DataFrame:
    """Add `score` (the probability that the text is toxic) and `passages` (segments with E-value <= `max_e_value`).

    Each passage is (start, end, log_odds, e_value), with zero-based, end-exclusive character offsets. Words are
    lowercased runs of letters. Null or empty text has no passages and scores the same as any text with no evidence.
    Texts are never truncated, results depend only on the row's text, and ties go to the shortest segment. Existing
    `score` and `passages` columns are overwritten; all others are preserved, including nulls. Empty input returns no
    rows.
    """

    def build_columns(scan: Column) -> dict[str, Column]:
        def with_e_value(segment: Column) -> Column:
            return segment.withField(
                "e_value", exp(model.law.log_e_value(segment, scan["n_words"]))
            )

        return {
            "score": model.calibration.chance(log1p(model.law.evidence(scan))),
            "passages": F.filter(
                transform(scan["segments"], with_e_value),
                lambda segment: segment["e_value"] <= max_e_value,
            ),
        }

    return with_derived_columns(
        docs,
        _scan(
            docs.sparkSession, sanitize_text(text_col), model.lexicon, model.word_cost
        ),
        build_columns,
    )


def find_maximal_segments(
    cumsum_before: Sequence[int], cumsum_after: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the indices of the first and last positive score in each maximal segment.

    The inputs are the cumulative sums immediately before and after each positive score.
    """
    stack: list[_Segment] = []
    for last, (low, high) in enumerate(zip(cumsum_before, cumsum_after)):
        first, lower_idx = last, len(stack) - 1
        while True:
            # Each segment points to the nearest earlier one with a lower starting sum, which keeps the scan linear.
            while lower_idx >= 0 and stack[lower_idx].low >= low:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].high >= high:
                break
            predecessor = stack[lower_idx]
            del stack[lower_idx:]
            first = predecessor.first
            low = predecessor.low
            lower_idx = predecessor.lower
        stack.append(_Segment(first, last, low, high, lower_idx))
    return [(segment.first, segment.last) for segment in stack]


def _scan(
    spark: SparkSession,
    text: Column,
    lexicon: Lexicon,
    word_cost: float,
    counted_as: int | None = None,
) -> Column:
    lexicon_broadcast = spark.sparkContext.broadcast(vars(lexicon))

    def scan_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_mask = build_letter_mask()
        local_lexicon = Lexicon(**lexicon_broadcast.value)
        for texts in iter_text_slices(arrays):
            words, offsets, spans = tokenize_letter_runs(texts, letter_mask)
            scores = np.rint(
                (local_lexicon.log_odds(words, offsets, counted_as) - word_cost)
                / _SCORE_UNIT
            ).astype(np.int64)
            cumsum, positive_idx = sizes_to_offsets(scores), np.flatnonzero(scores > 0)
            cumsum_before, cumsum_after = (
                cumsum[positive_idx].tolist(),
                cumsum[positive_idx + 1].tolist(),
            )
            segment_bounds = [
                (start + first, start + last)
                for start, end in pairwise(
                    np.searchsorted(positive_idx, offsets).tolist()
                )
                for first, last in find_maximal_segments(
                    cumsum_before[start:end], cumsum_after[start:end]
                )
            ]
            first_idx, last_idx = positive_idx[
                np.array(segment_bounds, np.intp).reshape(-1, 2)
            ].T
            fields = (
                spans[first_idx, 0],
                spans[last_idx, 1],
                (cumsum[last_idx + 1] - cumsum[first_idx]) * _SCORE_UNIT,
            )
            segments = pa.StructArray.from_arrays(fields, ["start", "end", "log_odds"])
            segments_by_text = to_list_array(
                np.searchsorted(first_idx, offsets), segments
            )
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), segments_by_text], ["n_words", "segments"]
            )

    return make_batch_udf(scan_batches, _SCAN_SCHEMA)(text)


def _fit_null_distribution(clean_scans_df: DataFrame) -> NullDistribution:
    """Fit the exponential tail to segments from clean texts. One pseudo-segment with odds of 10 keeps it defined."""
    doc_log_odds = aggregate(col("segments.log_odds"), lit(0.0), lambda acc, x: acc + x)
    totals = clean_scans_df.agg(
        F.sum("n_words"), F.sum(size("segments")), F.round(F.sum(doc_log_odds), 3)
    ).first()
    n_words, n_segments, total_log_odds = (value or 0 for value in totals)
    return NullDistribution(
        rate=(n_segments + 1) / (n_words + 1),
        decay=(n_segments + 1) / (total_log_odds + math.log(10)),
    )
