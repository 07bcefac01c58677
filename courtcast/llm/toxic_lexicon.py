"""Estimate each word's log-odds of occurring in toxic versus clean documents, using Dirichlet priors.

Words with statistically significant counts are shrunk towards even odds (Monroe et al., 2008). Inflections and
compounds are often too rare to be significant. If their stem (a fixed-length prefix) is strongly toxic, they are shrunk
towards the stem's odds instead: an unseen form inherits those odds, while a benign word with the same prefix is
corrected by its own counts. All other words are neutral.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    length,
    lit,
    substring,
)

from courtcast.llm.batches import (
    to_code_points,
    from_byte_buffer,
    build_letter_mask,
    offsets_to_parent_indices,
    to_byte_buffer,
    iter_row_slices,
)
from courtcast.llm.frames import checkpoint_to_parquet

# Critical value of the G-test at p = 0.001.
_MIN_SIGNIFICANCE = 10.83
# Topic and language alone make many stems significant, but with small effect sizes.
_MIN_STEM_LOG_ODDS = 1.5
_MAX_WORD_LENGTH = 100
_STEM_MARK = "-"


@dataclass(frozen=True)
class Lexicon:
    """Words and marker-suffixed stems with their clean and toxic `counts`. A final zero row covers unknown terms."""

    terms: pa.Array
    counts: np.ndarray
    toxic_share: float
    prior_count: float
    stem_letters: int

    def log_odds(
        self, words: pa.Array, offsets: np.ndarray, counted_as: int | None = None
    ) -> np.ndarray:
        """Return each word's log-odds. For leave-one-out scoring, pass the texts' training label as `counted_as`."""
        encoded = words.dictionary_encode()
        inverse_idx = encoded.indices.to_numpy()
        word_idx, stem_idx = (
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
            for terms in (
                encoded.dictionary,
                _stems(encoded.dictionary, self.stem_letters),
            )
        )
        if counted_as is None:
            return self._rate(self.counts[word_idx], self.counts[stem_idx])[inverse_idx]

        doc_word_keys, inverse_idx = np.unique(
            offsets_to_parent_indices(offsets) << 32 | inverse_idx, return_inverse=True
        )
        doc_idx, dict_idx = np.divmod(doc_word_keys, 1 << 32)
        word_idx = word_idx[dict_idx]
        stem_idx = stem_idx[dict_idx]
        one_hot = np.eye(2)[counted_as]
        _, doc_stem_idx, form_counts = np.unique(
            doc_idx << 32 | stem_idx, return_inverse=True, return_counts=True
        )
        leave_one_out_counts = self.counts[word_idx] - one_hot, self.counts[
            stem_idx
        ] - np.outer(form_counts[doc_stem_idx], one_hot)
        return self._rate(*np.maximum(leave_one_out_counts, 0))[inverse_idx]

    def _rate(self, word_counts: np.ndarray, stem_counts: np.ndarray) -> np.ndarray:
        is_significant, use_stem_prior = (
            _g_statistic(counts, self.toxic_share) >= _MIN_SIGNIFICANCE
            for counts in (word_counts, stem_counts)
        )
        stem_prior = self._posterior(stem_counts)
        use_stem_prior &= stem_prior >= _MIN_STEM_LOG_ODDS
        return np.select(
            [is_significant, use_stem_prior],
            [self._posterior(word_counts), self._posterior(word_counts, stem_prior)],
        )

    def _posterior(
        self, counts: np.ndarray, prior_log_odds: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return the log-odds after adding `prior_count` pseudocounts, split between the classes by the prior odds."""
        (clean, toxic), toxic_share = counts.T, self.toxic_share
        toxic_pseudocount = (
            self.prior_count
            * toxic_share
            / (toxic_share + (1 - toxic_share) * np.exp(-prior_log_odds))
        )
        return np.log((toxic + toxic_pseudocount) / toxic_share) - np.log(
            (clean + self.prior_count - toxic_pseudocount) / (1 - toxic_share)
        )


def fit_lexicon(
    sample_df: DataFrame, max_terms: int, prior_count: float, stem_letters: int
) -> Lexicon:
    """Fit a lexicon on (text, label) rows. In each text, a word counts once and a stem once per distinct word.

    Keeps up to `max_terms` of the most significant terms, plus up to `max_terms` other words with a selected stem.
    """
    counts_df = checkpoint_to_parquet(_count_terms(sample_df, stem_letters))
    is_stem = col("term").endswith(_STEM_MARK)
    total_clean, total_toxic = (
        counts_df.filter(~is_stem).agg(F.sum("clean"), F.sum("toxic")).first()
    )
    if not total_clean or not total_toxic:
        return Lexicon(
            pa.array([], pa.string()), np.zeros((1, 2)), 0.5, prior_count, stem_letters
        )
    toxic_share = total_toxic / (total_toxic + total_clean)

    @arrow_udf("double")
    def compute_significance(clean: pa.Array, toxic: pa.Array) -> pa.Array:
        """Return each term's maximum G statistic over its full counts and its leave-one-out counts for either class."""
        counts = np.column_stack([clean, toxic])
        return pa.array(
            np.max(
                [
                    _g_statistic((counts - held_out).clip(0), toxic_share)
                    for held_out in np.eye(3, 2)
                ],
                axis=0,
            )
        )

    scored_df = counts_df.filter(length("term") <= _MAX_WORD_LENGTH).withColumn(
        "significance", compute_significance("clean", "toxic")
    )
    is_significant = col("significance") >= _MIN_SIGNIFICANCE
    top_terms_df = checkpoint_to_parquet(
        scored_df.filter(is_significant)
        .orderBy(desc("significance"), "term")
        .limit(max_terms)
    )
    stems_df = broadcast(top_terms_df.filter(is_stem).select(col("term").alias("stem")))
    stem_key = concat(substring("term", 1, stem_letters), lit(_STEM_MARK))
    related_df = scored_df.filter(~is_significant).join(
        stems_df, stem_key == col("stem"), "left_semi"
    )
    lexicon_table = top_terms_df.union(
        related_df.orderBy(-col("clean") - col("toxic"), "term").limit(max_terms)
    ).toArrow()
    count_matrix = np.column_stack(
        [np.append(lexicon_table[name].to_numpy(), 0) for name in ("clean", "toxic")]
    )
    return Lexicon(
        pa.array(lexicon_table["term"].to_pylist(), pa.string()),
        count_matrix,
        toxic_share,
        prior_count,
        stem_letters,
    )


def tokenize_letter_runs(
    texts: pa.Array, letter_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased words, per-text offsets into them, and each word's character span within its text."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    texts = pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
    data, (code_points, text_starts) = to_byte_buffer(texts)[0], to_code_points(texts)
    boundaries = np.flatnonzero(np.diff(letter_mask.take(code_points), prepend=False))
    character_starts = np.flatnonzero(data & 0xC0 != 0x80)
    words = from_byte_buffer(
        data, np.append(character_starts[boundaries], len(data))
    ).take(np.arange(0, len(boundaries), 2))
    offsets = np.searchsorted(boundaries[::2], text_starts)
    return (
        words.cast(pa.string()),
        offsets,
        boundaries.reshape(-1, 2)
        - text_starts[offsets_to_parent_indices(offsets), None],
    )


def _stems(words: pa.Array, stem_letters: int) -> pa.Array:
    """Return marker-suffixed stems. A word shorter than `stem_letters` has a unique stem, so it inherits no prior."""
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, stem_letters), "", _STEM_MARK
    )


def _g_statistic(counts: np.ndarray, toxic_share: float) -> np.ndarray:
    expected = counts.sum(axis=1, keepdims=True) * [1 - toxic_share, toxic_share]
    return 2 * (
        counts
        * np.log(
            np.divide(counts, expected, out=np.ones_like(expected), where=counts > 0)
        )
    ).sum(axis=1)


def _count_terms(sample_df: DataFrame, stem_letters: int) -> DataFrame:
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_mask = build_letter_mask()
        for batch in iter_row_slices(batches, 4 << 20):
            words, offsets, _ = tokenize_letter_runs(batch["text"], letter_mask)
            encoded = words.dictionary_encode()
            word_doc_keys = np.sort(
                encoded.indices.to_numpy().astype(np.int64) * len(batch)
                + offsets_to_parent_indices(offsets)
            )
            word_idx, doc_idx = np.divmod(
                word_doc_keys[np.diff(word_doc_keys, prepend=-1) > 0], len(batch)
            )
            counts = np.bincount(
                2 * word_idx + batch["label"].to_numpy()[doc_idx],
                minlength=2 * len(encoded.dictionary),
            )
            for terms in (encoded.dictionary, _stems(encoded.dictionary, stem_letters)):
                yield pa.record_batch(
                    {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}
                )

    partial_counts_df = sample_df.mapInArrow(
        count_partition_terms, "term string, clean long, toxic long"
    )
    return partial_counts_df.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
