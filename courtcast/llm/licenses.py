"""Detect licenses with an exact set-similarity join of text blocks and templates, using only DataFrame functions.

Texts are split into overlapping blocks so that any `span` consecutive words are fully contained in some block. A block
matches a template if it contains a given fraction of the template's distinct words. With words sorted by ascending
corpus frequency, the prefix, length and positional filters of PPJoin (Xiao et al., 2008) prune nearly all pairs before
comparison, with no false negatives. The texts are read once and never shuffled.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from courtcast.llm.frames import checkpoint_with_row_ids
from courtcast.llm.license_texts import PHRASES, TEMPLATES

CONTAINMENT_THRESHOLD = 0.9
SPAN = 32
# Cap the total template size, since templates are embedded in the query plan and their index is broadcast.
MAX_TEMPLATE_WORDS = 100_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class _Template(NamedTuple):
    label: str
    words: frozenset[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    containment: float = CONTAINMENT_THRESHOLD,
    span: int = SPAN,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, `n_words`, and two arrays of matches sorted by `word`, a 0-based word offset.

    `phrases` holds (word, label) for each exact phrase match. `blocks` holds (word, label, template, containment) for
    each matching block-template pair, where `template` is a 0-based index.

    Words are ASCII-lowercased sequences of ASCII letters, digits and non-ASCII characters. A null or empty text yields
    zero words and empty arrays, and long texts are not truncated. Rows with null or duplicate ids are scanned
    independently. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    parsed_templates = _parse_templates(templates, containment, span)
    vocabulary = sorted(
        frozenset().union(*(template.words for template in parsed_templates))
    )
    lowercased = translate(
        coalesce(col(text_col).cast("string"), lit("")),
        ascii_uppercase,
        ascii_lowercase,
    )
    words = col("words")
    scanned = checkpoint_with_row_ids(
        docs.select(
            col(id_col).alias("id"),
            regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
        ).select(
            "id",
            size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("phrases"),
            _block_word_sets(words, vocabulary, span).alias("sets"),
        ),
        "row",
    )
    blocks = scanned.select("row", posexplode("sets").alias("block", "words"))
    match_struct = struct(
        (col("block").cast("long") * span).alias("word"),
        "label",
        "template",
        "containment",
    )
    matches = _containment_join(
        blocks, parsed_templates, _sort_by_block_frequency(blocks, vocabulary)
    )
    matches_by_row = matches.groupBy("row").agg(
        sort_array(collect_list(match_struct)).alias("blocks")
    )
    return scanned.join(matches_by_row, "row", "left").select(
        col("id").alias(id_col),
        "n_words",
        "phrases",
        coalesce("blocks", array()).alias("blocks"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _parse_templates(
    templates: Sequence[tuple[str, str]], containment: float, span: int
) -> list[_Template]:
    lengths = [len(_tokenize(text)) for _, text in templates]
    if (
        not lengths
        or min(lengths) == 0
        or max(lengths) > span
        or sum(lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Give templates of 1 to {span} words each, and of at most {MAX_TEMPLATE_WORDS} in all"
        )
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    word_sets = [(label, frozenset(_tokenize(text))) for label, text in templates]
    return [
        _Template(label, words, math.ceil(Fraction(str(containment)) * len(words)))
        for label, words in word_sets
    ]


def _find_phrase_positions(words: Column, phrases: Sequence[tuple[str, str]]) -> Column:
    def find_occurrences(label: str, phrase: list[str]) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                operator.and_,
                [
                    get(words, start + offset) == word
                    for offset, word in enumerate(phrase)
                ],
            )

        has_all_words = reduce(
            operator.and_, [array_contains(words, word) for word in phrase]
        )
        starts = when(
            has_all_words, F.filter(sequence(lit(0), size(words) - 1), matches_at)
        ).otherwise(array())
        return transform(
            starts, lambda start: struct(start.alias("word"), lit(label).alias("label"))
        )

    matches = concat(
        array(), *(find_occurrences(label, _tokenize(text)) for label, text in phrases)
    )
    return sort_array(matches.cast("array<struct<word: long, label: string>>"))


def _block_word_sets(words: Column, vocabulary: list[str], span: int) -> Column:
    """Return each block's distinct words, keeping only template words since no others can affect the overlap."""

    def get_word_set(start: Column) -> Column:
        return array_distinct(
            F.filter(
                F.slice(words, start + 1, 2 * span), lambda word: word.isin(vocabulary)
            )
        )

    return transform(
        sequence(lit(0), greatest(size(words) - span - 1, lit(0)), lit(span)),
        get_word_set,
    )


def _sort_by_block_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort the template vocabulary by the number of blocks containing each word, descending."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (-counts.get(word, 0), word))


def _containment_join(
    blocks: DataFrame, templates: list[_Template], sorted_vocab: list[str]
) -> DataFrame:
    def encode_rarest_first(words_col: str) -> Column:
        return sort_array(
            transform(words_col, lambda word: array_position(lit(sorted_vocab), word)),
            asc=False,
        )

    def get_prefix(ranks_col: str, required_overlap: Column) -> Column:
        return F.slice(ranks_col, 1, size(ranks_col) - required_overlap + 1)

    template_rows = [
        struct(
            lit(template_id),
            lit(label),
            split(lit(" ".join(sorted(words))), " "),
            lit(required_overlap),
        )
        for template_id, (label, words, required_overlap) in enumerate(templates)
    ]
    prefix_index = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(
            inline(array(*template_rows)).alias("template", "label", "words", "needed")
        )
        .select(
            "template", "label", "needed", encode_rarest_first("words").alias("wanted")
        )
        .select(
            "*",
            posexplode(get_prefix("wanted", col("needed"))).alias(
                "wanted_place", "rank"
            ),
        )
    )
    min_required_overlap = lit(min(template.needed for template in templates))
    probes = (
        blocks.filter(size("words") >= min_required_overlap)
        .select("row", "block", encode_rarest_first("words").alias("held"))
        .select(
            "*",
            posexplode(get_prefix("held", min_required_overlap)).alias(
                "held_place", "rank"
            ),
        )
    )
    length_filter = size("held") >= col("needed")
    max_overlap = least(
        size("held") - col("held_place"), size("wanted") - col("wanted_place")
    )
    # Evaluate each pair only once, at its rarest shared word.
    is_first_shared = ~arrays_overlap(F.slice("held", 1, col("held_place")), "wanted")
    overlap = size(array_intersect("held", "wanted"))
    return (
        probes.join(broadcast(prefix_index), "rank")
        .filter(
            length_filter
            & (max_overlap >= col("needed"))
            & is_first_shared
            & (overlap >= col("needed"))
        )
        .select(
            "row",
            "block",
            "label",
            "template",
            (overlap / size("wanted")).alias("containment"),
        )
    )
