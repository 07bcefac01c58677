"""Harmonic bin packing (Lee and Lee, 1985) of tokenised documents into training sequences.

A piece belongs to size class k if at most k pieces of its length fit in a sequence. A sequence of class k is emitted
once it holds k pieces, so each partition is packed independently without a shuffle. Pieces too short for any class are
packed with next-fit. At the end of a partition, the remaining open sequences are merged where capacity allows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from courtcast.llm.batches import iter_row_slices
from courtcast.llm.byte_bpe import build_text_encoder
from courtcast.llm.frames import sanitize_text
from courtcast.llm.word_cache import ID_TYPE

SEQUENCE_CAPACITY = 2048
NUM_SIZE_CLASSES = 32
SLACK = 1 / 32

_SLICE_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 512
_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    num_classes: int = NUM_SIZE_CLASSES,
    slack: float = SLACK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece.

    Each row has the integer document id, the piece's `start` and `length` within the document's `doc_tokens` tokens,
    its token `ids` as little-endian 32-bit integers, and its target `sequence_id` and `offset`. Sequence ids are unique
    but not consecutive.

    `slack` is the maximum fraction of padding a piece may cause in a sequence of its size class. A piece that exceeds
    it is split at the length of the next class. At 0.5, only documents longer than `capacity` are split.

    `eos_id` is appended to every document, so null or empty text produces only that token. Long texts span as many
    sequences as needed. Rows with null or duplicate ids are packed normally. Other columns are ignored regardless of
    name, and empty input returns no rows. Rows are sorted within partitions so that task retries are deterministic.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = build_text_encoder(tokenizer_broadcast.value)
        for batch in iter_row_slices(batches, _SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                tokens = token_ids[doc_start:doc_end]
                for start, length in iter_piece_spans(
                    len(tokens), capacity, num_classes, slack
                ):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        len(tokens),
                        tokens[start : start + length].tobytes(),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            sequences = fill_sequences(
                iter_pieces(chain([first_batch], batches)), capacity, num_classes
            )
            indexed_sequences = enumerate(
                sequences, start=first_batch["task"][0].as_py() << 32
            )
            yield from map(
                _to_record_batch, batched(indexed_sequences, _SEQUENCES_PER_BATCH)
            )

    text_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    sorted_df = text_df.sortWithinPartitions("doc_id", "text").withColumn(
        "task", spark_partition_id()
    )
    return sorted_df.mapInArrow(
        pack_partition, from_arrow_schema(_SCHEMA)
    ).withColumnRenamed("doc_id", id_col)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return `sequence_id`, `n_tokens` and `ids` for each sequence, padded unless its length is a power of two."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    padded_ids = rpad(
        "ids", capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def iter_piece_spans(
    num_tokens: int, capacity: int, num_classes: int, slack: float
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for each piece of a document."""
    start = 0
    while start < num_tokens:
        length = min(num_tokens - start, capacity)
        size_class = capacity // length
        if size_class < num_classes and size_class * length < (1 - slack) * capacity:
            length = capacity // (size_class + 1)
        yield start, length
        start += length


def fill_sequences(
    pieces: Iterable[Piece], capacity: int, num_classes: int
) -> Iterator[list[Piece]]:
    """Pack pieces into sequences, keeping at most one open sequence per size class."""
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    next_fit_tokens = 0
    for piece in pieces:
        size_class = min(capacity // piece.length, num_classes)
        if size_class == num_classes:
            if next_fit_tokens + piece.length > capacity:
                yield open_sequences.pop(num_classes)
                next_fit_tokens = 0
            next_fit_tokens += piece.length
        open_sequences[size_class].append(piece)
        if size_class < num_classes and len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)

    merged: list[list[Piece]] = []
    for pending in sorted(open_sequences.values(), key=_count_tokens, reverse=True):
        if target := next(
            (
                sequence
                for sequence in merged
                if _count_tokens(sequence) + _count_tokens(pending) <= capacity
            ),
            None,
        ):
            target.extend(pending)
        else:
            merged.append(pending)
    yield from merged


def _count_tokens(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def _to_record_batch(sequences: Iterable[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, sequence in sequences:
        offset = 0
        for piece in sequence:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    return pa.record_batch(list(zip(*rows)), _SCHEMA)
