"""Helpers for processing Arrow string arrays within a task, in slices that bound memory usage."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20


def _slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


def iter_text_slices(
    arrays: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts. Excluding its first text, each slice holds at most `max_bytes` bytes."""
    for texts in arrays:
        for start, end in _slice_bounds(texts, max_bytes):
            yield texts[start:end]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the size of their `text` column, as in `iter_text_slices`."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"], max_bytes):
            yield batch[start:end]


def make_batch_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that streams a task's batches through `func`.

    It is marked as nondeterministic only so that a filter on its result does not make Spark evaluate it twice.
    """
    return arrow_udf(func, return_type).asNondeterministic()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets, without copying the bytes."""
    int64_offsets = np.ascontiguousarray(offsets, np.int64)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(int64_offsets), pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the offsets of each text."""
    joined = str(to_byte_buffer(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def build_letter_mask() -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def tokenize_on_whitespace(
    texts: pa.Array, mark_end: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace, returning the flattened words and per-text offsets.

    With `mark_end`, an empty string is appended to each text's words as an end marker.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    word_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    )
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    keep_mask = pc.binary_length(words).to_numpy() > 0
    keep_mask[offsets[1:] - 1] = mark_end
    return words.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]
