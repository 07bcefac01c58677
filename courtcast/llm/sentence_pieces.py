"""Encode and decode text with a SentencePiece model, using shared-prefix Viterbi for segmentation.

Each task applies the model's normalisation, splits the text into words at boundaries that no piece spans, and segments
only distinct, uncached words. No shuffle is required. Token ids match those of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from courtcast.llm.batches import (
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    to_byte_buffer,
    iter_text_slices,
)
from courtcast.llm.frames import sanitize_text, with_derived_columns
from courtcast.llm.piece_viterbi import SharedPrefixViterbi
from courtcast.llm.word_cache import ID_TYPE, WordCache

SPACE_MARK = "▁"
_SLICE_BYTES = 4 << 20
_ROWS_PER_DECODE = 256
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_INVALID_UTF8_BYTE = b"\xff"


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model: normal piece ids and scores, byte piece ids, and the surface form of each id."""

    definition: bytes
    by_merges: bool
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    marks_first_word: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE model. Raise ValueError if it has cross-word, user-defined or unused pieces."""
    model_bytes = Path(path).read_bytes()
    proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    piece_types = proto.SentencePiece
    spec = proto.trainer_spec
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL and not re.search(
            f"[^{SPACE_MARK}]{SPACE_MARK}", entry.piece
        ):
            ids[entry.piece], scores[entry.piece] = piece_id, entry.score
            surfaces.append(entry.piece.replace(SPACE_MARK, " ").encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:-1]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                spec.unk_surface.encode() if entry.type == piece_types.UNKNOWN else b""
            )
        else:
            raise ValueError(
                f"{path}: the piece {entry.piece!r} is of a kind that is not supported"
            )
    if spec.model_type not in (spec.UNIGRAM, spec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    is_bpe = spec.model_type == spec.BPE
    add_dummy_prefix = proto.normalizer_spec.add_dummy_prefix
    return PieceModel(
        model_bytes,
        is_bpe,
        ids,
        scores,
        byte_ids,
        spec.unk_id,
        surfaces,
        add_dummy_prefix,
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Add `ids` (piece ids without BOS or EOS) and `round_trip` (whether they decode to exactly the input text).

    Null or empty text produces no ids, and long texts and words are never truncated. Out-of-vocabulary characters use
    byte fallback, or the unknown id if the model has no byte pieces. Ties between paths go to the longer last piece.
    The encoding depends only on the row's text. Existing `ids` and `round_trip` columns are overwritten; all others are
    preserved, including nulls. Empty input returns no rows.
    """

    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalise = SentencePieceProcessor(model_proto=model.definition).normalize
        encoder = build_word_encoder(model)
        decode = _build_decoder(model)
        for texts in iter_text_slices(arrays, _SLICE_BYTES):
            ids, offsets = encoder.encode(
                pa.array(
                    [normalise(text.as_py()).encode() for text in texts], pa.string()
                )
            )
            id_lists = to_list_array(offsets, ids.view(np.int32))
            yield pa.StructArray.from_arrays(
                [id_lists, pc.equal(decode(id_lists), texts)], ["ids", "round_trip"]
            )

    encoded = make_batch_udf(encode, "ids array<int>, round_trip boolean")(
        sanitize_text(text_col)
    )
    return with_derived_columns(
        docs,
        encoded,
        lambda result: {name: result[name] for name in ("ids", "round_trip")},
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "decoded"
) -> DataFrame:
    """Decode each list of ids into `text_col`, overwriting that column if it exists.

    The result is the normalised text, so a whitespace marker in the original decodes to a space. A null or empty list
    decodes to an empty string. Control ids are dropped, null and out-of-range ids are treated as the unknown id, and
    invalid UTF-8 becomes the replacement character.
    """

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_build_decoder(model), arrays)

    return df.withColumn(text_col, make_batch_udf(decode, "string")(col(ids_col)))


def _build_decoder(model: PieceModel) -> Callable[[pa.ListArray], pa.Array]:
    surfaces = pa.array(model.surfaces, pa.large_binary())
    unknown_id = model.unknown_id
    # The dummy prefix added before the first word during encoding is not part of the text.
    strip_prefix = np.zeros(len(surfaces), bool)
    strip_prefix[
        [
            piece_id
            for piece, piece_id in model.ids.items()
            if piece.startswith(SPACE_MARK)
        ]
    ] = model.marks_first_word

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        data, piece_offsets = to_byte_buffer(surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        first_visible_ids = np.append(ids, unknown_id)[
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        ]
        spans = zip(
            strip_prefix[first_visible_ids].tolist(), pairwise(text_offsets.tolist())
        )
        return pa.array(
            [
                str(data[start + skip : end], "utf-8", "replace")
                for skip, (start, end) in spans
            ]
        )

    batch_size = _ROWS_PER_DECODE
    return lambda id_lists: pa.concat_arrays(
        [
            decode_batch(id_lists[i : i + batch_size])
            for i in range(0, len(id_lists), batch_size)
        ]
    )


def build_word_encoder(model: PieceModel) -> WordCache:
    """Build a caching encoder for text that is already normalised."""
    viterbi = SharedPrefixViterbi(model.scores, model.by_merges)
    packed_ids = {
        piece: piece_id.to_bytes(ID_TYPE.itemsize, "little")
        for piece, piece_id in model.ids.items()
    }

    def encode_with_fallback(pieces: list[str]) -> bytes:
        ids = []
        for piece in pieces:
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids += [model.byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
        return np.array(ids, ID_TYPE).tobytes()

    def encode_words(words: list[str]) -> Iterator[tuple[str, bytes]]:
        for word, pieces in viterbi.segment(words):
            encoded = list(map(packed_ids.get, pieces))
            yield word, (
                encode_with_fallback(pieces) if None in encoded else b"".join(encoded)
            )

    is_boundary = _build_boundary_table(model)

    def find_word_starts(data: np.ndarray) -> np.ndarray:
        is_word_start = _find_space_run_starts(data)
        is_word_start[1:] |= is_boundary[data[:-1], data[1:]]
        return is_word_start

    return WordCache(find_word_starts, encode_words)


def _build_boundary_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that are safe to split because no piece contains the pair.

    Splitting there separates words from punctuation and line breaks, greatly reducing the number of distinct words.
    """
    is_boundary = np.ones((256, 256), bool)
    if not model.byte_ids:
        # Consecutive unknown characters collapse to one id, so at least one side must be in the vocabulary.
        in_vocab = np.array(
            [byte < 0x80 and chr(byte) in model.ids for byte in range(256)]
        )
        is_boundary = in_vocab[:, None] | in_vocab
    is_boundary[:, _CONTINUATION_BYTES] = False
    vocab_bytes = np.frombuffer(
        _INVALID_UTF8_BYTE.join(piece.encode() for piece in model.ids), np.uint8
    )
    is_boundary[vocab_bytes[:-1], vocab_bytes[1:]] = False
    return is_boundary


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first byte in each run of whitespace markers."""
    first, second, third = SPACE_MARK.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask
