"""Cache token ids per distinct word, since most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtcast.llm.batches import from_byte_buffer, to_byte_buffer

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 24 << 20


class WordCache:
    """A caching text encoder for tokenizers whose tokens never cross word boundaries.

    `find_word_starts` returns a boolean mask of the bytes that start a word. `encode_words` yields (word, ids as bytes)
    for a list of distinct words, in any order. The cache is cleared when full, which does not affect results. Set
    `looks_ahead` if a byte's mask value depends on the next byte.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Iterable[tuple[str, bytes]]],
        capacity: int = CACHE_BYTES,
        looks_ahead: bool = False,
    ) -> None:
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._capacity = capacity
        self._looks_ahead = looks_ahead
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        data, text_offsets = to_byte_buffer(texts)
        is_word_start = np.append(self._word_starts(data), True)
        if self._looks_ahead:
            # Clear the flag on each text's last byte, since its lookahead reads the first byte of the next text.
            is_word_start[text_offsets - 1] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for distinct words. Only cache misses are converted to Python strings."""
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        match_idx = pc.index_in(self._words, value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        ).to_numpy()
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))

        new_words = misses.to_numpy(zero_copy_only=False).tolist()
        new_ids = pa.array(
            map(dict(self._encode_words(new_words)).get, new_words), pa.large_binary()
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_idx)
