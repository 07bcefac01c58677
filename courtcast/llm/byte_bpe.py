"""Encode text with a `tokenizers` definition, caching token ids per word where that gives identical results."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from courtcast.llm.word_cache import ID_TYPE, WordCache

_WORDS_PER_CALL = 1024
_WORDS_PER_MERGE = 32

# Words that the byte-level pre-tokenizer never splits in any Unicode version: Latin or Cyrillic letters.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# The byte-to-character mapping of a byte-level vocabulary. Unprintable bytes map to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOLS = np.array(
    [
        256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
        for byte in range(256)
    ],
    "<u2",
)


def build_text_encoder(tokenizer_json: str) -> WordCache:
    """Build an encoder from tokenizer JSON. It adds no special tokens and encodes any in the input as plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> Iterator[tuple[str, bytes]]:
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            yield from zip(
                batch, [ids[start:end] for start, end in pairwise(offsets.tolist())]
            )

    if not _uses_byte_level_pretokenizer(tokenizer):
        return WordCache(_no_boundaries, encode_words)
    if (separator := _find_separator_char(tokenizer)) is None:
        return WordCache(_find_safe_boundaries, encode_words, looks_ahead=True)
    bpe = Tokenizer(tokenizer.model)

    def encode_with_fast_path(words: list[str]) -> Iterator[tuple[str, bytes]]:
        plain_words, other_words = [], []
        for word in words:
            (plain_words if _PLAIN_WORD.fullmatch(word) else other_words).append(word)
        return chain(
            _merge_words(bpe, separator, plain_words), encode_words(other_words)
        )

    return WordCache(_find_safe_boundaries, encode_with_fast_path, looks_ahead=True)


def _merge_words(
    bpe: Tokenizer, separator: str, words: Iterable[str]
) -> Iterator[tuple[str, bytes]]:
    """Encode words that need no splitting with BPE alone. Pre-tokenization and offsets cost more than the merges."""
    separator_id = bpe.token_to_id(_to_byte_symbols(separator))
    for batch in batched(words, _WORDS_PER_CALL):
        texts = (
            _to_byte_symbols(separator.join(chunk) + separator)
            for chunk in batched(batch, _WORDS_PER_MERGE)
        )
        merged_ids = np.fromiter(
            chain.from_iterable(bpe.encode_batch_fast([text])[0].ids for text in texts),
            ID_TYPE,
        )
        ids = merged_ids[merged_ids != separator_id].tobytes()
        end_offsets = (
            np.flatnonzero(merged_ids == separator_id) - np.arange(len(batch))
        ) * ID_TYPE.itemsize
        yield from zip(
            batch,
            [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])],
        )


def _to_byte_symbols(text: str) -> str:
    return str(_SYMBOLS.take(np.frombuffer(text.encode(), np.uint8)), "utf-16-le")


def _find_separator_char(tokenizer: Tokenizer) -> str | None:
    """Return a control character that never merges, or None if the model cannot safely separate words this way."""
    model = tokenizer.model
    if not isinstance(model, models.BPE):
        return None
    if (
        model.ignore_merges
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    tokens = tokenizer.get_vocab(with_added_tokens=False).keys()
    standalone_tokens = tokens - set(
        "".join(token for token in tokens if len(token) > 1)
    )
    return next(
        (
            char
            for char in map(chr, range(ord(" ")))
            if _to_byte_symbols(char) in standalone_tokens
        ),
        None,
    )


def _uses_byte_level_pretokenizer(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark positions where the byte-level pre-tokenizer splits regardless of context, using only ASCII bytes.

    Boundaries fall between an alphanumeric and punctuation, between a visible character and whitespace, and before the
    last whitespace character preceding a visible one. Unless that character is a space, a boundary also follows it.
    """
    is_space = data == ord(" ")
    is_whitespace = is_space | (data - ord("\t") < 5)
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    boundaries = _no_boundaries(data)
    boundaries[1:] = (
        is_visible[:-1] & is_whitespace[1:]
        | is_alphanumeric[:-1] & is_visible[1:] & ~is_alphanumeric[1:]
    )
    is_last_whitespace = is_whitespace[:-1] & is_visible[1:]
    boundaries[:-1] |= is_last_whitespace
    boundaries[1:] |= is_last_whitespace & ~is_space[:-1]
    return boundaries


def _no_boundaries(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)
