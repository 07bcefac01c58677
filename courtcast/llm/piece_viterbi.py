"""Shared-prefix Viterbi: segment a batch of words, computing each common prefix only once.

Iterating over sorted words is a depth-first traversal of their trie. Forward scores for the current path are kept on a
stack, which is truncated to the common prefix and then extended for each word.

In a unigram model, any piece may follow any other and the highest-scoring path is selected. In a BPE model, two pieces
may be adjacent only if merging their characters in priority order produces exactly that pair. This leaves a single
valid path, identical to the result of running BPE on the whole word (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 17


class SharedPrefixViterbi:
    def __init__(self, scores: dict[str, float], is_bpe: bool) -> None:
        self._scores = scores
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(_PAIR_CACHE_SIZE)(partial(_is_valid_bpe_pair, scores))
            if is_bpe
            else None
        )
        # Map each piece prefix to its suffixes that are pieces, longest first. Any single character counts as a piece.
        self._pieces_ending = {
            prefix: [
                prefix[start:]
                for start in range(len(prefix))
                if prefix[start:] in scores or start == len(prefix) - 1
            ]
            for prefix in {
                piece[:end] for piece in scores for end in range(len(piece) + 1)
            }
            | {""}
        }
        self.nodes_visited = 0

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield (word, pieces) for each word, in sorted order."""
        suffix_pieces = self._pieces_ending
        is_valid_pair = self._may_follow
        get_score = self._scores.get
        # One entry per prefix of the current word: its best score, the last piece on that path, and its longest
        # suffix that is also a piece prefix.
        stack, prev_word = [(0.0, "", "")], ""
        for word in sorted(words):
            depth = 0
            max_depth = min(len(word), len(prev_word))
            while depth < max_depth and word[depth] == prev_word[depth]:
                depth += 1
            del stack[depth + 1 :]
            self.nodes_visited += len(word) - depth
            suffix = stack[-1][2]
            for character in word[depth:]:
                suffix += character
                while suffix not in suffix_pieces:
                    suffix = suffix[1:]
                best_score, best_piece = -math.inf, character
                for piece in suffix_pieces[suffix] or character:
                    forward_score, prev_piece, _ = stack[-len(piece)]
                    if is_valid_pair is None:
                        if (
                            path_score := forward_score
                            + get_score(piece, self._unknown)
                        ) > best_score:
                            best_score, best_piece = path_score, piece
                    elif is_valid_pair(prev_piece, piece):
                        best_score = forward_score + get_score(piece, self._unknown)
                        best_piece = piece
                        break
                stack.append((best_score, best_piece, suffix))

            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(stack[end][1])
                end -= len(pieces[-1])
            yield word, pieces[::-1]


def _is_valid_bpe_pair(scores: dict[str, float], before: str, piece: str) -> bool:
    """Return whether BPE merging (highest score first, leftmost on ties) reproduces exactly these two pieces."""
    get_score, neg_inf = scores.get, -math.inf
    symbols = list(before + piece)
    boundary = len(before) - 1
    merge_scores = [
        get_score(left + right, neg_inf) for left, right in pairwise(symbols)
    ]
    while merge_scores and (best_score := max(merge_scores)) > neg_inf:
        merge_idx = merge_scores.index(best_score)
        if merge_idx == boundary:
            return False
        boundary -= merge_idx < boundary
        symbols[merge_idx] += symbols.pop(merge_idx + 1)
        del merge_scores[merge_idx]
        if merge_idx:
            merge_scores[merge_idx - 1] = get_score(
                symbols[merge_idx - 1] + symbols[merge_idx], neg_inf
            )
        if merge_idx < len(merge_scores):
            merge_scores[merge_idx] = get_score(
                symbols[merge_idx] + symbols[merge_idx + 1], neg_inf
            )
    return len(symbols) == 1 + bool(before)
