"""The arithmetic of a log-bilinear language model (Mnih and Hinton, 2007) on the tokens that one task holds.

The vectors of the preceding tokens, each multiplied by the matrix of its position, add up to a predicted vector. Its
product with a token's output vector says how much likelier the token is here than overall. Training is by
noise-contrastive estimation (Mnih and Teh, 2012). Scoring normalises exactly, first over classes of tokens and then
within the token's class (Baltescu and Blunsom, 2015), which takes two small matrix products instead of a huge one.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from courtcast.llm.batches import sizes_to_offsets, offsets_to_parent_indices

BATCH_TOKENS = 1024
# So many tokens share their noise samples. With many more, a rare word that is drawn gets a push it cannot recover from.
GROUP_TOKENS = 16
NOISE_SAMPLES = 8
LEARNING_RATE = 0.1
_SCORED_TOKENS = 1 << 16
_PRODUCT_ROWS = 1024


class LogBilinear:
    """The shape of a model over tokens with the given overall probabilities, sorted roughly from high to low.

    All weights are rows of one matrix: input vectors (the last for the time before a text begins), output vectors,
    class vectors, and the position matrices. The last entry of a predicted vector is 1, which gives outputs a bias.
    """

    def __init__(self, unigram: np.ndarray, context: int, width: int) -> None:
        self.unigram = unigram
        self.context = context
        self.width = width
        # Equal sums of root probabilities make the classes of frequent tokens small.
        reach = np.cumsum(np.sqrt(unigram))
        bins = np.ceil(reach / reach[-1] * np.ceil(np.sqrt(len(unigram) / 2)))
        self.class_bounds = np.append(
            np.flatnonzero(np.diff(bins, prepend=-1)), len(unigram)
        )
        self.class_of = offsets_to_parent_indices(self.class_bounds)
        self.class_unigram = np.bincount(self.class_of, unigram)
        sizes = len(unigram) + 1, len(unigram), len(self.class_unigram), context * width
        _, self.first_output, self.first_class, self.first_position, self.rows = (
            sizes_to_offsets(sizes).tolist()
        )

    def initial_state(self, random: np.random.Generator) -> np.ndarray:
        """Weights that predict the overall probabilities, and in one more column each row's AdaGrad sum."""
        state = np.zeros((self.rows, self.width + 1), np.float32)
        state[: self.first_output, :-1] = random.normal(
            0, 0.1, (self.first_output, self.width)
        )
        state[self.first_position :, :-1] = np.tile(
            np.eye(self.width), (self.context, 1)
        )
        state[:, -1] = 0.1
        return state

    def contexts(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each token, the tokens before it in its text, the nearest first."""
        place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
        steps = range(1, self.context + 1)
        return np.column_stack(
            [
                np.where(place < step, len(self.unigram), np.roll(tokens, step))
                for step in steps
            ]
        )

    def train(
        self,
        state: np.ndarray,
        tokens: np.ndarray,
        bounds: np.ndarray,
        random: np.random.Generator,
    ):
        """The state after one pass over the tokens in random order. The first ones also fill up the last group."""
        weights = state[:, :-1].copy()
        squares = state[:, -1].copy()
        contexts = self.contexts(tokens, bounds)
        groups = np.resize(
            random.permutation(len(tokens)),
            (-(-len(tokens) // GROUP_TOKENS), GROUP_TOKENS),
        )
        noise = random.choice(
            len(self.unigram), (len(groups), NOISE_SAMPLES), p=self.unigram
        )
        for chosen in np.array_split(
            np.arange(len(groups)), -(-len(tokens) // BATCH_TOKENS)
        ):
            batch = groups[chosen].ravel()
            rows, gradient = self.gradient(
                weights, contexts.take(batch, axis=0), tokens.take(batch), noise[chosen]
            )
            squares[rows] += np.einsum("ij,ij->i", gradient, gradient) / self.width
            gradient *= (LEARNING_RATE / np.sqrt(squares[rows]))[:, None]
            weights[rows] = weights.take(rows, axis=0) - gradient
        return np.column_stack([weights, squares])

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        tokens: np.ndarray,
        noise: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The rows that a batch touches, and their gradient of the loss of telling tokens and classes from noise.

        The tokens come in equally long groups, one for each row of `noise`.
        """
        inputs, predicted = self._predict(weights, contexts)
        grouped = predicted.reshape(len(noise), -1, self.width)
        samples = noise.shape[1]
        rows = []
        parts = []
        backward = np.zeros_like(predicted)
        for true_rows, noise_rows in (
            (self.first_output + tokens, self.first_output + noise),
            (
                self.first_class + self.class_of[tokens],
                self.first_class + self.class_of[noise],
            ),
        ):
            true_vectors = weights.take(true_rows, axis=0)
            noise_vectors = weights.take(noise_rows, axis=0)
            true_error = (
                _nce_data_probability(
                    np.einsum("ij,ij->i", predicted, true_vectors), samples
                )[:, None]
                - 1
            )
            noise_error = _nce_data_probability(grouped @ noise_vectors.mT, samples)
            backward += true_error * true_vectors + (
                noise_error @ noise_vectors
            ).reshape(-1, self.width)
            rows += [true_rows, noise_rows.ravel()]
            parts += [
                true_error * predicted,
                (noise_error.mT @ grouped).reshape(-1, self.width),
            ]
        backward[:, -1] = 0
        rows += [contexts.ravel(), np.arange(self.first_position, self.rows)]
        parts += [
            (backward @ weights[self.first_position :].T).reshape(-1, self.width),
            inputs.T @ backward,
        ]
        return self._sum_by_row(np.concatenate(rows), np.concatenate(parts))

    def log_probabilities(
        self, weights: np.ndarray, tokens: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """The natural logarithm of each token's probability after the tokens before it."""
        contexts = self.contexts(tokens, bounds)
        result = np.empty(len(tokens))
        outputs = weights[self.first_output : self.first_position].copy()
        outputs[:, -1] += np.log(np.concatenate([self.unigram, self.class_unigram]))
        for start in range(0, len(tokens), _SCORED_TOKENS):
            order = start + np.argsort(tokens[start : start + _SCORED_TOKENS])
            wanted = tokens[order]
            predicted = self._predict(weights, contexts.take(order, axis=0))[1]
            total = _log_softmax_at(
                outputs[len(self.unigram) :], predicted, self.class_of[wanted]
            )
            spans = pairwise(np.searchsorted(wanted, self.class_bounds))
            for (low, high), (first, end) in zip(pairwise(self.class_bounds), spans):
                total[first:end] += _log_softmax_at(
                    outputs[low:high], predicted[first:end], wanted[first:end] - low
                )
            result[order] = total
        return result

    def _predict(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = weights.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ weights[self.first_position :]
        predicted[:, -1] = 1
        return inputs, predicted

    def _sum_by_row(
        self, rows: np.ndarray, parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        touched = np.zeros(self.rows, bool)
        slots = np.empty(self.rows, np.intp)
        touched[rows] = True
        distinct = np.flatnonzero(touched)
        slots[distinct] = np.arange(len(distinct)) * self.width
        sums = np.zeros((len(distinct), self.width), parts.dtype)
        np.add.at(
            sums.ravel(),
            (slots[rows][:, None] + np.arange(self.width)).ravel(),
            parts.ravel(),
        )
        return distinct, sums


def _nce_data_probability(log_ratio: np.ndarray, noise_samples: int) -> np.ndarray:
    return 1 / (1 + noise_samples * np.exp(np.minimum(-log_ratio, 30)))


def _log_softmax_at(
    outputs: np.ndarray, predicted: np.ndarray, chosen: np.ndarray
) -> np.ndarray:
    result = np.empty(len(chosen))
    for start in range(0, len(chosen), _PRODUCT_ROWS):
        block = slice(start, start + _PRODUCT_ROWS)
        logits = outputs @ predicted[block].T
        logits -= logits.max(axis=0)
        picked = logits[chosen[block], np.arange(logits.shape[1])]
        result[block] = picked - np.log(np.exp(logits, out=logits).sum(axis=0))
    return result
