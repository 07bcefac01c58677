"""Score texts with a log-bilinear neural language model trained on the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Spark counts every
token. The network predicts the most frequent tokens plus a single rare-token placeholder, whose probability is split
among the rare tokens by add-one smoothed count. Probabilities thus sum to one over all seen tokens plus one unknown.

The full vocabulary grows with the corpus, so it stays in a DataFrame. Only its head is broadcast; the tail is joined.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    pmod,
    xxhash64,
)

from courtcast.llm.batches import (
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    tokenize_on_whitespace,
    iter_text_slices,
)
from courtcast.llm.frames import (
    checkpoint_to_parquet,
    checkpoint_with_row_ids,
    sanitize_text,
)
from courtcast.llm.log_bilinear import LogBilinear
from courtcast.operators.skew import Salting, lookup_join

NETWORK_VOCAB_SIZE = 16_383
HEAD_VOCAB_SIZE = 250_000
CONTEXT_SIZE = 3
EMBEDDING_DIM = 16
SLICES_PER_EPOCH = 4
REPLICA_BYTES = 4 << 20

_MIN_NETWORK_COUNT = 3
_MAX_HEAD_WORD_LENGTH = 100
# A minimum relative frequency bounds the number of candidate words for the head vocabulary.
_MIN_HEAD_FREQUENCY = 1e-7
# Weight updates are aggregated in this many blocks to limit how much data any single task reads.
_NUM_BLOCKS = 256
_SLICE_BYTES = 4 << 20
_SUMS_SCHEMA = (
    "n_tokens long, n_head long, n_rare long, head_counts double, rare_counts double, network double, "
    "tail array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model and its vocabulary.

    `counts` holds (word, n) for every token, with the empty string as the end-of-text token. `head` holds the most
    frequent of these, in descending order of count.
    """

    counts: DataFrame
    head: pa.Table
    n_tokens: int
    n_distinct: int
    network: LogBilinear
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    network_words: int = NETWORK_VOCAB_SIZE,
    head_words: int = HEAD_VOCAB_SIZE,
    context_size: int = CONTEXT_SIZE,
    embedding_dim: int = EMBEDDING_DIM,
    epochs: int = 1,
    slices: int = SLICES_PER_EPOCH,
    replica_bytes: int = REPLICA_BYTES,
    seed: int = 42,
    text_col: str = "text",
) -> LanguageModel:
    """Count the tokens in the corpus and train the network on all of them in each epoch.

    Each epoch splits the texts by hash into `slices` subsets. For each subset, model replicas start from the current
    weights, train on about `replica_bytes` of text each, and are then averaged. A larger corpus adds replicas rather
    than work per replica. Null texts are treated as empty, and duplicates are counted every time. With an empty
    corpus, every token has probability 1.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    counts = checkpoint_to_parquet(
        texts.mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    n_tokens, n_distinct = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()
    frequent_words = counts.filter(col("n") > max(1, n_tokens * _MIN_HEAD_FREQUENCY))
    head_candidates = frequent_words.filter(
        octet_length("word") <= _MAX_HEAD_WORD_LENGTH
    )
    head = (
        head_candidates.orderBy(desc("n"), "word")
        .limit(head_words)
        .toArrow()
        .combine_chunks()
    )
    network_counts = head.filter(pc.field("n") >= _MIN_NETWORK_COUNT)[:network_words]

    total = n_tokens + n_distinct + 1
    smoothed_counts = network_counts["n"].to_numpy() + 1
    network = LogBilinear(
        np.append(total - smoothed_counts.sum(), smoothed_counts) / total,
        context_size,
        embedding_dim,
    )
    state = network.initial_state(np.random.default_rng(seed))
    vocabulary = pa.array(network_counts["word"].to_pylist(), pa.string())
    for step in range(epochs * slices):
        subset = texts.filter(
            pmod(xxhash64("text", lit(seed + step // slices)), lit(slices))
            == step % slices
        )
        state = _train_replicas(
            subset, vocabulary, network, state, replica_bytes, [seed, step]
        )
    return LanguageModel(
        counts, head, n_tokens, n_distinct, network, state[:, :-1].copy()
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` of each input row.

    `n_known` counts the tokens seen in training. Both scores are log10 probabilities of the whole text: `base_score`
    under an add-one smoothed unigram model, `score` under the trained model. A null or empty text is scored as just
    the end-of-text token, and long texts are not truncated. Rows with null or duplicate ids are scored independently.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    network = model.network
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.head, model.weights)
    )

    def sum_token_stats(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        head, weights = broadcast_model.value
        log_counts = np.log10(np.append(0, head["n"].to_numpy()) + 1)
        for texts in iter_text_slices(arrays, _SLICE_BYTES):
            words, offsets = tokenize_on_whitespace(texts, mark_end=True)
            ranks = _lookup_vocab_ids(words, head["word"])
            is_rare = (ranks == 0) | (ranks >= len(network.unigram))
            token_stats = {
                "n_head": ranks > 0,
                "n_rare": is_rare,
                "head_counts": log_counts[ranks],
                "rare_counts": log_counts[ranks * is_rare],
                "network": network.log_probabilities(weights, ranks * ~is_rare, offsets)
                / math.log(10),
            }
            sums = [
                np.add.reduceat(values, offsets[:-1]) for values in token_stats.values()
            ]
            tail = to_list_array(
                sizes_to_offsets(ranks == 0)[offsets], words.filter(ranks == 0)
            )
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), *sums, tail], ["n_tokens", *token_stats, "tail"]
            )

    sums_col = make_batch_udf(sum_token_stats, _SUMS_SCHEMA)(sanitize_text(text_col))
    doc_stats = checkpoint_with_row_ids(
        docs.select(col(id_col).alias("id"), sums_col.alias("sums")).select(
            "id", "sums.*"
        ),
        "row",
    )
    # Salt the join against skew: a word that was rare in training may be frequent in the texts being scored.
    tail_tokens = doc_stats.select("row", explode("tail").alias("word"))
    tail_stats = (
        lookup_join(
            tail_tokens,
            model.counts,
            ["word"],
            "inner",
            salting=Salting.measure(tail_tokens, ["word"], spread_by="row"),
        )
        .groupBy("row")
        .agg(
            count("*").alias("n_tail"), F.sum(log10(col("n") + 1)).alias("tail_counts")
        )
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    log_rare_total = log_total + math.log10(network.unigram[0])
    score = (
        col("network")
        + col("rare_counts")
        + col("tail_counts")
        - col("n_rare") * log_rare_total
    )
    return (
        doc_stats.join(tail_stats, "row", "left")
        .fillna(0, ["n_tail", "tail_counts"])
        .select(
            col("id").alias(id_col),
            "n_tokens",
            (col("n_head") + col("n_tail")).alias("n_known"),
            (
                col("head_counts") + col("tail_counts") - col("n_tokens") * log_total
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def _lookup_vocab_ids(
    words: pa.Array, vocabulary: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each word's 1-based vocabulary index, or 0 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_slices(
        (batch["text"] for batch in batches), 2 * _SLICE_BYTES
    ):
        yield pa.record_batch(
            tokenize_on_whitespace(texts, mark_end=True)[0].value_counts().flatten(),
            ["word", "n"],
        )


def _train_replicas(
    texts: DataFrame,
    vocabulary: pa.Array,
    network: LogBilinear,
    state: np.ndarray,
    replica_bytes: int,
    seed: list[int],
) -> np.ndarray:
    """Train replicas and return their token-weighted mean state. Spark sums the per-task updates by block."""
    broadcast_state = texts.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        updates, n_tokens = np.zeros_like(broadcast_state.value), 0
        for replica_texts in iter_text_slices(
            (batch["text"] for batch in batches), replica_bytes
        ):
            tokens, offsets = tokenize_on_whitespace(replica_texts, mark_end=True)
            tokens = _lookup_vocab_ids(tokens, vocabulary)
            rng = np.random.default_rng([*seed, zlib.crc32(tokens)])
            updates += len(tokens) * (
                network.train(broadcast_state.value, tokens, offsets, rng)
                - broadcast_state.value
            )
            n_tokens += len(tokens)
        if n_tokens:
            blocks = [
                block.tobytes()
                for block in np.array_split(updates.ravel(), _NUM_BLOCKS)
            ]
            yield pa.record_batch(
                {
                    "block": np.arange(_NUM_BLOCKS),
                    "n_tokens": [n_tokens] * _NUM_BLOCKS,
                    "changes": blocks,
                }
            )

    schema = "block long, n_tokens long, changes binary"
    block_sums = sorted(
        texts.mapInArrow(train_partition, schema)
        .groupBy("block")
        .applyInArrow(_sum_block_updates, schema)
        .collect()
    )
    broadcast_state.destroy()
    if not block_sums:
        return state
    updates = np.frombuffer(
        b"".join(row.changes for row in block_sums), state.dtype
    ).reshape(state.shape)
    return state + updates / block_sums[0].n_tokens


def _sum_block_updates(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total, n_tokens = np.float64(0), 0
    for batch in batches:
        n_tokens += pc.sum(batch["n_tokens"]).as_py()
        for update in batch["changes"]:
            total += np.frombuffer(update.as_buffer(), np.float32)
    yield pa.record_batch(
        {
            "block": [key[0]],
            "n_tokens": [n_tokens],
            "changes": [total.astype(np.float32).tobytes()],
        }
    )
