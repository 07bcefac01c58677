"""Batch inference with NumPy models on team pairs, using Arrow."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, struct, when

from courtcast.kernels import to_numpy
from courtcast.operators.fields import PAIR_COLUMNS
from courtcast.sources.schemas import BRACKET_KEY

Predictor = Callable[[np.ndarray], np.ndarray]


class ArrayModel(ABC):
    """Base class for win probability models that score one input array per team pair."""

    @abstractmethod
    def with_inputs(self, pairs: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with each pair's model inputs, imputed and scaled as required."""

    @abstractmethod
    def predictor(self) -> Predictor:
        """Return a function mapping an input batch to probabilities. It must run on executors without this package."""

    def score(self, pairs: DataFrame, output_col: str = "p") -> DataFrame:
        return self.with_inputs(pairs, output_col).withColumn(
            output_col, predict_column(self.predictor(), output_col)
        )

    def score_by_bracket(self, pairs: DataFrame, has_inputs: Column) -> DataFrame:
        """Return one row per bracket with its scored `pairs`, which must come directly from `build_field_pairs`.

        Spark loses partitioning information after a Python stage, so grouping afterwards would shuffle every scored
        pair. Each bracket's pairs are contiguous in the input, so they are scored and grouped in the same task.
        """
        predict = _make_arrow_predictor(self.predictor())

        def group_by_bracket(
            scored: pa.RecordBatch, offsets: np.ndarray
        ) -> pa.RecordBatch:
            pair_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                scored.drop_columns(BRACKET_KEY).to_struct_array(),
            )
            return (
                scored.select(BRACKET_KEY)
                .take(offsets[:-1])
                .append_column("pairs", pair_lists)
            )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = []
            for batch in batches:
                scored = batch.drop_columns("inputs").append_column(
                    "p", predict(batch["inputs"])
                )
                scored = pa.concat_batches([*pending, scored])
                key_changed = np.any(
                    [np.diff(scored[key].to_numpy()) for key in BRACKET_KEY], axis=0
                )
                offsets = np.append(0, np.flatnonzero(key_changed) + 1)
                yield group_by_bracket(scored, offsets)
                pending = [scored[offsets[-1] :]]
            for scored in pending:
                yield group_by_bracket(scored, np.array([0, len(scored)]))

        inputs = when(has_inputs, col("inputs")).alias("inputs")
        schema_df = pairs.select(
            *BRACKET_KEY,
            array(struct(*PAIR_COLUMNS, lit(0.0).alias("p"))).alias("pairs"),
        )
        input_df = self.with_inputs(pairs, "inputs").select(
            *BRACKET_KEY, *PAIR_COLUMNS, inputs
        )
        return input_df.mapInArrow(score_partition, schema_df.schema.toNullable())


def predict_column(predict: Predictor, input_col: Column | str) -> Column:
    """Apply a NumPy model to a column of fixed-shape arrays. Null inputs produce null predictions."""
    return arrow_udf(_make_arrow_predictor(predict), "double")(input_col)


def _make_arrow_predictor(predict: Predictor) -> Callable[[pa.Array], pa.Array]:
    def predict_batch(batch):
        probabilities = np.zeros(len(batch))
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        if not is_null.all():
            probabilities[~is_null] = predict(to_numpy(batch.drop_null()))
        return pa.array(probabilities, mask=is_null)

    return predict_batch
