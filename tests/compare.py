"""Shared test assertions, mainly for comparing Spark results against reference queries in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from courtcast.sources.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(actual.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    flat_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.cast(expected_col.type).equals(expected_col):
            row_idx = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row_idx, 1).to_pylist()} != {expected.slice(row_idx, 1).to_pylist()}"
            )


def _describe_field(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        f"list<{field.type.value_type}>"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def mean_log_loss(predictions: pd.DataFrame) -> float:
    return -np.log(
        np.where(predictions.target == 1, predictions.p, 1 - predictions.p)
    ).mean()


def assert_stopped_early(losses: list[float], patience: int, limit: int) -> None:
    """Assert that training stopped as soon as `patience` iterations passed without improvement, or at `limit`."""
    iterations_since_best = [
        iteration - np.argmin(losses[: iteration + 1])
        for iteration in range(len(losses))
    ]
    assert max(iterations_since_best[:-1]) < patience
    assert iterations_since_best[-1] == patience or len(losses) == limit
