"""Small synthetic corpora for tests. All texts, words and languages are made up."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when

from courtcast.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "  Two  spaces,\tTABS\r\nand lines \n\n",
    "ÉCOLE İstanbul Straße \N{KELVIN SIGN} naïve",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} \x85 \x1c wide",
    "日本語のテキスト 🙂 𝔘𝔫𝔦 \x00 nul",
    "12345 !!! ... it's <|endoftext|> <s> </s> <0x41>",
    "x" * 5000,
]

# Names of the operators' output and intermediate columns.
CLASHING_NAMES = (
    "id row node salt digest content count score kept label word words ids rank gain passages lang_pred vector "
    "component_id start task"
).split()


def make_vocabulary(alphabet: str, size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(size)]


PLAIN_WORDS = make_vocabulary("etaoinshrdlu", 400)


def make_text(seed: int, n_words: int, vocabulary: Sequence[str] = PLAIN_WORDS) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a map column for each clashing name, null unless the first column is even. Maps cannot be sorted or summed."""
    map_col = when(col(df.columns[0]) % 2 == 0, create_map(lit("extra"), lit(1)))
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, map_col))


def write_documents(data_dir: Path, texts: Sequence[str | None]) -> str:
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def query(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the Parquet files in `data_dir` and the given Arrow tables."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(sql).to_arrow_table()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
