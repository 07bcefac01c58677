import os
import subprocess
import sys
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from courtcast.llm import jobs
from courtcast.llm.frames import checkpoint_to_parquet
from courtcast.session import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, quality int"


def write_corpus(spark, data_dir, rows, labels) -> str:
    with_clashing_columns(create_small_df(spark, rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    # Synthetic documents: prose, numeric tables labeled as high quality, and deliberately corrupted text.
    numeric_tokens = [f"{i * 7919}.50" for i in range(40)]
    clean_docs = [(n, make_text(n, 150), None if n == 5 else "xx") for n in range(120)]
    numeric_docs = [
        (n, make_text(n, 150, numeric_tokens), "xx") for n in range(200, 240)
    ]
    corrupted_docs = [
        (n, make_text(n, 150).upper().replace(" ", "$$$ "), "xx")
        for n in range(300, 380)
    ]
    duplicates = [
        (400, clean_docs[0][1].replace(" ", "  ", 3), "xx"),
        clean_docs[1],
        (None, clean_docs[2][1], None),
    ]
    near_duplicates = [(500, f"{clean_docs[3][1]} {make_text(0, 3)}", "xx")]
    labels = [
        (doc_id, int(doc_id < 300))
        for doc_id, _, _ in clean_docs + numeric_docs + corrupted_docs
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_docs + numeric_docs + corrupted_docs + duplicates + near_duplicates,
        labels,
    )

    docs_df = source_df = jobs.read_table(spark, data_dir, "documents")
    remaining_by_stage = [
        numeric_docs + duplicates + near_duplicates,
        duplicates + near_duplicates,
        near_duplicates,
        [],
    ]
    for (_, stage), remaining in zip(
        corpus_pipeline.PIPELINE_STAGES[:-1], remaining_by_stage, strict=True
    ):
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
        assert sorted((row[:3] for row in docs_df.collect()), key=str) == sorted(
            clean_docs + remaining, key=str
        )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(range(120))


def test_each_stage_handles_edge_case_rows_as_documented(spark, tmp_path):
    rows = [
        (n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_text(1, 60_000)])
    ] + [(None, "no id", None)]
    data_dir = write_corpus(spark, tmp_path, rows * 2, [(None, 1), (3, None)])
    docs_df = jobs.read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.PIPELINE_STAGES

    for (name, stage), expected in zip(
        filter_stages, [rows * 2, rows[3:] * 2, rows[:1] + rows[2:], rows], strict=True
    ):
        actual = [row[:3] for row in stage(spark, docs_df, data_dir).collect()]
        assert sorted(actual, key=str) == sorted(expected, key=str), name
    assert pack_stage(spark, docs_df, data_dir).filter("start = 0").count() == 2 * len(
        rows
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "fold", "folds"),
    [
        (jobs.toxicity_scores, "labels", "toxic", 2, 4),
        (jobs.quality_scores, "labels", "quality", 0, 5),
        (jobs.language_predictions, "documents", "lang", 0, 5),
    ],
)
def test_held_out_labels_do_not_leak_into_results(
    spark, small_dir, tmp_path, job, table, column, fold, folds
):
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    }
    for row in tables[table]:
        if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold:
            row[column] = "other" if column == "lang" else 1 - row[column]
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, small_dir))


def test_jobs_run_without_package_installed_on_executors(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from courtcast.llm import jobs
from courtcast.session import build_session, run_together

spark = build_session("local[4]", {{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.driver.memory": "2g"}})
every = [corpus_pipeline.run, jobs.language_model_scores, jobs.toxicity_scores, jobs.embedding_duplicate_groups]
runs = {{job: lambda job=job: job(spark, {small_dir!r}).collect() for job in [*every, jobs.piece_encodings]}}
assert all(run_together(spark, runs).values())
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )
