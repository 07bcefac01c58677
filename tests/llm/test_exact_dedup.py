import pytest
from pyspark.sql.functions import length, xxhash64

from courtcast.llm import exact_dedup, jobs
from courtcast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from courtcast.llm.jobs_sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.compare import assert_same_table, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    query,
    with_clashing_columns,
    write_documents,
)

LONG_TEXT = make_text(1, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    " ",
    "a b",
    "a\tb",
    "a \r\n b",
    " a b",
    "A b",
    LONG_TEXT,
    LONG_TEXT + "!",
    LONG_TEXT.replace(" ", "\n"),
]


def test_job_matches_reference_sql(spark, small_dir, tmp_path):
    for data_dir in (small_dir, write_documents(tmp_path, TEXTS)):
        actual = jobs.exact_duplicate_groups(spark, data_dir).toArrow()
        assert_same_table(actual, query(EXACT_DUPLICATE_GROUPS_SQL, data_dir))


@pytest.mark.parametrize(
    "digest", [xxhash64, lambda text: length(text) % 2], ids=["strong", "colliding"]
)
def test_salting_and_hash_collisions_do_not_affect_results(spark, tmp_path, digest):
    texts = [*EDGE_CASE_TEXTS, *["hot text", "hot  text", "hot copy"] * 40]
    docs_df = make_documents_df(spark, texts).repartition(7, "doc_id")
    expected = query(EXACT_DUPLICATE_GROUPS_SQL, write_documents(tmp_path, texts))

    assert_same_table(
        find_exact_duplicates(docs_df, rows_per_salt=5, digest=digest).toArrow(),
        expected,
    )
    deduped_rows = drop_exact_duplicates(
        docs_df, rows_per_salt=5, digest=digest
    ).collect()
    assert sorted(deduped_rows) == [
        (doc_id, texts[doc_id])
        for doc_id in sorted(set(expected["keep_id"].to_pylist()))
    ]


def test_only_hot_keys_are_salted(spark):
    skewed_df = spark.range(3000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS content"
    )
    salts_df = (
        exact_dedup._with_salted_digest(skewed_df, 50, xxhash64)
        .filter("salt IS NOT NULL")
        .select("content", "salt")
        .distinct()
    )
    assert {row.content for row in salts_df.collect()} == {"hot"}
    assert salts_df.count() > 6


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, ["a", "a", "a", "b", "c", "c"], [None, 4, 4, 4, None, None]
        )
    )
    actual = find_exact_duplicates(docs_df).drop("text_sha256").collect()
    deduped_df = drop_exact_duplicates(docs_df)

    expected = [(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, False), (4, 4, 1, True)]
    expected += [(None, None, 2, True), (None, None, 2, False)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert deduped_df.columns == docs_df.columns
    assert sorted(deduped_df.select("text", "doc_id", "rank").collect()) == [
        ("a", 4, {"extra": 1}),
        ("b", 4, {"extra": 1}),
        ("c", None, None),
    ]


def test_empty_table_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_dedup_uses_partial_aggregation_and_no_python_udfs(spark):
    plan = get_physical_plan(
        drop_exact_duplicates(make_documents_df(spark, ["a", "a"]))
    )
    assert "partial_min_by" in plan
    assert "Python" not in plan and "Arrow" not in plan
