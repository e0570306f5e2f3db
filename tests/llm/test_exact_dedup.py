import duckdb
import pyarrow as pa
import pytest

from pixeltwin.llm import queries, sieve
from pixeltwin.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tests.llm.corpora import documents
from tests.support import assert_same_rows, explain_plan, to_sorted_tuples

ROWS = [
    (5, "a  b"),
    (2, "a\tb"),
    (2, "a b"),
    (2, "other"),
    (3, " a b"),
    (7, None),
    (6, ""),
    (None, "a b"),
    (None, "z"),
]


def expected_duplicate_groups(data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(queries.EXACT_DEDUP_SQL))


def test_groups_match_reference_sql_without_python_udfs(
    spark, mixed_dir, checkpointed_plans
):
    groups = queries.exact_dedup(spark, mixed_dir)
    assert groups.schema.simpleString() == (
        "struct<doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string>"
    )
    assert_same_rows(groups, expected_duplicate_groups(mixed_dir))
    assert not any(
        keyword in plan
        for plan in [explain_plan(groups), *checkpointed_plans]
        for keyword in ("Python", "Arrow")
    )


def test_hash_collisions_do_not_merge_groups(spark, mixed_dir, as_if_huge):
    groups = find_exact_duplicate_groups(
        queries.read_corpus_table(spark, mixed_dir), hash_bytes=1
    )
    assert_same_rows(
        groups.drop("digest"),
        expected_duplicate_groups(mixed_dir).drop_columns("text_sha256"),
    )


def test_handles_null_and_duplicate_rows(spark):
    assert_same_rows(
        find_exact_duplicate_groups(documents(spark, ROWS)).drop("digest"),
        [
            (2, 2, 4, True),
            (5, 2, 4, False),
            (None, 2, 4, False),
            (2, 2, 1, True),
            (3, 3, 1, True),
        ]
        + [(6, 6, 2, True), (7, 6, 2, False), (None, None, 1, True)],
    )


@pytest.mark.parametrize("sieve_words", [1, sieve.SIEVE_WORDS])
def test_drop_exact_duplicates_keeps_one_full_row_per_group(
    spark, monkeypatch, sieve_words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    docs = documents(spark, ROWS + [(100 + n, f"text {n % 300}") for n in range(500)])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduped_df.select("doc_id")) == to_sorted_tuples(
        (n,) for n in [2, 2, 3, 6, None, *range(100, 400)]
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).count() == 0
