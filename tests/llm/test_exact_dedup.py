"""Tests for exact deduplication against a SQL reference, on sample data and edge cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from cohortkit.llm import exact_dedup, jobs, jobs_sql
from cohortkit.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, physical_plan, rows

# A third of the rows are duplicates of one text, and another third share a long prefix.
SKEWED_ROWS = [
    (
        i,
        [" " * (i % 5) + "hot text", "a" * 99 + str(i), make_random_text(3, i // 6)][
            i % 3
        ],
    )
    for i in range(900)
]
# Duplicates that also share an id: the hot text with a null id, and a separate text with a fixed id.
HOT_KEY_ROWS = [
    *SKEWED_ROWS[:200],
    *((None, "hot text" + " " * (i % 9)) for i in range(250)),
    *[(7, "the same row")] * 250,
]


def test_samples_match_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_copies(spark, sample_dir), jobs_sql.EXACT_DUPLICATES_SQL, sample_dir
    )


@pytest.mark.parametrize(
    "docs",
    [[], make_edge_case_documents(), SKEWED_ROWS, HOT_KEY_ROWS],
    ids=["empty", "odd", "skewed", "flooded"],
)
def test_find_and_drop_duplicates_match_sql(spark, data, docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "REPEATS_PER_SHARE", 62)
    data.add_rows("documents", "doc_id bigint, text string", docs)
    wide_df = with_conflicting_columns(table(spark, docs))
    flagged_df = find_exact_duplicates(wide_df)
    deduped_df = drop_exact_duplicates(wide_df)
    assert_matches_sql(flagged_df, jobs_sql.EXACT_DUPLICATES_SQL, data.path)
    assert deduped_df.columns == wide_df.columns and set(rows(deduped_df)) <= set(
        rows(wide_df)
    )
    assert rows(deduped_df.select("doc_id")) == rows(
        flagged_df.filter("kept").select("doc_id")
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = table(
        spark,
        [
            (1, "ab"),
            (3, "a b"),
            (2, "a\tb"),
            (None, "ab\n"),
            (4, "a\u00a0b"),
            (5, "AB"),
        ],
    )
    result_df = find_exact_duplicates(docs_df).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    duplicates = [
        (None, 2, 4, False),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
    ]
    assert rows(result_df) == [*duplicates, (4, 4, 1, True), (5, 5, 1, True)]


def test_sort_key_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    def make_colliding_sort_key(content, doc_id):
        return concat(lit("0" * 48), F.hex(doc_id))

    monkeypatch.setattr(exact_dedup, "_place", make_colliding_sort_key)
    docs_df = table(spark, [(i, f"text {i % 4}") for i in range(80)])
    assert rows(
        find_exact_duplicates(docs_df).filter("kept").select("doc_id", "group_size")
    ) == [(i, 20) for i in range(4)]


def test_skewed_group_is_spread_across_range_partitions(spark):
    sorted_df = exact_dedup._range_sort_by_content(
        table(spark, SKEWED_ROWS), "doc_id", "text", exact_dedup.WHITESPACE
    )
    partition_sizes = Counter(row.range for row in sorted_df.select("range").collect())
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < len(SKEWED_ROWS) / 5
    )


def test_hot_key_duplicates_are_aggregated_before_sort(spark):
    sorted_df = exact_dedup._range_sort_by_content(
        table(spark, HOT_KEY_ROWS), "doc_id", "text", exact_dedup.WHITESPACE
    )
    assert Counter(row.repeats for row in sorted_df.select("repeats").collect()) == {
        1: 200,
        250: 2,
    }


def test_drop_duplicates_shuffles_table_once(spark, sample_dir):
    deduped_df = drop_exact_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduped_df.collect()
    final_plan = physical_plan(deduped_df).partition("Initial Plan")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan
