"""Tests for benchmark decontamination. The questions are synthetic."""

import re

import pytest

from cohortkit.llm import jobs
from cohortkit.llm.decontamination import BenchmarkIndex
from cohortkit.runtime import local_table
from tests.llm.corpora import (
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows, read_arrow_table

QUESTION_TEMPLATE = "{} walks {} {} to the shop of {} and then {} more. How far from home is {} at noon?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", 3, "miles", "Ada", 4, "Tom")
PASSAGE = make_random_text(25, "passage")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, PASSAGE),
    (4, "what is the capital of peru"),
    (5, "Why not?"),
    (6, None),
]


def build_index(spark, items):
    return BenchmarkIndex.of(local_table(spark, items, "item_id bigint, text string"))


@pytest.fixture(scope="module")
def index(spark):
    return build_index(spark, BENCHMARK_ITEMS)


def test_substituted_values_are_flagged_only_if_consistent(spark, index):
    cases = {
        ORIGINAL_QUESTION: ([1], 0),
        ORIGINAL_QUESTION.upper(): ([1], 0),
        ORIGINAL_QUESTION.title().replace(" ", "\n* "): ([1], 0),
        QUESTION_TEMPLATE.format("Zoë", "1,200.5", "km", "McCoy", 7, "Zoë"): ([1], 5),
        QUESTION_TEMPLATE.format("Tom", 8, "miles", "Ada", 8, "Tom"): ([1], 2),
        QUESTION_TEMPLATE.format("Zoë", 5, "km", "Ben", 7, "Eve"): ([], 0),
        QUESTION_TEMPLATE.format("Ben", 5, "km", "Ben", 7, "Ben"): ([], 0),
        " ".join(PASSAGE.split()[7:17]): ([2, 3], 0),
        " ".join(PASSAGE.split()[7:16]): ([], 0),
        f"What is the capital of Peru? {PASSAGE}": ([2, 3, 4], 0),
        "Why not?": ([], 0),
    }
    docs_df = table(
        spark,
        [
            (i, f"{make_random_text(20, i)} {text} {make_random_text(20, -i)}")
            for i, text in enumerate(cases)
        ],
    )
    expected = [
        (i, bool(item_ids), item_ids, n_changed)
        for i, (item_ids, n_changed) in enumerate(cases.values())
    ]
    assert rows(index.report(docs_df)) == expected


def test_duplicate_and_nested_items_are_all_reported(spark):
    inner = " ".join(PASSAGE.split()[5:18])
    index = build_index(spark, [(1, PASSAGE), (2, PASSAGE), (3, inner)])
    docs_df = table(
        spark, [(1, PASSAGE), (2, inner), (3, " ".join(PASSAGE.split()[:12]))]
    )
    assert rows(index.report(docs_df).select("doc_id", "item_ids")) == [
        (1, [1, 2, 3]),
        (2, [1, 2, 3]),
        (3, [1, 2]),
    ]


def test_nested_item_slots_are_checked_independently(spark):
    inner = "a crate holds {} apples and a basket holds {} pears so count the fruit"
    outer = "{} asks the class: " + inner + " and tell {} the answer"
    index = build_index(
        spark, [(1, outer.format("Tom", 3, 4, "Tom")), (2, inner.format(3, 4))]
    )
    docs_df = table(spark, [(1, outer.format("Ben", 5, 6, "Eve"))])
    assert rows(index.report(docs_df)) == [(1, True, [2], 2)]
    assert index.drop_contaminated(docs_df).isEmpty()


def test_items_with_duplicate_ids_have_separate_slots(spark):
    index = build_index(
        spark,
        [
            (1, ORIGINAL_QUESTION),
            (1, QUESTION_TEMPLATE.format("Ben", 5, "km", "Eve", 7, "Ben")),
        ],
    )
    docs_df = table(
        spark, [(1, QUESTION_TEMPLATE.format("Zoë", 8, "yards", "Max", 9, "Zoë"))]
    )
    assert rows(index.report(docs_df)) == [(1, True, [1], 5)]


def test_matches_include_span_and_slots(spark, index):
    text = "one two " + QUESTION_TEMPLATE.format("Zoë", 5, "km", "Ben", 7, "Eve")
    (match,) = index.matches(table(spark, [(1, text)])).collect()
    assert (match.item_id, match.start, match.end, match.consistent) == (
        1,
        2,
        len(text.split()),
        False,
    )
    names = [
        (slot.item_value, slot.value) for slot in match.slots if slot.kind == "<name>"
    ]
    assert names == [("ada", "ben"), ("tom", "eve"), ("tom", "zoë")]


def test_different_number_lists_do_not_match(spark):
    index = build_index(spark, [(1, "sum " + " ".join(map(str, range(12))))])
    assert index.matches(
        table(spark, [(1, "sum " + " ".join(map(str, range(50, 62))))])
    ).isEmpty()


def test_edge_case_rows_without_broadcast(spark, no_broadcasts):
    leaks = [
        (8, PASSAGE),
        (None, ORIGINAL_QUESTION),
        (20, f"{make_random_text(50_000, 'long')} {PASSAGE}"),
        (21, PASSAGE),
        (21, PASSAGE),
    ]
    index = build_index(spark, BENCHMARK_ITEMS)
    wide_df = with_conflicting_columns(table(spark, make_edge_case_documents() + leaks))
    expected_flags = [
        (doc[0], doc in leaks) for doc in make_edge_case_documents() + leaks
    ]
    assert rows(index.report(wide_df).select("doc_id", "contaminated")) == rows(
        expected_flags
    )
    assert rows(index.drop_contaminated(wide_df)) == rows(
        with_conflicting_columns(table(spark, make_edge_case_documents()))
    )


def test_empty_tables(spark, index):
    assert (
        index.report(table(spark, [])).isEmpty()
        and index.drop_contaminated(table(spark, [])).isEmpty()
    )
    assert rows(build_index(spark, []).report(table(spark, [(1, PASSAGE)]))) == [
        (1, False, [], 0)
    ]


def test_samples_match_substring_search(spark, sample_dir):
    def read_normalised_texts(table_name, id_column):
        records = rows(
            read_arrow_table(sample_dir, table_name).select([id_column, "text"])
        )
        return [
            (record_id, " ".join(re.findall(r"\w+", text.casefold())))
            for record_id, text in records
        ]

    items = read_normalised_texts("benchmark", "item_id")
    expected = [
        (doc_id, [item_id for item_id, item_text in items if item_text in text])
        for doc_id, text in read_normalised_texts("documents", "doc_id")
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        rows(jobs.benchmark_leaks(spark, sample_dir).select("doc_id", "item_ids"))
        == expected
    )
