"""Tests for line templates against handwritten cases and a brute-force reference. The log lines are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache

import pytest

from cohortkit.llm import jobs, line_dedup
from cohortkit.llm.documents import to_keyed_documents
from cohortkit.llm.line_dedup import (
    WILDCARD,
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows, read_arrow_table


def brute_force(docs, tree=TemplateTree()):
    def tokenize(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            WILDCARD if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return tuple(masked if set(masked) - {WILDCARD} else tokens)

    def get_literals(tokens):
        return frozenset(field for field in enumerate(tokens) if field[1] != WILDCARD)

    leaves = defaultdict(lambda: defaultdict(set))
    for doc in docs:
        for tokens in filter(None, map(tokenize, (doc[1] or "").split("\n"))):
            leaves[len(tokens), tokens[: tree.leading_tokens]][
                get_literals(tokens)
            ].add(doc)

    def can_recur(leaf, shared_literals, max_literals, supporting_docs):
        if len(shared_literals) / max_literals < tree.similarity:
            return False
        return len(supporting_docs) >= tree.min_documents or any(
            can_recur(
                leaf,
                shared_literals & literals,
                max(max_literals, len(literals)),
                supporting_docs | line_docs,
            )
            for literals, line_docs in leaf.items()
            if not line_docs <= supporting_docs
        )

    @cache
    def is_recurring(tokens):
        leaf = leaves[len(tokens), tokens[: tree.leading_tokens]]
        literals = get_literals(tokens)
        return bool(tokens) and can_recur(leaf, literals, len(literals), leaf[literals])

    def clean_document(doc_id, text):
        lines = text.split("\n") if text else []
        retained_lines = [line for line in lines if not is_recurring(tokenize(line))]
        return (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return rows([clean_document(*doc) for doc in docs])


def post(at: int) -> tuple[int, str]:
    byline = f"Posted by {make_random_text(1, at)} in the forum of {make_random_text(1, -at - 1)} and friends"
    return at, f"{byline}\n{make_random_text(12, f'body {at}')}\n\n  Page {at}\tof 99\r"


def test_variable_fields_become_wildcards(spark):
    docs_df = table(spark, map(post, range(6)))
    templates = [
        ("Page <*> of <*>", 6),
        ("Posted by <*> in the forum of <*> and friends", 6),
    ]
    assert rows(find_recurring_templates(docs_df)) == templates
    assert rows(drop_recurring_lines(docs_df)) == [
        (i, make_random_text(12, f"body {i}") + "\n", 4, 2) for i in range(6)
    ]


def test_keep_first_preserves_lines_in_first_document(spark):
    result_df = drop_recurring_lines(table(spark, map(post, range(4))), keep_first=True)
    assert rows(result_df.select("doc_id", "n_dropped")) == [
        (0, 0),
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_frequent_line_does_not_mask_template_in_same_leaf(spark):
    frequent_line = f"Posted by {make_random_text(1, 0)} on a day with rain or shine"
    docs_df = table(
        spark,
        [*map(post, range(1_000)), *((i, frequent_line) for i in range(1_000, 11_000))],
    )
    templates = [
        ("Page <*> of <*>", 1_000),
        ("Posted by <*> in the forum of <*> and friends", 1_000),
        (frequent_line, 10_000),
    ]
    assert rows(find_recurring_templates(docs_df)) == rows(templates)
    assert rows(
        drop_recurring_lines(docs_df).groupBy("n_lines", "n_dropped").count()
    ) == [(1, 1, 10_000), (4, 2, 1_000)]


@pytest.mark.parametrize(
    "n_users", [55, 5], ids=["rare users", "users commoner than any template"]
)
def test_finds_many_templates_in_one_leaf(spark, n_users):
    events = [make_random_text(6, f"event {i}") for i in range(11)]
    docs_df = table(
        spark,
        [
            (
                i,
                f"2025-01-06 10:{i} {make_random_text(1, i % n_users)} {events[i // 5]}",
            )
            for i in range(55)
        ],
    )
    assert rows(find_recurring_templates(docs_df)) == rows(
        [(f"<*> <*> <*> {event}", 5) for event in events]
    )
    result_df = drop_recurring_lines(docs_df, keep_first=True)
    assert rows(result_df.select("doc_id", "n_dropped")) == rows(
        [(i, int(i % 5 > 0)) for i in range(55)]
    )


def test_fields_with_repeated_values_become_wildcards(spark):
    byline = "Posted by {} in the forum of {} and friends"
    docs_df = table(
        spark,
        [
            (
                i,
                byline.format(
                    make_random_text(1, i // 20), make_random_text(1, i % 20)
                ),
            )
            for i in range(400)
        ],
    )
    assert rows(find_recurring_templates(docs_df)) == [
        (byline.format(WILDCARD, WILDCARD), 400)
    ]


@pytest.mark.parametrize("min_documents, words", [(3, "abcd7"), (4, "aabbcc7")])
def test_overlapping_templates_match_brute_force(spark, min_documents, words):
    rng = random.Random(1)
    tree = TemplateTree(min_documents=min_documents)
    lines = ["It is " + " ".join(rng.choices(words, k=8)) for _ in range(300)]
    docs = [(i, "\n".join(lines[i::150])) for i in range(150)]
    expected = brute_force(docs, tree)
    assert {n_dropped for *_, n_dropped in expected} == {0, 1, 2}
    assert rows(drop_recurring_lines(table(spark, docs), tree=tree)) == expected


def test_keeps_lines_that_only_share_a_prefix_or_repeat_in_one_document(spark):
    docs = [(i, f"It is {make_random_text(4, i)}\n{i} {i}") for i in range(30)] + [
        (99, "a chorus line\n" * 9)
    ] * 3
    assert rows(
        drop_recurring_lines(table(spark, docs)).select("doc_id", "text")
    ) == rows(docs)


@pytest.mark.parametrize(
    "docs",
    [[], [*make_edge_case_documents(), *map(post, range(100, 400))]],
    ids=["empty", "odd and hot"],
)
def test_edge_case_rows_and_salted_leaves(spark, docs, no_broadcasts):
    wide_df = with_conflicting_columns(table(spark, docs))
    result_df = drop_recurring_lines(wide_df)
    assert result_df.columns == [*wide_df.columns, "n_lines", "n_dropped"]
    assert rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == brute_force(docs)


def test_duplicate_rows_are_counted_without_repeating_positions(spark):
    duplicates_df = to_keyed_documents(
        table(spark, [(None, "the same line")] * 500), "doc_id", "text"
    )
    assert rows(
        line_dedup._aggregate_leaf_variants(duplicates_df, TemplateTree()).selectExpr(
            "n_lines", "size(places)"
        )
    ) == [(500, 1)]


def test_samples_match_brute_force(spark, sample_dir):
    docs = rows(read_arrow_table(sample_dir, "documents").select(["doc_id", "text"]))
    assert rows(jobs.without_boilerplate(spark, sample_dir)) == brute_force(docs)
