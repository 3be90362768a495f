"""Tests for license scanning against brute-force shingle containment and handwritten cases."""

import pytest

from cohortkit.llm import jobs
from cohortkit.llm.documents import create_literal_table
from cohortkit.llm.license_notices import NOTICES, load_standard_notices
from cohortkit.llm.license_scan import LshConfig, LicenseScanner
from tests.llm.brute_force import shingles
from tests.llm.corpora import (
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows, read_arrow_table

NOTICE_VARIANTS = [
    (name, variant) for name, (_, variants) in NOTICES.items() for variant in variants
]
MIT_GRANT = NOTICES["MIT"][1][-1]


@pytest.fixture(scope="module")
def scanner(spark):
    return LicenseScanner.of(load_standard_notices(spark))


def test_samples_match_brute_force_containment(spark, sample_dir):
    templates = [(name, shingles(variant, 3)) for name, variant in NOTICE_VARIANTS]

    def find_licenses(text):
        doc_shingles = shingles(text, 3)
        return sorted(
            {
                name
                for name, template in templates
                if len(template & doc_shingles) >= 0.8 * len(template)
            }
        )

    expected = [
        (doc_id, find_licenses(text))
        for doc_id, text in rows(
            read_arrow_table(sample_dir, "documents").select(["doc_id", "text"])
        )
    ]
    assert len({name for _, names in expected for name in names}) >= 4
    assert (
        rows(jobs.document_licenses(spark, sample_dir).select("doc_id", "licenses"))
        == expected
    )


def test_each_variant_matches_only_its_license_at_every_offset(spark, scanner):
    cases = [
        (name, variant, offset)
        for name, variant in NOTICE_VARIANTS
        for offset in range(7)
    ]
    docs = [
        (
            i,
            f"{make_random_text(offset, i)} {text.upper()} {make_random_text(i % 2, 0)}",
        )
        for i, (_, text, offset) in enumerate(cases)
    ]
    result_df = scanner.matches(table(spark, docs)).select(
        "doc_id", "license", "containment", "first_word"
    )
    assert rows(result_df) == [
        (i, name, 1.0, offset) for i, (name, _, offset) in enumerate(cases)
    ]


def test_matches_edited_notices_but_not_fragments_or_scattered_words(spark, scanner):
    words = MIT_GRANT.split()
    scattered = f" {make_random_text(200, 'filler')} ".join(
        " ".join(words[i : i + 8]) for i in range(0, len(words), 6)
    )
    docs = [
        (1, MIT_GRANT.replace("person", "company")),
        (2, " ".join(words[:15])),
        (3, scattered),
    ]
    n_shingles = len(words) - 2
    assert rows(scanner.matches(table(spark, docs))) == [
        (1, "MIT", "permissive", (n_shingles - 3) / n_shingles, 0)
    ]


def test_report_handles_edge_case_rows_and_uses_strictest_category(spark, scanner):
    multi_license_text = f"Under the MIT license. {make_random_text(40_000, 'long')} All rights reserved."
    licensed_docs = [
        (8, multi_license_text),
        (None, multi_license_text),
        (None, multi_license_text),
    ]
    result_df = scanner.report(
        with_conflicting_columns(
            table(spark, make_edge_case_documents() + licensed_docs)
        )
    )
    expected = [(doc_id, [], None, None) for doc_id, _ in make_edge_case_documents()]
    expected += [
        (doc_id, ["All-Rights-Reserved", "MIT"], "proprietary", 1.0)
        for doc_id, _ in licensed_docs
    ]
    assert rows(result_df) == rows(expected)
    assert scanner.report(table(spark, [])).isEmpty()


def test_custom_notices_without_broadcast(spark, no_broadcasts):
    notices = [
        ("House", "internal", "for our own eyes only"),
        ("Short", "x", "two words"),
        ("None", "x", None),
    ]
    custom_scanner = LicenseScanner.of(
        create_literal_table(spark, notices, ["license", "category", "text"]),
        banding=LshConfig(rows=2),
    )
    result_df = custom_scanner.report(
        table(
            spark,
            [(1, "This is for our own eyes only, in two words."), (2, "two words")],
        )
    )
    assert rows(result_df) == [(1, ["House"], "internal", 1.0), (2, [], None, None)]


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(window=6, stride=4, rows=2, max_miss=1e-6)]
)
def test_band_count_is_minimal_for_false_negative_bound(banding):
    band_miss_prob = 1 - (1 / (2 * banding.window - 1)) ** banding.rows
    assert (
        band_miss_prob**banding.bands
        <= banding.max_miss
        < band_miss_prob ** (banding.bands - 1)
    )
