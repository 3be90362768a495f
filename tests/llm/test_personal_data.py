"""Tests for PII detection against reference regexes. All addresses, numbers and credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from cohortkit.llm import jobs
from cohortkit.llm.anchors import PII_DETECTORS, PiiScanner
from cohortkit.llm.personal_data import find_pii_spans, redacted
from tests.llm.corpora import (
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows, read_arrow_table


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_regex_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_parsers_match_regexes_on_fuzzed_input():
    fragments = [
        *"..  --+@()a_%é🙂0129",
        "25",
        "255.",
        "256",
        "007.",
        "1.2.",
        "4111111111111111",
        "555 010",
        "+1",
        "x@y.z",
    ]
    rng = random.Random(0)
    scanner = PiiScanner(PATTERNS)
    seen_kinds = set()
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert scanner.spans(text) == find_regex_matches(text), text
        seen_kinds.update(kind for kind, _, _ in find_regex_matches(text))
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32 OK", "IBAN: [IBAN] OK"),
        ("SSN 123-45-6789, ssn 666-45-6789", "SSN [SSN], ssn 666-45-6789"),
        ("Account No. 12-3456 and account 12", "Account No. [ACCOUNT] and account 12"),
        ("call tel:(555) 010-0199.", "call tel:[LOCAL_PHONE]."),
        ("see ftp://ann:hunter2@host/", "see ftp://[CREDENTIALS]@host/"),
        ("at 12 Old Mill Road, or by the Road", "at [STREET], or by the Road"),
        (
            'auth_token = "0a1b2c3d4e5f"; token: required',
            'auth_token = "[SECRET]"; token: required',
        ),
        ("write to 10.0.0.1@example.com", "write to [EMAIL]"),
        *(
            (text, text)
            for text in (
                "IBAN GB83 WEST 1234 5698 7654 32",
                "the hotel 5550100199",
                "http://host:80/a@b",
            )
        ),
    ],
)
def test_redacts_pii_using_context_keywords_and_uri_schemes(text, expected):
    assert PiiScanner(PII_DETECTORS).redacted(text) == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a", "a@", "+1", "token=", "IBAN ", "tel ", "://", "A Road "]
)
def test_detects_pii_after_long_repetitive_input(unit):
    text = unit * 30_000 + "\nend@example.com"
    assert ("email", len(text) - 15, len(text)) in PiiScanner(PII_DETECTORS).spans(text)


def test_sample_report_matches_regexes(spark, sample_dir):
    report_by_id = {
        row.doc_id: row
        for row in jobs.personal_data_report(spark, sample_dir).collect()
    }
    for doc_id, text in rows(
        read_arrow_table(sample_dir, "documents").select(["doc_id", "text"])
    ):
        spans, row = find_regex_matches(text), report_by_id.pop(doc_id)
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            formatted_spans.encode()
        ).hexdigest() and row.spans.startswith(formatted_spans)
    assert not report_by_id


def test_edge_case_rows(spark):
    long_text = "𝔘 " + make_random_text(50_000, "long")
    docs_df = with_conflicting_columns(
        table(spark, [*make_edge_case_documents(), (None, f"{long_text} a@b.test")])
    )
    output_columns = (
        "doc_id",
        find_pii_spans(col("text"))["start"],
        redacted(col("text")),
    )
    expected = [(doc_id, [], text) for doc_id, text in make_edge_case_documents()]
    assert rows(docs_df.select(*output_columns)) == rows(
        [*expected, (None, [len(long_text) + 1], f"{long_text} [EMAIL]")]
    )
    assert table(spark, []).select(*output_columns).collect() == []
    with pytest.raises(ValueError, match="kinds"):
        redacted(col("text"), ["shoe size"])
