"""Column functions to detect and redact personally identifiable information (PII) without a shuffle.

Both read one column and return one value per row, independent of other columns and duplicate rows.
Texts of any length are scanned in full. See :data:`cohortkit.llm.anchors.PII_DETECTORS` for the
supported kinds.

The UDFs are marked non-deterministic only to stop a downstream filter from scanning each text again.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cohortkit.llm.anchors import PII_DETECTORS, PiiScanner
from cohortkit.llm.documents import null_to_empty


def find_pii_spans(
    text: Column, kinds: Collection[str] = tuple(PII_DETECTORS)
) -> Column:
    """Return an array of ``kind``, ``start`` and ``end`` structs, sorted by kind and then by start.

    Null or empty text returns an empty array. Offsets are zero-based code points with exclusive ends.
    A match that fails validation, such as a card number with a wrong check digit, is skipped entirely:
    its substrings are not rescanned.
    """
    kinds = _validate_kinds(kinds)

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner(kinds)
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            [scanner.spans(value.as_py()) for value in texts], pa.list_(span_type)
        )

    return spans.asNondeterministic()(make_valid_utf8(null_to_empty(text)))


def redacted(text: Column, kinds: Collection[str] = tuple(PII_DETECTORS)) -> Column:
    """Replace each PII span with a tag such as ``[EMAIL]``. Null text stays null."""
    kinds = _validate_kinds(kinds)

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner(kinds)
        return pa.array(
            (
                scanner.redacted(value.as_py()) if value.is_valid else None
                for value in texts
            ),
            pa.string(),
        )

    return redact.asNondeterministic()(make_valid_utf8(text))


def _validate_kinds(kinds: Collection[str]) -> frozenset[str]:
    if not kinds or not set(kinds) <= set(PII_DETECTORS):
        raise ValueError(f"choose one or more kinds among {list(PII_DETECTORS)}")
    return frozenset(kinds)
