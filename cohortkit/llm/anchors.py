"""Detect personally identifiable information (PII) in a string by expanding anchor matches.

A single Aho-Corasick pass finds all anchors: at-signs, digits, URL schemes and keywords. A parser for
each kind of PII then scans outwards from the anchor to the value's boundaries and validates it. Parsers
never backtrack or rescan text already consumed for the same kind, so the running time is linear in
the text length for any input.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

import ahocorasick

from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_CAPITALS_AND_DIGITS = frozenset(string.ascii_uppercase) | _DIGITS
_DOMAIN_LABEL_CHARS = _LETTERS | _DIGITS | frozenset("-")
_EMAIL_LOCAL_CHARS = _DOMAIN_LABEL_CHARS | frozenset("._%+")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _DOMAIN_LABEL_CHARS | frozenset("._~%!$&*+=:")
_SECRET_CHARS = _DOMAIN_LABEL_CHARS | frozenset("_+/=!@#$%^&*~.")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")


class Span(NamedTuple):
    """A range of code points consumed by a parser. Only ``valid`` spans are reported."""

    start: int
    end: int
    valid: bool = True


# Arguments: the text, the anchor's start and end, and the end of the previous span of the same kind.
Parser = Callable[[str, int, int, int], Span | None]


def _scan_right(text: str, pos: int, allowed_chars: frozenset[str]) -> int:
    """Return the end offset of the run of allowed characters starting at ``pos``."""
    while pos < len(text) and text[pos] in allowed_chars:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed_chars: frozenset[str], floor: int) -> int:
    """Return the start offset of the run of allowed characters ending at ``pos``, stopping at ``floor``."""
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed_chars: frozenset[str], separators: str, most: int = -1
) -> tuple[list[str], int]:
    """Return the groups delimited by single separators, up to ``most`` if given, and their end offset."""
    groups, end = [], pos
    while (
        len(groups) != most and (run_end := _scan_right(text, pos, allowed_chars)) > pos
    ):
        groups.append(text[pos:run_end])
        end, pos = run_end, run_end + 1
        if end == len(text) or text[end] not in separators:
            break
    return groups, end


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(text: str, start: int, end: int, floor: int) -> Span | None:
    span_start = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    labels, span_end = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        Span(span_start, span_end) if span_start < start and len(labels) > 1 else None
    )


def _parse_ip(text: str, start: int, end: int, floor: int) -> Span:
    octets, span_end = _scan_groups(text, start, _DIGITS, ".", most=4)
    # Four significant digits already exceed 255, so there is no need to convert more than that.
    return Span(
        start,
        span_end,
        len(octets) == 4
        and all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> Span:
    groups, span_end = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return Span(start, span_end, 13 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone_digits(
    text: str, start: int, digits_start: int, min_digits: int
) -> Span:
    span_end = _scan_left(
        text,
        _scan_right(text, digits_start, _PHONE_CHARS),
        _PHONE_CHARS - _DIGITS,
        digits_start,
    )
    return Span(
        start,
        span_end,
        min_digits <= sum(char in _DIGITS for char in text[start:span_end]) <= 15,
    )


def _parse_international_phone(text: str, start: int, end: int, floor: int) -> Span:
    return _parse_phone_digits(text, start, start + 1, min_digits=9)


def _parse_credentials(text: str, start: int, end: int, floor: int) -> Span:
    span_end = _scan_right(text, end, _USER_INFO_CHARS)
    user, _, password = text[end:span_end].partition(":")
    return Span(
        end, span_end, bool(user and password) and text.startswith("@", span_end)
    )


def _parse_street_address(text: str, start: int, end: int, floor: int) -> Span | None:
    """Parse a house number and one to three capitalised words before a suffix such as ``Street``."""
    if text[end : end + 1].isalnum():
        return None
    for num_words in range(4):
        if start <= floor or text[start - 1] != " ":
            return None
        word_end = start - 1
        start = _scan_left(text, start - 1, _LETTERS | _DIGITS, floor)
        word = text[start:word_end]
        if num_words and word.isdigit():
            return Span(start, end, len(word) <= 5)
        if not word[:1].isupper():
            return None
    return None


def _make_keyword_parser(
    parse_value: Callable[[str, int], Span], assigned: bool = False
) -> Parser:
    """Build a parser for the value after a keyword. If ``assigned``, require ``=`` or ``:`` between them."""

    def parse(text: str, start: int, end: int, floor: int) -> Span | None:
        value_start = _scan_right(text, end, _KEYWORD_SEPARATORS)
        separator = text[end:value_start]
        is_keyword = (
            separator
            and not text[start - 1 : start].isalpha()
            and (not assigned or "=" in separator or ":" in separator)
        )
        return parse_value(text, value_start) if is_keyword else None

    return parse


def _parse_local_phone(text: str, start: int) -> Span:
    return _parse_phone_digits(text, start, start, min_digits=7)


def _parse_iban(text: str, start: int) -> Span:
    """Parse the longest sequence of groups with a country code, check digits and a valid mod-97 checksum."""
    groups, _ = _scan_groups(text, start, _CAPITALS_AND_DIGITS, " ", most=9)
    while groups:
        iban = "".join(groups)
        has_valid_format = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            has_valid_format
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return Span(start, start + len(" ".join(groups)))
        groups.pop()
    return Span(start, start, valid=False)


def _parse_ssn(text: str, start: int) -> Span:
    groups, span_end = _scan_groups(text, start, _DIGITS, "-")
    has_valid_format = list(map(len, groups)) == [3, 2, 4]
    return Span(
        start,
        span_end,
        has_valid_format
        and all(map(int, groups))
        and groups[0] != "666"
        and groups[0] < "900",
    )


def _parse_account_number(text: str, start: int) -> Span:
    groups, span_end = _scan_groups(text, start, _DIGITS, " -")
    return Span(start, span_end, 6 <= sum(map(len, groups)) <= 20)


def _parse_secret(text: str, start: int) -> Span:
    value = text[start : _scan_right(text, start, _SECRET_CHARS)].rstrip(".")
    return Span(start, start + len(value), len(value) >= 8 and not value.isalpha())


def _expand_case_variants(*words: str) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.title(), word.upper())
        }
    )


# Maps each kind of PII to its anchors and parser. Spans are reported in this order.
PII_DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (string.digits, _parse_ip),
    "card": (string.digits, _parse_card),
    "phone": ([f"+{digit}" for digit in string.digits], _parse_international_phone),
    "local_phone": (
        _expand_case_variants("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(_parse_local_phone),
    ),
    "credentials": (["://"], _parse_credentials),
    "street": (
        ["Street", "Avenue", "Road", "Lane", "Boulevard", "Drive"],
        _parse_street_address,
    ),
    "iban": (_expand_case_variants("iban"), _make_keyword_parser(_parse_iban)),
    "ssn": (
        _expand_case_variants("ssn", "social security number"),
        _make_keyword_parser(_parse_ssn),
    ),
    "account": (
        _expand_case_variants("acct", "account", "account no", "account number"),
        _make_keyword_parser(_parse_account_number),
    ),
    "secret": (
        _expand_case_variants("password", "secret", "token", "api_key", "api key"),
        _make_keyword_parser(_parse_secret, assigned=True),
    ),
}


class PiiScanner:
    """Detects the given kinds of PII. Spans of the same kind never overlap; spans of different kinds may."""

    def __init__(self, kinds: Collection[str]):
        self._kinds = [kind for kind in PII_DETECTORS if kind in kinds]
        parsers_by_anchor = defaultdict(list)
        for kind in self._kinds:
            anchors, parser = PII_DETECTORS[kind]
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parser))
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for every valid span, ordered by kind and then by start."""
        consumed_offsets = dict.fromkeys(self._kinds, 0)
        spans_by_kind = defaultdict(list)
        for last_index, (anchor_length, parsers) in self._automaton.iter(text):
            start = last_index + 1 - anchor_length
            for kind, parser in parsers:
                span = (
                    parser(text, start, last_index + 1, consumed_offsets[kind])
                    if start >= consumed_offsets[kind]
                    else None
                )
                if span and span.start < span.end:
                    consumed_offsets[kind] = span.end
                    if span.valid:
                        spans_by_kind[kind].append((kind, span.start, span.end))
        return [span for kind in self._kinds for span in spans_by_kind[kind]]

    def redacted(self, text: str) -> str:
        """Replace each span with ``[KIND]``. Overlapping spans are merged and labelled with the first one's kind."""
        parts, cursor = [], 0
        for kind, start, end in sorted(self.spans(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]
