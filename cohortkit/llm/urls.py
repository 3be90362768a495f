"""Column functions for parsing URLs and extracting canonical links and redirects from HTML."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from cohortkit.functions.columns import let
from cohortkit.llm.documents import null_to_empty

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Comments and scripts are matched only to skip them; the group captures link and meta tags.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_TARGET_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?``, ``#`` or the end, lowercasing ASCII letters.

    Return an empty string if the URL is null or has no ``://``.
    """
    return translate(
        regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment, or an empty string if the URL is null or has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_PATH_QUERY_PATTERN, 2)


def address_of(url: Column) -> Column:
    """Normalise a URL to ``://host/path?query`` so equivalent URLs compare equal. Return null if it has no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(
        lit("://"),
        nullif(extract_host(url), lit("")),
        path,
        regexp_extract(url, _HOST_PATH_QUERY_PATTERN, 3),
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""
    tags = regexp_extract_all(null_to_empty(html), lit(_HEAD_TAG_PATTERN), 1)

    def extract_target(tag: Column) -> Column:
        raw_target = concat(
            regexp_extract(tag, _CANONICAL_TARGET_PATTERN, 1),
            regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1),
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    return array_remove(transform(tags, extract_target), "")


def resolve_link(link: Column, base: Column) -> Column:
    """Resolve a link against ``base`` to a normalised address, or null if the result has no host."""
    origin = concat(lit("://"), extract_host(base))
    path = extract_path(base)
    directory = substr(
        path, lit(1), length(path) - length(substring_index(path, "/", -1))
    )
    absolute = (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, path, link))
        .when(link.startswith("#") | (link == ""), base)
        .otherwise(
            concat(origin, when(directory == "", "/").otherwise(directory), link)
        )
    )
    return let(let(absolute, address_of), _remove_dot_segments)


def _remove_dot_segments(address: Column) -> Column:
    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", segments)
            .otherwise(array_append(segments, segment))
        )

    raw_segments = split(
        regexp_replace(extract_path(address), r"(/\.\.?)$", "$1/"), "/"
    )
    path = array_join(
        aggregate(raw_segments, array().cast("array<string>"), apply_segment), "/"
    )
    return concat(
        lit("://"),
        extract_host(address),
        path,
        regexp_extract(address, _HOST_PATH_QUERY_PATTERN, 3),
    )
