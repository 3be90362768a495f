"""Row-level text normalisation, tokenisation and term counting."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cohortkit.functions.columns import let, named

NON_LETTERS = r"[^a-z\s]+"


def concat_text_columns(column_names: Sequence[str], separator: str = " | ") -> Column:
    """Concatenate the columns in order, skipping nulls. Return an empty string if all are null."""
    return concat_ws(separator, *map(named, column_names))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def normalize(text: Column, delete: str = NON_LETTERS) -> Column:
    """Lowercase the text and remove the characters that match the ``delete`` pattern.

    No separator is inserted, so ``'AI-based R&D, café 3D'`` becomes ``'aibased rd caf d'``.
    """
    return regexp_replace(lower(null_to_empty(text)), delete, "")


def words(text: Column) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(r"[\p{L}\p{N}_]{2,}"), 0)


def split_on_whitespace(text: Column) -> Column:
    """Lowercase the text and split on each whitespace character, matching MLlib's ``Tokenizer``.

    Empty tokens are kept unless they are trailing. An empty string yields one empty token.
    """
    trimmed = regexp_replace(null_to_empty(text), r"(?<!\s)\s++\z", "")
    only_whitespace = (text != "") & (trimmed == "")
    return when(only_whitespace, array()).otherwise(split(lower(trimmed), r"\s"))


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words, preserving token order and duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def tokenize_letters(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Normalise and tokenise the text, dropping single letters and stop words."""
    terms = regexp_extract_all(normalize(text), lit("[a-z][a-z]+"), 0)
    return remove_stop_words(terms, stop_words)


def tokenize_whitespace(text: Column, stop_words: Collection[str] = ()) -> Column:
    """Lowercase and tokenise on whitespace, keeping punctuation and dropping empty tokens and stop words."""
    terms = regexp_extract_all(lower(null_to_empty(text)), lit(r"\S+"), 0)
    return remove_stop_words(terms, stop_words)


def term_counts(terms: Column) -> Column:
    """Count each distinct term, returning an array of ``struct(term, term_count)`` sorted by term.

    Run-length encoding the sorted array avoids both a shuffle and a hash table over all documents.
    """

    def count_runs(sorted_terms: Column) -> Column:
        boundaries = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i - 1)), i),
        )

        def build_counts(run_starts: Column) -> Column:
            def build_entry(start: Column, run_index: Column) -> Column:
                end = coalesce(get(run_starts, run_index + 1), size(sorted_terms))
                return struct(
                    sorted_terms[start].alias("term"),
                    (end - start).cast("long").alias("term_count"),
                )

            return transform(run_starts, build_entry)

        return let(
            F.filter(boundaries, lambda boundary: boundary.isNotNull()), build_counts
        )

    return let(sort_array(terms), count_runs)
