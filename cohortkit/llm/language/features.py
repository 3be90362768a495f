"""Extract sparse TF-IDF vectors of hashed character n-grams from text."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_NGRAM_ORDER = 4
BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS

# Longer texts are processed in blocks to avoid holding all their n-grams in memory at once.
BLOCK_CHARS = 1 << 20

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str) -> SparseVector:
    """Return the hash buckets and counts of the text's n-grams of 1 to :data:`MAX_NGRAM_ORDER` characters.

    Case is ignored. Runs of ASCII digits, punctuation and whitespace collapse to a single space.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_word_char = (code_points > 0x7F) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(is_word_char, code_points, np.uint32(ord(" ")))[
        is_word_char | np.concatenate(([True], is_word_char[:-1]))
    ]
    if len(code_points) <= BLOCK_CHARS:
        return np.unique(_hash_ngrams(code_points), return_counts=True)
    blocks = (
        code_points[start : start + BLOCK_CHARS + MAX_NGRAM_ORDER - 1]
        for start in range(0, len(code_points), BLOCK_CHARS)
    )
    counts = sum(
        np.bincount(_hash_ngrams(block), minlength=N_BUCKETS) for block in blocks
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each n-gram that starts within the first :data:`BLOCK_CHARS` code points."""
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_ORDER):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate([ngram_hashes[:BLOCK_CHARS] for ngram_hashes in hashes]) >> (
        32 - BUCKET_BITS
    )


def count_document_frequencies(texts: Iterable[str]) -> np.ndarray:
    """Count, for each hash bucket, the texts with at least one n-gram in that bucket."""
    frequencies = np.zeros(N_BUCKETS, np.int64)
    for text in texts:
        frequencies[count_ngrams(text)[0]] += 1
    return frequencies


def compute_tfidf(text: str, idf: np.ndarray) -> SparseVector:
    """Return the text's hash buckets and their L2-normalized ``(1 + ln count) * idf`` weights."""
    buckets, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / np.linalg.norm(weights)
