"""Compute the shingle set and MinHash signature of a text."""

from __future__ import annotations

import numpy as np
import regex
import xxhash

from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

SHINGLE_TYPE = np.dtype("<u8")
VALUE_TYPE = np.dtype("<u2")

_WORD_PATTERN = regex.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 1_024


def hash_shingles(text: str, size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the text's distinct ``size``-word shingles, ignoring case and punctuation.

    A text with fewer than ``size`` words produces one shingle, and a text with no words produces none.
    """
    words = _WORD_PATTERN.findall(text.lower(), concurrent=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), SHINGLE_TYPE, len(words)
    )
    shingles = word_hashes
    for offset in range(1, min(size, len(words))):
        prefix_hashes = shingles[:-1] * _HASH_MULTIPLIER
        shingles = (prefix_hashes ^ (prefix_hashes >> 29)) + word_hashes[offset:]
    shingles.sort()
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


class MinHash:
    """A fixed family of ``n_values`` permutations."""

    def __init__(self, n_values: int):
        seeds = np.array(
            [xxhash.xxh3_64_intdigest(b"minhash", seed) for seed in range(n_values)],
            np.uint64,
        )
        self._factors = (seeds >> 32).astype(np.uint32)[:, None] | 1
        self._offsets = seeds.astype(np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of the set under each permutation, XOR-folded to 16 bits.

        Folded minima collide with probability 1/65,536, which can keep extra candidates but never drops one.
        """
        hashes = shingles.astype(np.uint32)
        minima = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            permuted = self._factors * hashes[start : start + _SHINGLES_PER_STEP]
            permuted += self._offsets
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return (minima ^ (minima >> 16)).astype(VALUE_TYPE)
