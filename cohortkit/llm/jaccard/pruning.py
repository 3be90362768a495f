"""Prune candidate pairs by the posterior probability that they meet the similarity threshold.

Based on Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
Two signatures match at each position with a probability equal to the Jaccard similarity. Under a uniform
prior, ``m`` matches among ``n`` values give that similarity the posterior ``Beta(m + 1, n - m + 1)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

BANDS_PER_STEP = 4


def compute_threshold_posterior(threshold: float, n_compared: int) -> np.ndarray:
    """Return the posterior probability that similarity is at least ``threshold``, for 0 to ``n_compared`` matches."""
    # The upper tail of the beta distribution equals the CDF of a binomial with one more trial.
    trials = n_compared + 1
    successes = np.arange(n_compared + 1)
    log_comb = np.array([math.log(math.comb(trials, count)) for count in range(trials)])
    return np.exp(
        log_comb
        + successes * math.log(threshold)
        + (trials - successes) * math.log1p(-threshold)
    ).cumsum()


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and false-negative tolerance for the search.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. Candidates share a band of ``band_rows`` MinHash values; the number of bands is chosen so that
    a pair exactly at the threshold shares none with probability at most ``tolerance``. A candidate is
    pruned once its probability of meeting the threshold falls below the same tolerance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.band_rows) >= 1
        ):
            raise ValueError(
                "threshold and tolerance lie between 0 and 1, and sizes are positive"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**self.band_rows))
        )


class CandidatePruner:
    """Prunes candidate pairs by comparing their signatures a few bands at a time."""

    def __init__(self, similarity: SimilarityConfig):
        self._bands = similarity.bands
        self._rows = similarity.band_rows
        self._steps = []
        for start in range(0, self._bands, BANDS_PER_STEP):
            end = min(start + BANDS_PER_STEP, self._bands)
            posterior = compute_threshold_posterior(
                similarity.threshold, end * self._rows
            )
            self._steps.append(
                (start, end, int(np.searchsorted(posterior, similarity.tolerance)))
            )

    def survivors(
        self, signatures: np.ndarray, bucket_bands: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the pairs that need exact verification. Pairs are two rows of indexes into ``signatures``.

        A pair is generated once per shared band, and ``bucket_bands`` holds the band of each signature's current
        bucket. A pair is kept only for its first shared band, so it is never verified or counted twice.
        """
        by_band = signatures.reshape(-1, self._bands, self._rows)
        match_counts = np.zeros(pairs.shape[1], np.int64)
        for start, end, min_matches in self._steps:
            values = by_band[:, start:end]
            band_matches = (values[pairs[0]] == values[pairs[1]]).sum(axis=2)
            shares_earlier_band = (band_matches == self._rows) & (
                np.arange(start, end) < bucket_bands[pairs[0], None]
            )
            match_counts += band_matches.sum(axis=1)
            keep_mask = (match_counts >= min_matches) & ~shares_earlier_band.any(axis=1)
            pairs = pairs[:, keep_mask]
            match_counts = match_counts[keep_mask]
        return pairs
