"""Lloyd's algorithm as a sequence of passes over distributed points."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Generic, Protocol, TypeVar

import numpy as np

from cohortkit.operators.kmeans.seeding import SeedCandidates, choose_seeds

log = logging.getLogger(__name__)

Centres = TypeVar("Centres")

TOLERANCE = 0.01
MAX_GAIN = 0.001
MAX_PASSES = 300

_MOVEMENT_EPSILON = 1e-26


@dataclass(frozen=True)
class ClusterStats(Generic[Centres]):
    """Statistics from one pass that assigns each point to its nearest centre. Arrays are indexed by cluster."""

    centres: Centres
    means: Centres
    sizes: np.ndarray
    costs: np.ndarray
    """The sum of squared distances from the cluster's points to its centre."""
    shifts: np.ndarray
    """The squared distance from the centre to the cluster mean."""
    moved: int
    """The number of points that changed cluster relative to the previous centres, if any were given."""

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def gain(self) -> float:
        """The cost reduction from updating the centres to the cluster means."""
        return float(self.sizes @ self.shifts)

    @property
    def is_fixed_point(self) -> bool:
        return bool((self.shifts <= _MOVEMENT_EPSILON).all())

    @property
    def variances(self) -> np.ndarray:
        """The mean squared distance from each cluster's points to the cluster mean."""
        return np.maximum(self.costs / np.maximum(self.sizes, 1) - self.shifts, 0)


class DistributedPoints(Protocol[Centres]):
    """Interface for distributed points, generic over the representation of the centres."""

    n_points: int

    def candidates(self, k: int, seed: int) -> SeedCandidates:
        """Sample weighted candidates for ``k`` initial centres from all points."""

    def retain(self, needed: Collection[Centres]) -> None:
        """Release the storage for all centres that are not in ``needed``."""

    def place(self, dimensions: np.ndarray, coordinates: np.ndarray) -> Centres:
        """Create centres with the given coordinates in ``dimensions`` and 0 in all other dimensions."""

    def tally(
        self, steps: Sequence[tuple[Centres, Centres | None]]
    ) -> list[ClusterStats[Centres]]:
        """Run one pass per ``(centres, previous)`` pair, where ``centres`` are the cluster means of ``previous``, if given."""

    def silhouettes(
        self, cluster_stats: Sequence[ClusterStats[Centres]]
    ) -> list[float]:
        """Return the mean silhouette score of each clustering. Each must have at least two clusters."""


def fit(
    points: DistributedPoints[Centres],
    ks: Sequence[int],
    seed: int,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> dict[int, ClusterStats[Centres]]:
    """Fit one model for each k. ``points`` must not be empty.

    Centres have converged once a later pass confirms that no cluster is empty, that at most a
    fraction ``tolerance`` of the points is closer to another cluster's mean than to its own, and
    that updating to the means reduces the cost by at most a fraction :data:`MAX_GAIN`. A fit with an
    empty cluster restarts from new seeds. Raises ``RuntimeError`` if any fit does not converge
    within ``max_passes``.
    """
    candidates = points.candidates(max(ks), seed)
    rngs = {k: np.random.default_rng([seed, k]) for k in ks}
    last_stats: dict[int, ClusterStats[Centres]] = {}
    converged: dict[int, ClusterStats[Centres]] = {}

    def can_continue(k: int) -> bool:
        return k in last_stats and last_stats[k].sizes.all()

    def next_step(k: int) -> tuple[Centres, Centres | None]:
        if can_continue(k):
            return last_stats[k].means, last_stats[k].centres
        return points.place(*choose_seeds(candidates, k, rngs[k])), None

    for n_passes in range(1, max_passes + 1):
        active_ks = [k for k in rngs if k not in converged]
        for k, stats in zip(active_ks, points.tally([next_step(k) for k in active_ks])):
            within_tolerance = (
                can_continue(k) and stats.moved <= tolerance * points.n_points
            )
            if (
                stats.is_fixed_point or within_tolerance and not stats.moved
            ) and stats.sizes.all():
                converged[k] = stats
            elif (
                within_tolerance and last_stats[k].gain <= MAX_GAIN * last_stats[k].cost
            ):
                converged[k] = last_stats[k]
            last_stats[k] = converged.get(k, stats)
        points.retain(
            [
                centres
                for stats in last_stats.values()
                for centres in (stats.centres, stats.means)
            ]
        )
        if len(converged) == len(rngs):
            log.info(
                "k-means for k in %s took %d passes over %d points",
                list(ks),
                n_passes,
                points.n_points,
            )
            return last_stats
    raise RuntimeError(
        f"k-means did not settle within {max_passes} passes; allow more or raise the tolerance"
    )


def score(
    points: DistributedPoints[Centres], stats_by_k: dict[int, ClusterStats[Centres]]
) -> dict[int, float | None]:
    """Return each fit's mean silhouette score using squared distance, or None if it has a single cluster."""
    scorable = {
        k: stats for k, stats in stats_by_k.items() if np.count_nonzero(stats.sizes) > 1
    }
    scores = points.silhouettes(list(scorable.values())) if scorable else []
    return dict.fromkeys(stats_by_k) | dict(zip(scorable, scores))
