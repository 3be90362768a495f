"""Selection of initial centres for k-means.

Both strategies depend only on the points' values and identities, never on their position in a partition.
Point tables have the columns ``identity`` and ``point``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    lit,
    log1p,
    try_divide,
    xxhash64,
)

from cohortkit.functions.columns import deterministic_uniform
from cohortkit.operators.blocks import Block, find_nearest_centre, find_nearest_point
from cohortkit.runtime import coalesce_partitions

# The first round samples uniformly; later rounds weight points by their distance from existing candidates.
SAMPLING_ROUNDS = 3
MIN_POINTS_PER_DRAW = 64
OVERSAMPLING_FACTOR = 2

SEEDING_ATTEMPTS = 5
REFINEMENT_STEPS = 15

_ROWS_PER_FETCH = 64


def take_distinct_points(points: DataFrame, order: Column, k: int) -> pa.Array:
    """Return the first ``k`` distinct points sorted by ``order``, or all of them if there are fewer.

    Each batch fetches the first few unseen points. One batch is usually enough and at most ``k`` are
    needed, which is far cheaper than deduplicating the whole table.
    """
    keyed = coalesce_partitions(points).select(
        "point", xxhash64("point").alias("key"), order.alias("place")
    )
    points_by_hash: dict[int, pa.Array] = {}
    while True:
        unseen = (
            keyed.filter(~col("key").isin(list(points_by_hash)))
            if points_by_hash
            else keyed
        )
        batch = unseen.orderBy("place", "key").limit(k + _ROWS_PER_FETCH).toArrow()
        values = batch["point"].combine_chunks()
        for i, key in enumerate(batch["key"].to_pylist()):
            points_by_hash.setdefault(key, values.slice(i, 1))
        if len(points_by_hash) >= k or batch.num_rows < k + _ROWS_PER_FETCH:
            return pa.concat_arrays(
                [values.slice(0, 0), *points_by_hash.values()]
            ).slice(0, k)


class SeedCandidates(NamedTuple):
    """Distinct candidates for initial centres, each weighted by the number of rows nearest to it."""

    points: Block
    weights: np.ndarray


def sample_candidates(
    points: DataFrame, block_type: type[Block], k: int, seed: int
) -> SeedCandidates:
    """Sample candidates from a non-empty table using scalable k-means++ (Bahmani et al., 2012).

    In each round, a row's sampling probability grows with its squared distance from the nearest candidate,
    so small, distant clusters are found regardless of table size. Randomness comes from a hash of the
    row's identity. Returns at least ``k`` candidates if the table has that many distinct points.
    """
    sample_size = max(MIN_POINTS_PER_DRAW, OVERSAMPLING_FACTOR * k)
    points_by_hash: dict[int, pa.Array] = {}

    def build_candidate_block() -> Block:
        return block_type.from_arrow(pa.concat_arrays(list(points_by_hash.values())))

    for round_index in range(max(SAMPLING_ROUNDS, k)):
        squared_distance = (
            _find_nearest_candidate(build_candidate_block())["gap"]
            if points_by_hash
            else lit(1.0)
        )
        # Weighted sampling: take the smallest exponential variates, using the squared distance as the rate.
        priority = try_divide(
            -log1p(
                -deterministic_uniform(col("identity"), f"seeds-{seed}-{round_index}")
            ),
            squared_distance,
        )
        with_priority = points.select(
            "point", xxhash64("point").alias("key"), priority.alias("clock")
        )
        sample = (
            with_priority.orderBy(asc_nulls_last("clock"), "key")
            .limit(sample_size)
            .toArrow()
            .drop_null()
        )
        values = sample["point"].combine_chunks()
        for i, key in enumerate(sample["key"].to_pylist()):
            points_by_hash.setdefault(key, values.slice(i, 1))
        if sample.num_rows < sample_size or (
            round_index + 1 >= SAMPLING_ROUNDS and len(points_by_hash) >= k
        ):
            break

    counts = (
        points.select(
            _find_nearest_candidate(build_candidate_block())["label"].alias("label")
        )
        .groupBy("label")
        .count()
        .toArrow()
    )
    return SeedCandidates(
        build_candidate_block(),
        np.bincount(
            counts["label"].to_numpy(), counts["count"].to_numpy(), len(points_by_hash)
        ),
    )


def _find_nearest_candidate(candidates: Block) -> Column:
    @arrow_udf("label long, gap double")
    def nearest_candidate(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            find_nearest_point(candidates.from_arrow(values), candidates),
            ["label", "gap"],
        )

    return nearest_candidate("point")


def choose_seeds(
    candidates: SeedCandidates, k: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active dimensions and centres of the best of several k-means++ runs on the weighted candidates.

    These local runs are cheap and save passes over the whole table. Returns fewer than ``k``
    centres only if there are fewer than ``k`` candidates.
    """
    dimensions, points = candidates.points.compacted()
    compacted = SeedCandidates(points, candidates.weights / candidates.weights.sum())
    attempts = [
        _refine_centres(
            compacted, _greedy_kmeans_plus_plus(compacted, len(dimensions), k, random)
        )
        for _ in range(SEEDING_ATTEMPTS)
    ]
    return dimensions, min(attempts, key=lambda attempt: attempt[0])[1]


def _greedy_kmeans_plus_plus(
    candidates: SeedCandidates, n_dimensions: int, k: int, random: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), adding the lowest-cost sampled point at each step."""
    points, weights = candidates
    centres = [points.point(random.choice(points.n_points, p=weights), n_dimensions)]
    costs = weights * points.distances(np.array(centres))[0]
    while len(centres) < k and costs.any():
        trial_indices = random.choice(
            points.n_points, size=2 + int(np.log(k)), p=costs / costs.sum()
        )
        trial_centres = np.array([points.point(i, n_dimensions) for i in trial_indices])
        trial_costs = np.minimum(costs, weights * points.distances(trial_centres))
        best = np.argmin(
            [_round_cost(point_costs.sum()) for point_costs in trial_costs]
        )
        centres.append(trial_centres[best])
        costs = trial_costs[best]
    return np.array(centres)


def _refine_centres(
    candidates: SeedCandidates, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd iterations, stopping before any cluster becomes empty. Return the cost and centres."""
    points, weights = candidates
    labels, distances = find_nearest_centre(points, centres)
    for _ in range(REFINEMENT_STEPS):
        sums = np.zeros_like(centres)
        points.scaled(weights).add_to(sums, labels)
        means = sums / np.bincount(labels, weights)[:, None]
        new_labels, new_distances = find_nearest_centre(points, means)
        if not np.bincount(new_labels, weights, len(centres)).all():
            break
        converged = np.array_equal(labels, new_labels)
        centres = means
        labels = new_labels
        distances = new_distances
        if converged:
            break
    return _round_cost(weights @ distances), centres


def _round_cost(cost: float) -> float:
    """Round a cost so that floating-point noise does not break ties between equally good choices."""
    return float(f"{round(cost, 12):.9g}")
