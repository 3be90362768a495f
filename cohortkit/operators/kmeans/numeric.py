"""K-means on numeric columns. Rows with a non-finite feature are excluded from fitting and get no label."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, coalesce, col, lit, when, xxhash64

from cohortkit.functions.columns import named, deterministic_uniform
from cohortkit.operators.blocks import TIE_TOLERANCE, DenseBlock
from cohortkit.operators.features import Scaler
from cohortkit.operators.kmeans import lloyd
from cohortkit.operators.kmeans.cached_points import CachedPoints
from cohortkit.operators.kmeans.seeding import take_distinct_points
from cohortkit.runtime import local_table

CentreList = Sequence[Sequence[float]]


def argmin_with_ties(distances: Sequence[Column], min_distance: Column) -> Column:
    """Return the index of the first distance within the tie tolerance of ``min_distance``."""
    threshold = min_distance * (1 + TIE_TOLERANCE)
    return coalesce(
        *(when(distance <= threshold, i) for i, distance in enumerate(distances))
    )


@dataclass(frozen=True)
class SegmentationModel:
    """A scaler and the cluster centres in scaled feature space, used to label rows."""

    scaler: Scaler
    centres: CentreList

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's nearest ``cluster`` and the ``squared_distance`` to it. Ties go to the lowest index.

        This is a plain projection, so it preserves every row and supports streaming DataFrames.
        """
        if not self.centres:
            return df.withColumns(
                {
                    "cluster": lit(None).cast("int"),
                    "squared_distance": lit(None).cast("double"),
                }
            )
        is_valid = self.scaler.accepts()
        scaled = {
            f"_x{i}": when(is_valid, value)
            for i, value in enumerate(self.scaler.scaled())
        }
        point = [col(name) for name in scaled]

        def squared_distance(centre: Sequence[float]) -> Column:
            diffs = [
                value - coordinate
                for value, coordinate in zip(point, centre, strict=True)
            ]
            return reduce(operator.add, [diff * diff for diff in diffs])

        distances = {
            f"_d{i}": squared_distance(centre) for i, centre in enumerate(self.centres)
        }
        min_distance = array_min(array(*distances))
        cluster = argmin_with_ties([col(name) for name in distances], min_distance)
        with_distances = df.withColumns(scaled).withColumns(distances)
        return with_distances.withColumns(
            {"cluster": cluster, "squared_distance": min_distance}
        ).drop(*scaled, *distances)

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> SegmentationModel:
        return cls(Scaler(**data["scaler"]), data["centres"])


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training metrics."""

    model: SegmentationModel
    sizes: Sequence[int]
    cost: float
    """The sum of squared distances from the nearest centre."""
    silhouette: float | None = None

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres with one row per cluster and feature, in scaled and original units."""
        scaler = self.model.scaler
        rows = [
            (cluster, feature, sum(self.sizes), size, scaled, original)
            for cluster, (centre, size) in enumerate(
                zip(self.model.centres, self.sizes)
            )
            for feature, scaled, original in zip(
                scaler.features, centre, scaler.unscale(centre)
            )
        ]
        return local_table(
            spark,
            rows,
            "cluster int, feature string, n_points bigint, n_members bigint, "
            "scaled_value double, original_value double",
        )


# Result for a table with no features. Its model leaves every row unlabelled.
EMPTY_FIT = FitResult(SegmentationModel(Scaler([], [], []), []), [], 0.0)


def _build_cached_points(
    df: DataFrame, scaler: Scaler, id_columns: Sequence[str] = ()
) -> CachedPoints:
    identity = xxhash64(*map(named, [*id_columns, *scaler.features]))
    return CachedPoints(
        scaler.points(df).select(identity.alias("identity"), "point"),
        DenseBlock,
        len(scaler.features),
    )


def _to_fit_result(
    scaler: Scaler,
    stats: lloyd.ClusterStats[np.ndarray] | None,
    silhouette: float | None = None,
) -> FitResult:
    if stats is None:
        return FitResult(SegmentationModel(scaler, []), [], 0.0)
    return FitResult(
        SegmentationModel(scaler, stats.centres.tolist()),
        stats.sizes.tolist(),
        stats.cost,
        silhouette,
    )


def sweep_k(
    df: DataFrame,
    scaler: Scaler,
    id_column: str,
    ks: Sequence[int],
    seed: int,
    *,
    scored: bool = True,
    max_passes: int = lloyd.MAX_PASSES,
) -> dict[int, FitResult]:
    """Fit a model for each k and, if ``scored``, compute its silhouette score. All k share each pass.

    ``id_column`` affects seed selection and need not be unique. A model has fewer than k clusters only
    if there are fewer than k distinct points.
    """
    with _build_cached_points(df, scaler, [id_column]) as points:
        stats_by_k = (
            lloyd.fit(points, ks, seed, max_passes=max_passes)
            if points.n_points
            else {}
        )
        scores = lloyd.score(points, stats_by_k) if scored else {}
    return {k: _to_fit_result(scaler, stats_by_k.get(k), scores.get(k)) for k in ks}


def fit(
    df: DataFrame,
    scaler: Scaler,
    id_column: str,
    k: int,
    seed: int,
    max_passes: int = lloyd.MAX_PASSES,
) -> FitResult:
    """Fit one model; see :func:`sweep_k`."""
    return sweep_k(
        df, scaler, id_column, [k], seed, scored=False, max_passes=max_passes
    )[k]


def fit_on_sample(
    df: DataFrame,
    scaler: Scaler,
    id_column: str,
    k: int,
    seed: int,
    fraction: float,
    min_points: int,
) -> FitResult:
    """Fit on a uniform sample of about ``fraction`` of the points, or about ``min_points`` if that is larger."""
    n_points = df.filter(scaler.accepts()).count()
    sample_fraction = max(fraction, min_points / max(n_points, 1))
    return fit(
        df.filter(
            deterministic_uniform(named(id_column), f"fit-{seed}") < sample_fraction
        ),
        scaler,
        id_column,
        k,
        seed,
    )


def select_initial_centres(
    df: DataFrame, scaler: Scaler, order_by: str, k: int
) -> list[list[float]]:
    """Return the first ``k`` distinct scaled points by ``order_by`` as initial centres, without a random seed."""
    return take_distinct_points(scaler.points(df), named(order_by), k).to_pylist()


def run_lloyd_iterations(
    df: DataFrame,
    scaler: Scaler,
    initial_sets: Sequence[CentreList],
    n_steps: int,
    after_step: Callable[[int, list[CentreList]], None] | None = None,
) -> list[FitResult]:
    """Run exactly ``n_steps`` of Lloyd's algorithm from each set of initial centres, sharing the passes.

    The centre of an empty cluster is left unchanged, and converged sets are not recomputed. The
    ``after_step`` callback receives the number of completed steps and all current centres for checkpointing.
    """
    current_sets = [np.array(centres, dtype=float) for centres in initial_sets]
    stats_by_set: dict[int, lloyd.ClusterStats[np.ndarray]] = {}
    active = [i for i, centres in enumerate(initial_sets) if centres]
    with _build_cached_points(df, scaler) as points:
        for step in range(1, n_steps + 2):
            if not active:
                break
            stats_by_set.update(
                zip(active, points.tally([(current_sets[i], None) for i in active]))
            )
            # The extra pass after the last step only computes statistics for the final centres.
            active = [
                i
                for i in active
                if step <= n_steps and not stats_by_set[i].is_fixed_point
            ]
            for i in active:
                current_sets[i] = stats_by_set[i].means
            if active and after_step:
                after_step(step, [centres.tolist() for centres in current_sets])
    return [
        _to_fit_result(scaler, stats_by_set.get(i)) for i in range(len(initial_sets))
    ]
