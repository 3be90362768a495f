"""K-means passes over cached points, broadcasting the centres to avoid shuffling the points."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from cohortkit.operators.blocks import (
    Block,
    PackedCentres,
    SparseBlock,
    find_nearest_centre,
    sum_silhouettes,
)
from cohortkit.operators.kmeans.lloyd import ClusterStats
from cohortkit.operators.kmeans.seeding import SeedCandidates, sample_candidates
from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Above this many partial sums, aggregate them with a shuffle before collecting to the driver.
MAX_COLLECTED_VALUES = 1 << 22

# Aggregated sums are collected in pages, so that each offset within a page fits in one byte.
_SLOTS_PER_PAGE = 128

# Relative tolerance for zeroing the floating-point residue left in a sum once all its points are reassigned.
_ROUNDING_TOLERANCE = 1e-12

# A sparse update to a model's totals: the slot indices and the amounts to add at them.
Totals = tuple[np.ndarray, np.ndarray]


class CachedPoints:
    """Context manager that caches a DataFrame of ``identity`` and ``point`` as serialized blocks of points.

    Points are serialized once, so each pass transfers a few large buffers instead of many small rows. The
    cache keeps its lineage, so blocks are recomputed if an executor is lost. A task works only in one
    block's active dimensions and never holds the full cluster-by-dimension matrix.
    """

    def __init__(self, points: DataFrame, block_type: type[Block], n_dimensions: int):
        self._points = points
        self._block_type = block_type
        self._width = n_dimensions

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                dimensions, block = block_type.from_arrow(batch.column(0)).compacted()
                serialized = pickle.dumps((dimensions, *block))
                yield pa.record_batch(
                    {"n_points": [len(batch)], "packed": [serialized]}
                )

        self._blocks = points.select("point").mapInArrow(
            serialize_blocks, "n_points bigint, packed binary"
        )

    def __enter__(self) -> CachedPoints:
        n_points, self._n_blocks = (
            self._blocks.persist().agg(F.sum("n_points"), count("*")).first()
        )
        self.n_points = n_points or 0
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def candidates(self, k: int, seed: int) -> SeedCandidates:
        return sample_candidates(self._points, self._block_type, k, seed)

    def retain(self, needed: Collection[np.ndarray]) -> None:
        """Do nothing, since in-memory centres need no cleanup."""

    def place(self, dimensions: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        centres = np.zeros((len(coordinates), self._width))
        centres[:, dimensions] = coordinates
        return centres

    def tally(
        self, steps: Sequence[tuple[np.ndarray, np.ndarray | None]]
    ) -> list[ClusterStats[np.ndarray]]:
        lengths = [1 + 3 * len(centres) + centres.size for centres, _ in steps]
        models = [
            [_pack_for_broadcast(centres) for centres in step if centres is not None]
            for step in steps
        ]
        stats = []
        for (centres, _), totals in zip(
            steps, self._sum_over_blocks(_compute_assignment_totals, models, lengths)
        ):
            n_reassigned, sizes, costs, previous_sizes, sums = _parts(totals, centres)
            for cluster_sums, centre, n_points in zip(sums, centres, previous_sizes):
                previous_sums = centre * n_points
                cluster_sums += previous_sums
                cluster_sums[
                    np.abs(cluster_sums) < _ROUNDING_TOLERANCE * np.abs(previous_sums)
                ] = 0
            means = np.divide(
                sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
            )
            shifts = np.square(means - centres).sum(axis=1)
            stats.append(
                ClusterStats(
                    centres,
                    means,
                    sizes.astype(np.int64),
                    costs.copy(),
                    shifts,
                    int(n_reassigned[0]),
                )
            )
        return stats

    def silhouettes(self, stats: Sequence[ClusterStats[np.ndarray]]) -> list[float]:
        models = [
            (
                _pack_for_broadcast(fit.centres),
                fit.sizes,
                _pack_for_broadcast(fit.means),
                fit.variances,
            )
            for fit in stats
        ]
        totals = self._sum_over_blocks(
            _compute_silhouette_totals, models, [1] * len(stats)
        )
        return [float(total[0]) / self.n_points for total in totals]

    def _sum_over_blocks(
        self,
        compute_totals: Callable[..., Totals],
        models: Sequence[Sequence[Any]],
        lengths: Sequence[int],
    ) -> list[np.ndarray]:
        """Sum ``compute_totals(block, dimensions, *model)`` over all blocks for each model, in a single job."""
        block_type = self._block_type
        n_slots = sum(lengths)
        offsets = np.cumsum(lengths)[:-1]
        broadcast_models = self._blocks.sparkSession.sparkContext.broadcast(
            list(models)
        )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for serialized in (value for batch in batches for value in batch["packed"]):
                dimensions, *fields = pickle.loads(serialized.as_buffer())
                for model, offset in zip(broadcast_models.value, [0, *offsets]):
                    slots, amounts = compute_totals(
                        block_type(*fields), dimensions, *model
                    )
                    yield pa.record_batch({"slot": offset + slots, "amount": amounts})

        partials = self._blocks.mapInArrow(sum_partition, "slot bigint, amount double")
        collect = (
            _sum_and_collect_partials
            if n_slots * self._n_blocks > MAX_COLLECTED_VALUES
            else _collect_partials
        )
        try:
            slots, amounts = collect(partials)
        finally:
            broadcast_models.destroy()
        return np.split(np.bincount(slots, amounts, n_slots), offsets)


def _pack_for_broadcast(centres: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pack centres into a plain tuple, because broadcast variables do not serialize class definitions."""
    return tuple(PackedCentres.of(centres))


def _collect_partials(partials: DataFrame) -> Totals:
    collected = partials.toArrow()
    return collected["slot"].to_numpy(), collected["amount"].to_numpy()


def _sum_and_collect_partials(partials: DataFrame) -> Totals:
    page = expr(f"slot DIV {_SLOTS_PER_PAGE}")
    offset = (col("slot") % _SLOTS_PER_PAGE).cast("tinyint")
    paged = partials.select(
        page.alias("page"), offset.alias("place"), "amount"
    ).repartition("page")
    sums = paged.groupBy("page", "place").agg(F.sum("amount").alias("amount"))
    collected = (
        sums.groupBy("page")
        .agg(collect_list(struct("place", "amount")).alias("sums"))
        .toArrow()
    )
    page_sums = collected["sums"].combine_chunks()
    offsets, amounts = (field.to_numpy() for field in page_sums.flatten().flatten())
    return (
        np.repeat(collected["page"].to_numpy(), page_sums.value_lengths().to_numpy())
        * _SLOTS_PER_PAGE
        + offsets,
        amounts,
    )


def _parts(totals: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split a model's totals into views: reassignment count, then per-cluster sizes, costs, previous sizes and sums.

    A previous size counts the points that were averaged to get the centre, or is 0 for a non-incremental
    update. The coordinate sums hold only the delta from those points' sum.
    """
    n_reassigned, sizes, costs, previous_sizes, sums = np.split(
        totals, 1 + len(centres) * np.arange(4)
    )
    return n_reassigned, sizes, costs, previous_sizes, sums.reshape(centres.shape)


def _accumulate_assignments(
    totals: np.ndarray,
    block: Block,
    centres: np.ndarray,
    previous_centres: np.ndarray | None = None,
) -> None:
    n_reassigned, sizes, costs, previous_sizes, sums = _parts(totals, centres)
    labels, distances = find_nearest_centre(block, centres)
    sizes += np.bincount(labels, minlength=len(centres))
    costs += np.bincount(labels, distances, len(centres))
    previous_labels = (
        labels
        if previous_centres is None
        else find_nearest_centre(block, previous_centres)[0]
    )
    n_reassigned += np.count_nonzero(labels != previous_labels)
    if previous_centres is not None and isinstance(block, SparseBlock):
        # Update incrementally: full sums have a value for every term, while the few reassigned points touch few terms.
        previous_sizes += np.bincount(previous_labels, minlength=len(centres))
        reassigned_mask = (labels != previous_labels).astype(float)
        block.scaled(reassigned_mask).add_to(sums, labels)
        block.scaled(-reassigned_mask).add_to(sums, previous_labels)
    else:
        block.add_to(sums, labels)


def _compute_assignment_totals(
    block: Block, dimensions: np.ndarray, *sets: tuple[np.ndarray, ...]
) -> Totals:
    packed_sets = [PackedCentres(*fields) for fields in sets]
    centres, *previous_centres = (packed.within(dimensions) for packed in packed_sets)
    sums_offset = 1 + 3 * len(centres)
    n_dimensions = len(packed_sets[0].starts) - 1
    totals = np.zeros(sums_offset + centres.size)
    _accumulate_assignments(totals, block, centres, *previous_centres)
    sums = _parts(totals, centres)[-1]
    clusters, columns = np.nonzero(sums)
    slots = sums_offset + clusters * n_dimensions + dimensions[columns]
    return np.append(np.arange(sums_offset), slots), np.append(
        totals[:sums_offset], sums[clusters, columns]
    )


def _compute_silhouette_totals(
    block: Block,
    dimensions: np.ndarray,
    centres: tuple,
    sizes: np.ndarray,
    means: tuple,
    variances: np.ndarray,
) -> Totals:
    centres, means = (
        PackedCentres(*fields).within(dimensions) for fields in (centres, means)
    )
    return np.array([0]), np.array(
        [
            sum_silhouettes(
                block, find_nearest_centre(block, centres)[0], sizes, means, variances
            )
        ]
    )
