"""Pairwise comparison within tiles: bounded sets of texts that are each processed by a single task.

Input rows must be sorted by ``tile`` and ``side``. A tile pairs either a block of a bucket with itself, or a
``LEFT`` block with a ``RIGHT`` block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortkit.llm.jaccard.pruning import CandidatePruner, SimilarityConfig
from cohortkit.llm.jaccard.sketches import SHINGLE_TYPE, VALUE_TYPE
from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

LEFT, BOTH, RIGHT = 0, 1, 2

_ROWS_PER_STEP = 512
_COLUMNS_PER_STEP = 8_192

Batches = Iterator[pa.RecordBatch]


class TileSearch:
    """Functions for ``mapInArrow`` over rows of ``tile``, ``side``, ``band``, ``node``, ``size`` and ``signature``.

    Rows with the same ``core`` are known to be linked and are not compared. The functions that verify pairs
    also require each node's ``shingles`` and its document count, ``copies``.
    """

    def __init__(self, similarity: SimilarityConfig):
        self._threshold = similarity.threshold
        self._pruner = CandidatePruner(similarity)

    def contenders(self, batches: Batches) -> Batches:
        """Yield ``tile``, ``side``, ``band`` and ``node`` for rows that still have a candidate pair after pruning."""
        for batch in _rebatch_by_tile(batches):
            yield batch.select(["tile", "side", "band", "node"]).take(
                np.unique(self._survivors(batch))
            )

    def pairs(self, batches: Batches) -> Batches:
        """Yield the endpoints, ``one`` and ``other``, and the exact ``jaccard`` similarity of every link."""
        for batch in _rebatch_by_tile(batches):
            pairs, jaccard = self._links(batch)
            left_nodes, right_nodes = batch["node"].to_numpy()[pairs]
            yield pa.record_batch(
                {"one": left_nodes, "other": right_nodes, "jaccard": jaccard}
            )

    def summaries(self, batches: Batches) -> Batches:
        """Yield per-node link summaries: ``node``, its count of ``linked`` documents and its local component ``root``."""
        for batch in _rebatch_by_tile(batches):
            pairs, _ = self._links(batch)
            nodes, node_indexes = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            link_counts = np.zeros(len(nodes), np.int64)
            np.add.at(
                link_counts,
                node_indexes[pairs].ravel(),
                batch["copies"].to_numpy()[pairs[::-1]].ravel(),
            )
            roots = nodes[_find_component_roots(len(nodes), node_indexes[pairs])]
            yield pa.record_batch(
                {"node": nodes, "linked": link_counts, "root": roots}
            ).filter(link_counts > 0)

    def _survivors(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the row index pairs that pass the size, core and signature filters, sorted by first index."""
        tiles, sides, bands, sizes, cores = (
            batch[name].to_numpy() for name in ("tile", "side", "band", "size", "core")
        )
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), VALUE_TYPE)
        pair_chunks = []
        for pairs in _candidates(tiles, sides):
            should_compare = (
                sizes[pairs].min(axis=0) / sizes[pairs].max(axis=0) >= self._threshold
            )
            should_compare &= cores[pairs[0]] != cores[pairs[1]]
            pair_chunks.append(
                self._pruner.survivors(signatures, bands, pairs[:, should_compare])
            )
        return np.concatenate(pair_chunks, axis=1)

    def _links(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold, and their similarities."""
        pairs = self._survivors(batch)
        sizes = batch["size"].to_numpy()
        shingles = batch["shingles"]
        row_bounds = np.append(
            np.unique(batch["tile"].to_numpy(), return_index=True)[1], len(batch)
        )
        overlaps = np.zeros(pairs.shape[1], np.int64)
        for (start, end), (first, last) in zip(
            pairwise(row_bounds), pairwise(np.searchsorted(pairs[0], row_bounds))
        ):
            sets = [
                np.frombuffer(shingles[row].as_buffer(), SHINGLE_TYPE)
                for row in range(start, end)
            ]
            overlaps[first:last] = _compute_intersection_sizes(sets)[
                tuple(pairs[:, first:last] - start)
            ]
        jaccard = overlaps / (sizes[pairs].sum(axis=0) - overlaps)
        return pairs[:, jaccard >= self._threshold], jaccard[jaccard >= self._threshold]


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch the rows so that no tile is split across batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = combined.slice(last_tile_start)
    if pending is not None:
        yield pending


def _candidates(tiles: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tile's candidate pairs as two rows of indexes, in chunks of bounded size."""
    row_indexes = np.arange(len(tiles))
    tile_end = np.searchsorted(tiles, tiles, side="right")
    # Pair each row with the later rows in its tile that are not on the LEFT side.
    partners = np.append(np.flatnonzero(sides != LEFT), len(tiles))
    first_partner = partners[np.searchsorted(partners, row_indexes + 1)]
    n_partners = np.where(sides == RIGHT, 0, np.maximum(tile_end - first_partner, 0))
    for start in range(0, len(tiles), _ROWS_PER_STEP):
        chunk = slice(start, start + _ROWS_PER_STEP)
        counts = n_partners[chunk]
        partner_indexes = np.arange(counts.sum()) + np.repeat(
            first_partner[chunk] - (counts.cumsum() - counts), counts
        )
        yield np.stack([np.repeat(row_indexes[chunk], counts), partner_indexes])


def _compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_indexes = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    is_duplicate = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indexes = set_indexes[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _COLUMNS_PER_STEP):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_STEP]))
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_STEP, n_columns - start)), np.float32
        )
        incidence[set_indexes[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots
