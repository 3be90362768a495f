"""Find cores: groups of near-duplicates so close to a centre that every pair provably meets the threshold.

If two sets contain ``a`` and ``b`` of a centre's ``n`` shingles, they share at least ``a + b - n``. Their Jaccard
similarity is therefore at least ``t`` whenever each set has a positive

    slack = (1 + t) * (shingles shared with the centre - n / 2) - t * (set size).

One comparison per node thus verifies all pairs in a core. Any centre is correct; a better one gives a larger core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
    struct,
)

from cohortkit.llm.groups import with_group_totals
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import ScratchTables

# Slack this small may be floating-point error, so the node falls back to pairwise comparison.
_MIN_SLACK = 1e-6


def assign_candidate_groups(entries: DataFrame) -> DataFrame:
    """Assign each ``node`` in the bucket entries a group id, ``crowd``: the highest-weight node in any of its buckets.

    A node's weight is the total number of blocks in its buckets.
    """
    nodes = entries.groupBy("node").agg(
        F.sum("n_blocks").alias("weight"), collect_list("bucket").alias("buckets")
    )
    weighted = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    with_leader = with_group_totals(
        weighted, "bucket", col("node"), F.max(struct("weight", "node")).alias("leader")
    )
    return with_leader.groupBy("node").agg(F.max("leader")["node"].alias("crowd"))


def find_core_links(
    members: DataFrame, threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Return each ``node`` in a group's core, its count of ``linked`` documents in that core, and the core's ``root``.

    ``members`` is a materialized table of ``node``, ``crowd``, ``copies`` and the ``shingles`` array.
    """
    overlap = size(array_intersect("shingles", "centre"))
    slack = (1 + threshold) * (overlap - size("centre") / 2) - threshold * size(
        "shingles"
    )
    with_centres = LookupTable.of(
        scratch.store(_compute_group_centres(members, scratch)), ["crowd"]
    ).attach(members)
    core_members = scratch.store(
        with_centres.filter(slack > _MIN_SLACK).select("node", "crowd", "copies")
    )
    aggregations = F.sum("copies").alias("in_core"), F.min("node").alias("root")
    link_count = (col("in_core") - col("copies")).alias("linked")
    return with_group_totals(core_members, "crowd", col("node"), *aggregations).select(
        "node", link_count, "root"
    )


def _compute_group_centres(members: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Compute each group's ``centre``: the shingles in a majority of its nodes, at most twice the mean set size."""
    exploded = members.select("crowd", explode("shingles").alias("shingle"))
    shingle_counts = scratch.store(exploded.groupBy("crowd", "shingle").count())
    group_sizes = LookupTable.of(
        members.groupBy("crowd").agg(count("*").alias("n_nodes")), ["crowd"]
    )
    majority_shingles = group_sizes.attach(shingle_counts).filter(
        2 * col("count") > col("n_nodes")
    )
    return majority_shingles.groupBy("crowd").agg(
        collect_list("shingle").alias("centre")
    )
