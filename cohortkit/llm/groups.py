"""Salted aggregation and repartitioning for heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from cohortkit.runtime import ScratchTables, materialize, get_shuffle_partitions

SLICES_PER_PARTITION = 2


def with_group_totals(
    rows: DataFrame, key: str, salt_by: Column, *aggregations: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Rows are salted by a hash of ``salt_by``. The totals are aggregated before the shuffle and replicated
    only to the salts that their group uses. Rows with a null key are dropped.
    """
    salted = rows.withColumn(
        "_salt", pmod(F.hash(salt_by), get_shuffle_partitions(rows.sparkSession))
    )
    group_totals = salted.groupBy(key).agg(
        *aggregations, collect_set("_salt").alias("_salt")
    )
    return salted.join(
        group_totals.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def repartition_with_salt(rows: DataFrame, key: str, salt_by: Column) -> DataFrame:
    """Repartition by a fixed-width ``key`` and a new salt column, ``slice``, that splits hot keys.

    A key is hot if its row count exceeds the target slice size. Its rows are salted by a hash of
    ``salt_by``, and ``hot_rows`` holds its total row count. All other keys are assigned to slice 0,
    with a null ``hot_rows``. Counting the keys requires an extra pass over the data.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    with ScratchTables() as scratch:
        counts = scratch.store(rows.groupBy(key).agg(count("*").alias("hot_rows")))
        rows_per_slice = (counts.agg(F.sum("hot_rows")).first()[0] or 0) // (
            SLICES_PER_PARTITION * n_partitions
        ) + 1
        # There are fewer than SLICES_PER_PARTITION * n_partitions hot keys, which bounds the broadcast size.
        hot_keys = materialize(counts.filter(col("hot_rows") > rows_per_slice))
    salt = pmod(xxhash64(salt_by), ceil(col("hot_rows") / rows_per_slice))
    salted = rows.join(broadcast(hot_keys), key, "left").withColumn(
        "slice", coalesce(salt, lit(0))
    )
    return salted.repartition(n_partitions, key, "slice")
