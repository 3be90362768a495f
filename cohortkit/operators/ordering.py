"""Row ordering and ranking. Spark tables are unordered, so every function takes explicit sort columns."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    from_json,
    get,
    lit,
    max_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from cohortkit.functions.columns import named, deterministic_uniform
from cohortkit.runtime import get_shuffle_partitions

MIN_ROWS_PER_RANGE = 10_000
RANGES_PER_PARTITION = 8

# Together these limit the key sample size and the number of range bounds and sizes collected to the driver.
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 16

# The default JSON timestamp formats would drop a key's microseconds.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_row_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str = "row_pos",
    n_rows: int | None = None,
) -> DataFrame:
    """Add a consecutive 0-based row index in ascending order of ``order_by``, which must be a unique key.

    Rows are split into ranges using sampled keys, numbered within each range in parallel, and offset by
    the sizes of the preceding ranges. Range bounds and sizes are literals in the plan, so a retried
    task produces the same indexes. Full rows are shuffled once; the key columns are scanned up to
    three more times, or two if ``n_rows`` is given, so materialise an expensive input first.
    """
    columns = [named(column) for column in order_by]
    key = _build_sort_key(order_by)
    n_rows = df.count() if n_rows is None else n_rows
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_ranges = min(
        math.ceil(n_rows / MIN_ROWS_PER_RANGE),
        RANGES_PER_PARTITION * n_partitions,
        MAX_RANGES,
    )
    keys = df.select(key.alias("key"))
    bounds = (
        _sample_range_bounds(keys, n_ranges * SAMPLES_PER_RANGE / n_rows)
        if n_ranges > 1
        else []
    )
    with_range = _with_range_id(df, key, bounds, ArrayType(keys.schema))

    range_sizes = dict(with_range.groupBy("_range").count().collect()) if bounds else {}
    offsets = list(
        accumulate((range_sizes.get(i, 0) for i in range(len(bounds))), initial=0)
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_range"))
    index_in_range = (
        row_number().over(Window.partitionBy("_range").orderBy(*columns)) - 1
    )
    # Assigning ranges round-robin balances the partitions better than hash partitioning on so few values.
    repartitioned = with_range.repartitionById(
        min(len(offsets), n_partitions), "_range"
    )
    return repartitioned.withColumn(output_column, offset + index_in_range).drop(
        "_range"
    )


def with_position_block(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    block_size: int,
    n_rows: int,
) -> DataFrame:
    """Add each row's block index (its position floor-divided by ``block_size``) without shuffling full rows.

    Only the keys are numbered. The first key of each block is collected, so the block count must be small.
    """
    key, bounds = _build_sort_key(order_by), []
    keys = df.select(key.alias("key"))
    if n_rows > block_size:
        block_starts = with_row_position(keys, ["key"], n_rows=n_rows).filter(
            col("row_pos") % block_size == 0
        )
        key_json = to_json(struct("key"), _JSON_TIMESTAMP_OPTIONS)
        bounds = [
            bound
            for _, bound in sorted(block_starts.select("row_pos", key_json).collect())[
                1:
            ]
        ]
    return _with_range_id(df, key, bounds, ArrayType(keys.schema)).withColumnRenamed(
        "_range", output_column
    )


def _build_sort_key(order_by: Sequence[str]) -> Column:
    return named(order_by[0]) if len(order_by) == 1 else struct(*map(named, order_by))


def _sample_range_bounds(keys: DataFrame, fraction: float) -> list[str]:
    """Return evenly spaced range bounds from a sample of the keys, as JSON strings in Spark's sort order."""
    sample = keys.filter(deterministic_uniform(col("key"), "cuts") < fraction)
    sorted_keys = sort_array(collect_set("key"))
    bounds = F.filter(
        sorted_keys, lambda _, i: i % SAMPLES_PER_RANGE == SAMPLES_PER_RANGE - 1
    )
    return sample.agg(
        transform(bounds, lambda key: to_json(struct(key.alias("key"))))
    ).first()[0]


def _with_range_id(
    df: DataFrame, key: Column, bounds: list[str], bounds_type: ArrayType
) -> DataFrame:
    """Add ``_range``, the number of bounds <= ``key``, using a binary search with one projection per level."""
    if not bounds:
        # Small inputs use a single range. A literal id would make Spark warn about an unpartitioned window.
        return df.withColumn("_range", pmod(F.hash(key), lit(1)))
    with_range = df.withColumn("_range", lit(0))
    node = col("_range")
    for level in reversed(range(len(bounds).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(bounds[(1 << level) - 1 :: 2 << level])}]"), bounds_type
        )["key"]
        with_range = with_range.withColumn(
            "_range", 2 * node + when(get(pivots, node) <= key, 1).otherwise(0)
        )
    return with_range


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows. Each partition keeps only its own first ``n``, avoiding a global sort."""
    return df.orderBy(*map(named, order_by)).limit(n)


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the column named by ``rank``.

    For ``n`` up to 1,000, Spark applies the limit in each partition before the shuffle, so even a
    skewed group shuffles at most ``n`` rows per partition.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    )
    return ranked.filter(col(rank) <= n)


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating null as oldest.

    Columns named in ``aggregates`` are instead aggregated over all rows for the key. Partial
    aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [
        name for name in df.columns if name != key and name not in aggregates
    ]
    latest_row = max_by(
        struct(*map(named, value_columns)), struct(*map(named, order_by))
    )
    aggregated = df.groupBy(named(key)).agg(
        latest_row.alias("_winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(named(key), "_winner.*", *aggregates).select(
        *map(named, df.columns)
    )
