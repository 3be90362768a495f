"""Sort-based exact deduplication.

Normalised texts are range-partitioned using sampled bounds. Spark's external sort makes equal texts
adjacent, and each row is compared in full with the previous one. Equality is never decided by a
hash.

A range bound may fall inside a duplicate group, which spreads a very large group over many tasks.
Split groups are merged afterwards by comparing one text from each range. Bounds cannot separate
duplicates that also share an id, so those hot keys are pre-aggregated before the sort.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lag,
    least,
    lit,
    lpad,
    min_by,
    octet_length,
    replace,
    row_number,
    rpad,
    sequence,
    sha2,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from cohortkit.functions.columns import let, named
from cohortkit.llm.documents import id_sort_key, null_to_empty
from cohortkit.runtime import materialize, get_shuffle_partitions

WHITESPACE = " \t\n\v\f\r"

SAMPLES_PER_RANGE = 100
MAX_SAMPLE_SIZE = 1_000_000

# Pre-aggregated hot keys are expanded back into rows in chunks of this size.
REPEATS_PER_SHARE = 10_000

# Prefix length used in range bounds; texts with the same prefix are assigned to ranges by hash.
_LEADING_BYTES = 16
_HASH_DIGITS = 16
# Fixed processing cost per row, expressed in equivalent bytes of text.
_ROW_OVERHEAD = 256

# The (sort key, weight) pairs of the sampled rows, in sorted order.
Sample = Sequence[tuple[str, int]]


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    ignore: str = WHITESPACE,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are duplicates if they are identical after removing every character in ``ignore``; ``text_sha256`` is
    the digest of this normalised text. Null is treated as the empty string, and texts of any length are compared
    in full. Exactly one row per group is ``kept``: the one with the longest original text, with ties broken by
    smallest id, nulls last. Fully identical rows are ordinary duplicates, so at most one of them is
    kept. Other columns are ignored, and empty input produces an empty result.
    """
    docs = docs.select(named(id_column), named(text_column))
    range_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    runs = materialize(
        _range_sort_by_content(docs, id_column, text_column, ignore)
        .select(
            "range",
            "position",
            "rank",
            "starts_run",
            "repeats",
            sha2("content", 256).alias("text_sha256"),
            when(col("starts_run") & col("on_splitter"), col("content")).alias(
                "content"
            ),
        )
        .withColumn("run", count_if("starts_run").over(range_window))
        .withColumns(
            {
                "run_size": F.sum("repeats").over(run_window),
                "run_best": F.min("rank").over(run_window),
            }
        )
    )
    group_window = Window.partitionBy("content")
    # Each range has at most two boundary runs, which bounds both the window partition size and the broadcast.
    boundary_runs = runs.filter(col("content").isNotNull()).select(
        "range",
        "run",
        F.sum("run_size").over(group_window).alias("group_size"),
        F.min(struct("rank", "range")).over(group_window).alias("group_best"),
    )
    has_best_row = coalesce(col("group_best.range") == col("range"), lit(True))
    marks = runs.join(broadcast(boundary_runs), ["range", "run"], "left").select(
        col("rank.order.id").alias("id"),
        coalesce("group_best.rank", "run_best")["order"]["id"].alias("keep_id"),
        coalesce("group_size", "run_size").alias("group_size"),
        (col("starts_run") & has_best_row).alias("kept"),
        "text_sha256",
        "repeats",
    )
    return (
        marks.drop("repeats")
        .union(_expand_duplicate_rows(marks))
        .withColumnRenamed("id", id_column)
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    ignore: str = WHITESPACE,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns regardless of name.

    Full rows are carried through the sort, so the table is shuffled only once.
    """
    run_starts = _range_sort_by_content(docs, id_column, text_column, ignore).filter(
        "starts_run"
    )
    best_boundary_rows = (
        run_starts.filter("on_splitter")
        .groupBy("content")
        .agg(min_by("row", "rank").alias("row"))
    )
    return (
        run_starts.filter(~col("on_splitter"))
        .select("row.*")
        .union(best_boundary_rows.select("row.*"))
    )


def _expand_duplicate_rows(marks: DataFrame) -> DataFrame:
    """Emit ``repeats - 1`` duplicates of each row with ``kept`` set to false, distributed across tasks."""
    first, last = col("first"), col("repeats") - 1
    return (
        marks.filter(col("repeats") > 1)
        .withColumn("first", explode(sequence(lit(1), last, lit(REPEATS_PER_SHARE))))
        .repartition(get_shuffle_partitions(marks.sparkSession), "text_sha256", "first")
        .withColumn(
            "repeat",
            explode(sequence(first, least(first + REPEATS_PER_SHARE - 1, last))),
        )
        .withColumn("kept", lit(False))
        .drop("repeats", "first", "repeat")
    )


def _range_sort_by_content(
    docs: DataFrame, id_column: str, text_column: str, ignore: str
) -> DataFrame:
    """Range-partition and sort the packed rows, setting ``starts_run`` on the top-ranked row of each duplicate run.

    ``on_splitter`` flags rows whose group may continue in another range. Each output row is the top-ranked
    representative of ``repeats`` input rows with the same id and content.
    """
    rows = docs.select(struct("*").alias("row"))
    doc_id = col("row")[id_column]
    text = null_to_empty(col("row")[text_column])
    content = reduce(replace, map(lit, ignore), text).cast("binary")
    sort_key = _place(content, doc_id)
    rank = struct(
        (-F.length(text)).alias("shortness"), id_sort_key(doc_id).alias("order")
    )

    n_ranges = get_shuffle_partitions(docs.sparkSession)
    sample = _sample_sort_keys(
        rows, sort_key, octet_length(text) + _ROW_OVERHEAD, n_ranges
    )
    rows = rows.select("row", sort_key.alias("place"), lit(1).alias("repeats"))
    if hot_keys := _find_hot_keys(sample, n_ranges):
        is_hot_key = col("place").isin(hot_keys)
        hot_groups = rows.filter(is_hot_key).groupBy(
            "place", doc_id.alias("id"), content.alias("content")
        )
        aggregated = hot_groups.agg(
            min_by("row", rank).alias("row"), count("*").alias("repeats")
        )
        rows = rows.filter(~is_hot_key).union(aggregated.select(rows.columns))

    bounds = _compute_range_bounds(sample, n_ranges)
    bounds_array = split(lit(",".join(bounds)), ",")
    group_prefix = substring("place", 1, 2 * _LEADING_BYTES + _HASH_DIGITS)
    on_lower, on_upper = (
        get(bounds_array, col("range") + offset).startswith(group_prefix)
        for offset in (-1, 0)
    )
    partitioned = (
        rows.withColumn(
            "range",
            let(
                col("place"),
                lambda value: _bisect_right(bounds_array, len(bounds), value),
            ),
        )
        .select(
            "row",
            "repeats",
            "range",
            coalesce(on_lower | on_upper, lit(False)).alias("on_splitter"),
        )
        .repartitionById(len(bounds) + 1, "range")
    )

    # Normalising again is cheaper than shuffling both the original and the normalised text.
    range_window = Window.partitionBy("range").orderBy("content", "rank")
    return partitioned.withColumns({"content": content, "rank": rank}).withColumns(
        {
            "position": row_number().over(range_window),
            "starts_run": ~col("content").eqNullSafe(lag("content").over(range_window)),
        }
    )


def _place(content: Column, doc_id: Column) -> Column:
    """Build a compact hex sort key from the content prefix, the content hash and the id hash."""

    def hex_hash(value: Column) -> Column:
        return lpad(F.hex(xxhash64(value)), _HASH_DIGITS, "0")

    def hex_prefix(value: Column) -> Column:
        return rpad(F.hex(substring(value, 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0")

    return let(
        content,
        lambda value: concat(hex_prefix(value), hex_hash(value), hex_hash(doc_id)),
    )


def _sample_sort_keys(
    rows: DataFrame, sort_key: Column, weight: Column, n_ranges: int
) -> Sample:
    """Sample sort keys and weights. The sample size scales with the number of ranges, not the table size."""
    fraction = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLE_SIZE) / max(rows.count(), 1)
    return sorted(
        rows.sample(min(fraction, 1.0), seed=0).select(sort_key, weight).collect()
    )


def _find_hot_keys(sample: Sample, n_ranges: int) -> list[str]:
    """Return the sort keys whose duplicates would fill over half a range; there are fewer than ``2 * n_ranges``."""
    duplicate_weights = Counter()
    for (previous_key, _), (sort_key, weight) in pairwise(sample):
        if sort_key == previous_key:
            duplicate_weights[sort_key] += weight
    total_weight = sum(weight for _, weight in sample)
    return [
        sort_key
        for sort_key, weight in duplicate_weights.items()
        if 2 * n_ranges * weight > total_weight
    ]


def _compute_range_bounds(sample: Sample, n_ranges: int) -> list[str]:
    """Return one or more bounds that split the sample into ranges of roughly equal weight."""
    running_totals = list(accumulate(row[1] for row in sample))
    upper_bounds = {
        (total - 1) * n_ranges // running_totals[-1]: row[0]
        for row, total in zip(sample, running_totals)
    }
    return list(upper_bounds.values())[:-1] or [""]


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(length.bit_length()))]), lit(0), advance
    )
