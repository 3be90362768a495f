"""Parse CSV records whose quoted fields contain line breaks.

A line with an odd number of quotes is a *toggle*: it either starts or ends a multiline record.
Each line's quote state is determined by the number of preceding toggles in its file. This running
total is computed in blocks, so no single task has to process an entire file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cohortkit.functions.delimited import (
    has_odd_quotes,
    has_valid_quoting,
    split_fields,
    try_split_fields,
)
from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import materialize
from cohortkit.sources.csv_records import (
    filter_data_lines,
    field_columns,
    rejection_reason,
)
from cohortkit.sources.layouts import Layout

LINES_PER_BLOCK = 1 << 16

_SPAN_KEYS = ["file_name", "span"]


def parse_multiline_records(
    lines: DataFrame, layout: Layout, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse each record into its starting ``line_id``, its line count ``n_lines`` and its fields as strings.

    A record ends at the first line ending where its quotes are balanced. Records that are unterminated
    at the end of the file, have invalid quoting or have the wrong field count are dropped.
    """
    return MultilineDataset.scan(lines, layout, lines_per_block).records()


@dataclass(frozen=True)
class MultilineDataset:
    """A dataset's materialized lines, tagged with their multiline span, and a lookup table of valid spans."""

    layout: Layout
    placed: DataFrame
    valid_spans: LookupTable

    @classmethod
    def scan(
        cls, lines: DataFrame, layout: Layout, lines_per_block: int = LINES_PER_BLOCK
    ) -> MultilineDataset:
        tagged_lines = materialize(
            _with_spans(filter_data_lines(lines, layout), lines_per_block)
        )
        return cls(
            layout,
            tagged_lines,
            LookupTable.of(
                _valid_spans(tagged_lines.filter(col("span").isNotNull()), layout),
                _SPAN_KEYS,
            ),
        )

    def records(self) -> DataFrame:
        """Return the parsed records. See :func:`parse_multiline_records`."""
        single_line_records = self.placed.filter(self._is_whole_record()).select(
            "line_id", lit(1).alias("n_lines"), "line_text"
        )
        sorted_lines = sort_array(
            collect_list(struct("line_no", "line_id", "line_text"))
        )
        multiline_records = (
            self.valid_spans.attach(self.placed)
            .groupBy(_SPAN_KEYS)
            .agg(sorted_lines.alias("pieces"))
            .select(
                col("pieces")[0]["line_id"],
                size("pieces"),
                array_join("pieces.line_text", "\n"),
            )
        )
        return (
            single_line_records.union(multiline_records)
            .withColumn("fields", split_fields(col("line_text"), self.layout.separator))
            .selectExpr("line_id", "n_lines", *field_columns(self.layout))
        )

    def rejected_lines(self) -> DataFrame:
        """Return the lines that do not belong to a valid record, each with a rejection ``reason``."""
        candidates = self.valid_spans.attach(
            self.placed.filter(~self._is_whole_record()), "left"
        )
        reason = when(col("span").isNull(), rejection_reason([self.layout])).otherwise(
            "bad_quotes"
        )
        rejected = candidates.filter(col("width").isNull()).withColumn("reason", reason)
        return rejected.drop("span", "width", "starts_open", "ends_open")

    def _is_whole_record(self) -> Column:
        return col("span").isNull() & has_valid_quoting(
            col("line_text"), self.layout.separator, self.layout.width
        )


def _with_spans(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Add a ``span`` column that numbers each file's multiline records and is null for standalone lines."""
    block_key = ["file_name", "block"]
    columns = lines.columns
    lines = lines.withColumns(
        {
            "block": expr(f"line_no DIV {lines_per_block}"),
            "toggle": has_odd_quotes(col("line_text")).cast("int"),
        }
    )

    def count_preceding_toggles(*partition_by: str, order: list[str]):
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("toggle").over(window) - col("toggle")

    block_totals = lines.groupBy(block_key).agg(F.sum("toggle").alias("toggle"))
    block_offsets = block_totals.select(
        *block_key,
        count_preceding_toggles("file_name", order=["block"]).alias("carried"),
    )
    preceding_toggles = col("carried") + count_preceding_toggles(
        *block_key, order=["line_no", "line_id"]
    )
    return (
        lines.join(block_offsets, block_key)
        .withColumn("before", preceding_toggles)
        .selectExpr(
            *columns,
            "before % 2 = 1 AS starts_open",
            "(before + toggle) % 2 = 1 AS ends_open",
            "if(before % 2 = 1 OR toggle = 1, before DIV 2, NULL) AS span",
        )
    )


def _valid_spans(span_lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the spans that form valid records, with their field count as ``width``.

    Validation runs line by line, so if an unclosed quote extends a span to the end of the file,
    its lines are never collected into a single task.
    """
    balanced_line = concat_ws(
        "", when(col("starts_open"), '"'), "line_text", when(col("ends_open"), '"')
    )
    n_separators = array_size(try_split_fields(balanced_line, layout.separator)) - 1
    return (
        span_lines.withColumn("n_separators", n_separators)
        .groupBy(_SPAN_KEYS)
        .agg(
            bool_or(~col("ends_open")).alias("finished"),
            bool_and(col("n_separators").isNotNull()).alias("well_quoted"),
            (F.sum("n_separators") + 1).alias("width"),
        )
        .filter(col("finished") & col("well_quoted") & (col("width") == layout.width))
        .select(*_SPAN_KEYS, "width")
    )
