"""Parse the datasets in a delivery using their CSV headers instead of a declared layout."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from cohortkit.functions.delimited import (
    has_valid_quoting,
    split_fields,
    try_split_fields,
)
from cohortkit.sources.csv_records import field_at, get_first_headers

# Each dataset runs as a separate job, so guard against a high-cardinality dataset column.
MAX_DATASETS = 10_000


@dataclass(frozen=True)
class Header:
    """The first header line of a dataset."""

    dataset: str
    separator: str
    fields: Sequence[str]

    @property
    def positional_names(self) -> list[str]:
        """Positional column names, safe to use even if the header has invalid or duplicate names."""
        return [f"field{position}" for position in range(1, len(self.fields) + 1)]

    def column_names(self, taken: Collection[str] = ()) -> list[str]:
        """Return unique column names from the header.

        Empty names fall back to positional names. Duplicates and names in ``taken`` get their position as a suffix.
        """
        used_names = {name.lower() for name in taken}
        names = []
        for position, (field, fallback) in enumerate(
            zip(self.fields, self.positional_names), 1
        ):
            name = field or fallback
            while name.lower() in used_names:
                name = f"{name}_{position}"
            used_names.add(name.lower())
            names.append(name)
        return names

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse lines that match the header's field count into ``line_id`` and :attr:`positional_names` columns."""
        # Unlike a projection, a generator is not inlined into downstream filters, so each line is split only once.
        fields = explode(
            when(
                self._is_record(), array(split_fields(col("line_text"), self.separator))
            )
        )
        columns = [
            expr(field_at(index)).alias(name)
            for index, name in enumerate(self.positional_names)
        ]
        return (
            self._data_lines(lines)
            .select("line_id", fields.alias("fields"))
            .select("line_id", *columns)
        )

    def rejected_lines(self, lines: DataFrame) -> DataFrame:
        """Return the dataset's malformed data lines, each with a rejection ``reason``."""
        text = col("line_text")
        reason = when(text == "", "empty").when(
            has_valid_quoting(text, self.separator), "wrong_width"
        )
        return (
            self._data_lines(lines)
            .filter(~self._is_record())
            .withColumn("reason", reason.otherwise("bad_quotes"))
        )

    def _data_lines(self, lines: DataFrame) -> DataFrame:
        return lines.filter((col("dataset") == self.dataset) & (col("line_no") > 0))

    def _is_record(self) -> Column:
        return has_valid_quoting(col("line_text"), self.separator, len(self.fields))


def read_headers(lines: DataFrame) -> list[Header]:
    """Parse the first header of each dataset, skipping those with invalid quoting.

    The separator is ``;`` if the header contains one, otherwise ``,``.
    """
    text = col("line_text")
    separator = when(text.contains(";"), ";").otherwise(",")
    fields = when(text.contains(";"), try_split_fields(text, ";")).otherwise(
        try_split_fields(text, ",")
    )
    header_rows = (
        get_first_headers(lines, "dataset")
        .select("dataset", separator, fields)
        .dropna()
        .take(MAX_DATASETS + 1)
    )
    if len(header_rows) > MAX_DATASETS:
        raise ValueError(f"a delivery may have at most {MAX_DATASETS} datasets")
    return [
        Header(name, sep, [field.replace('""', '"') for field in raw_fields])
        for name, sep, raw_fields in sorted(header_rows)
    ]
