"""Helpers for building small inputs and comparing results."""

import math
import os
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortkit.runtime import local_table

LINES_SCHEMA = (
    "line_id bigint, dataset string, file_name string, line_no bigint, line_text string"
)
NAN, INF = float("nan"), float("inf")


class DataFolder:
    """A directory of input tables that supports appending Parquet files incrementally."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.path = str(root)
        self._arrivals = count()

    def add(self, name: str, table: pa.Table) -> None:
        part_number = next(self._arrivals)
        file = self.root / f"{name}.parquet" / f"part-{part_number:04d}.parquet"
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, file)
        # Streaming file sources process files in modification-time order, so each file needs a distinct mtime.
        mtime = self.root.stat().st_ctime + 60 * part_number
        os.utime(file, (mtime, mtime))

    def add_rows(self, name: str, schema: str, values) -> None:
        self.add(name, local_table(self.spark, values, schema).toArrow())


def read_arrow_table(data_dir, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build ``csv_lines`` rows from a mapping of ``<dataset>/<file>`` names to their lines."""
    line_ids = count(1, 3)
    return [
        (next(line_ids), file_name.split("/")[0], file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines)
    ]


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last so rounding errors do not affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row):
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [
            (math.isnan(value), value if value == value else 0)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, table), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isnan(left)
            and math.isnan(right)
            or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that the result has the same column names, types and rows as the reference SQL query."""

    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(field.name, normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
