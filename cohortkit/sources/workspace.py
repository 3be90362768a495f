"""Versioned storage for a job's tables and models.

Every write goes to a new version directory and becomes visible only once Spark has committed it. A job
that fails midway therefore leaves its previous output readable, and nothing is ever deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cohortkit.operators.joins import LookupTable
from cohortkit.runtime import run_concurrently, new_shared_folder
from cohortkit.sources.folder import Folder

log = logging.getLogger(__name__)

_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}(\.json)?")


def _new_version_name(number: int) -> str:
    return f"v{number:010d}-{uuid.uuid4().hex[:8]}"


def _list_versions_desc(folder: Folder) -> list[tuple[int, str]]:
    matches = map(_VERSION_NAME_PATTERN.fullmatch, reversed(folder.names()))
    return [(int(match[1]), match[0]) for match in matches if match]


class Version(NamedTuple):
    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory containing numbered versions of a Parquet table."""

    folder: Folder

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        last_number = None
        for number, name in _list_versions_desc(self.folder):
            if number != last_number and (self.folder / name).holds("_SUCCESS"):
                last_number = number
                yield Version(number, (self.folder / name).path)

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def after(self, since: Version | None) -> list[Version]:
        """Return the committed versions newer than ``since`` (all if it is None), newest first."""
        return list(
            takewhile(
                lambda version: since is None or version.number > since.number,
                self.versions(),
            )
        )

    def write(self, df: DataFrame, number: int) -> DataFrame:
        """Write ``df`` as the given version and return a DataFrame backed by the written files."""
        path = (self.folder / _new_version_name(number)).path
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        return self.folder.spark.read.schema(df.schema).parquet(path)


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    ``merge`` must reduce its input to one row per non-null ``key`` and preserve the columns. It must be
    associative, like sum, min or last-write-wins. Changes are written as deltas and merged on
    read; after ``max_pending`` upserts they are compacted into a snapshot.
    """

    def __init__(
        self,
        folder: Folder,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
        max_pending: int = 16,
    ):
        self._folder = folder
        self._key = key
        self._merge = merge
        self._max_pending = max_pending
        self._changes = VersionedFolder(folder / "changes")
        self._snapshots = VersionedFolder(folder / "snapshots")

    def version(self) -> int:
        """Return the version of the last committed upsert, or -1 if there is none."""
        latest = self._changes.latest()
        return latest.number if latest else -1

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` idempotently. Versions must increase; an already applied version is skipped."""
        if version <= self.version():
            return
        self._changes.write(self._merge(df), version)
        if len(self._parts()) > self._max_pending:
            self._snapshots.write(self.read(), version)

    def read(self) -> DataFrame:
        """Return the current row for each key. If few keys have changed, unchanged rows are not shuffled."""
        paths = [version.path for version in self._parts()]
        if not paths:
            raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")
        base = self._folder.spark.read.parquet(paths.pop())
        if not paths:
            return base
        deltas = self._folder.spark.read.schema(base.schema).parquet(*paths)
        changed_keys = LookupTable.of(deltas.select(self._key), [self._key])
        if not changed_keys.is_small:
            return self._merge(base.union(deltas))
        matched, unmatched = (
            base.join(broadcast(changed_keys.table), self._key, how)
            for how in ("semi", "anti")
        )
        return self._merge(deltas.unionByName(matched)).unionByName(unmatched)

    def _parts(self) -> list[Version]:
        """Return the uncompacted deltas, newest first, followed by the latest snapshot if there is one."""
        snapshot = self._snapshots.latest()
        return self._changes.after(snapshot) + ([snapshot] if snapshot else [])


@dataclass(frozen=True)
class Workspace:
    """The output directory of one job."""

    folder: Folder

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> Workspace:
        """Open the workspace in ``output_dir``, or a new one in the shared checkpoint directory."""
        folder = (
            Folder(spark, str(output_dir))
            if output_dir
            else new_shared_folder(spark, "output")
        )
        log.info("output goes to %s", folder.path)
        return cls(folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return (self.folder / name).path

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table's next version and return a DataFrame backed by the written files."""
        table = VersionedFolder(self.folder / name)
        latest = table.latest()
        return table.write(df, latest.number + 1 if latest else 0)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        write_tasks = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.folder.spark, *write_tasks)))

    def table(self, name: str) -> DataFrame:
        """Read the latest committed version of a published table."""
        latest = VersionedFolder(self.folder / name).latest()
        if latest is None:
            raise FileNotFoundError(f"no table has been published to {self.path(name)}")
        return self.folder.spark.read.parquet(latest.path)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table published by a previous run, or build and publish it if there is none."""
        if VersionedFolder(self.folder / name).latest():
            log.info("resuming with stored table %s", name)
            return self.table(name)
        return self.publish(name, build())

    def save_model(self, name: str, params: dict[str, Any]) -> None:
        """Save fitted parameters as the model's next version, in JSON."""
        folder = self.folder / name
        versions = _list_versions_desc(folder)
        next_number = versions[0][0] + 1 if versions else 0
        folder.write_text(f"{_new_version_name(next_number)}.json", json.dumps(params))

    def load_model(self, name: str) -> dict[str, Any] | None:
        """Load the latest version of a model, or return None if none was saved."""
        folder = self.folder / name
        versions = _list_versions_desc(folder)
        return json.loads(folder.read_text(versions[0][1])) if versions else None

    def frozen_model(
        self, name: str, fit: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Return the model saved by a previous run, or fit and save it if there is none."""
        if self.load_model(name) is None:
            self.save_model(name, fit())
        return self.load_model(name)
