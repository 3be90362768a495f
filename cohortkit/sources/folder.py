"""Paths on whichever file system Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory path that may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri_path(self) -> str:
        """Return the absolute, percent-encoded path, as it appears in the URIs of this directory's files."""
        return (
            self.file_system.makeQualified(self.hadoop_path)
            .toUri()
            .getRawPath()
            .rstrip("/")
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory with the given name."""
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )

    def move_to(self, target: Folder) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
