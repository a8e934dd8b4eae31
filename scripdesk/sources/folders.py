"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import substring_index


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to this directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._make_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str = "") -> str:
        """Return an entry's full path, for use with Spark's readers and writers."""
        return f"{self.location}/{name}"

    def entry_of_row(self) -> Column:
        """Return a column naming the direct child of this directory that contains each row's source file."""
        depth = (
            self._system.makeQualified(self._hadoop_path("entry")).toString().count("/")
        )
        return substring_index(
            substring_index("_metadata.file_path", "/", depth + 1), "/", -1
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._hadoop_path(name))

    def names(self) -> list[str]:
        """List all entry names in sorted order."""
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path())
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None`` if nothing matches."""
        statuses = self._system.globStatus(self._hadoop_path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._hadoop_path(name))
        try:
            return (
                getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
                .readFullyToByteArray(stream)
                .decode()
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists or the rename fails."""
        self._system.mkdirs(self._hadoop_path(new_name).getParent())
        if self.exists(new_name) or not self._system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def _hadoop_path(self, name: str = ""):
        return self._make_path(self.path(name))
