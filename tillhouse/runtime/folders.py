"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._system.mkdirs(self._path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        paths = self._paths_of(self._system.listStatus(self._path))
        return sorted(path.rpartition("/")[2] for path in paths)

    def matching(self, pattern: str) -> list[str]:
        """Return the absolute paths under this directory that match the glob ``pattern``."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.absolute())
        return self._paths_of(
            self._system.globStatus(self._new_path(f"{escaped_root}/{pattern}"))
        )

    def move_to(self, target: Folder) -> None:
        """Rename this directory or file within its file system. ``target`` must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.absolute()} to {target.absolute()}")

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._new_path(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _paths_of(self, statuses) -> list[str]:
        """Fetch paths from the JVM in bulk; per-entry Py4J calls take seconds on large listings."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        root = self.absolute()
        return [root + suffix for suffix in f",{listing[1:-1]}".split(f",{root}")[1:]]
