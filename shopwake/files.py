"""Directory utilities for any file system accessible to Spark."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")


class Size(NamedTuple):
    files: int
    bytes: int


class Location:
    """A path bound to the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def has(self, child: str) -> bool:
        return self._file_system.exists(self._path.suffix(f"/{child}"))

    def children(self) -> list[str]:
        """List entry names, or ``[]`` if the directory is missing. Fetched in bulk to avoid a JVM call per entry."""
        if not self.exists():
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._path)
        )
        listing = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def rename_child(self, name: str, new_name: str) -> None:
        """Rename an entry. Both names are relative to this directory and may include subdirectories."""
        target = self._path.suffix(f"/{new_name}")
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._path.suffix(f"/{name}"), target):
            raise OSError(
                f"Could not rename {name} to {new_name} in {self._path.toString()}."
            )

    def size(self) -> Size:
        """Return the recursive file count and total bytes for this path, or zeros if it does not exist."""
        if not self.exists():
            return Size(0, 0)
        summary = self._file_system.getContentSummary(self._path)
        return Size(summary.getFileCount(), summary.getLength())

    def size_of_first(self, max_files: int) -> Size:
        """Like :meth:`size`, but stop listing after ``max_files`` files."""
        total = Size(0, 0)
        listing = self._file_system.listFiles(self._path, True)
        while total.files < max_files and listing.hasNext():
            total = Size(total.files + 1, total.bytes + listing.next().getLen())
        return total


class ManagedDirectory(Location):
    """A new directory written by ``create_fn`` during this run. The library only ever deletes these directories."""

    def __init__(
        self, spark: SparkSession, path: str, create_fn: Callable[[str], None]
    ):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        create_fn(path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)
