"""File and directory operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's direct children, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch the paths from the JVM as one string; a Py4J call per name would take seconds for a large table.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def make(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source``, failing if ``target`` exists. By default, Hadoop would move into an existing directory."""
        destination = self._path(target)
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"Could not move {source} to {target}")

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if the path already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def create_file(self, directory: str, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = f"{directory}/.{uuid.uuid4().hex}.tmp"
        self.write_text(temp_path, text)
        self.move(temp_path, f"{directory}/{name}")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on directories created by the current job."""
        self._system.delete(self._path(directory), True)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it on exit, even on failure."""
        temp_dir = f"{prefix}{uuid.uuid4().hex}"
        self.make(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)
