"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def parent(self) -> Folder:
        """Return the parent directory."""
        return Folder(
            self.spark,
            self._file_system.makeQualified(self._root).getParent().toString(),
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._root)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._root).toUri().toASCIIString()

    def is_mounted(self) -> bool:
        """Return whether the directory is on a local or mounted file system, rather than HDFS or an object store."""
        return self._file_system.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._root)

    def contains(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._file_system.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._root)
        )

    def mark(self, name: str) -> None:
        """Write a marker file at the given relative path. It is empty, so it cannot be partially written."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file at the given relative path."""
        with closing(
            self._file_system.create(self._hadoop_path(self._root, name), True)
        ) as file:
            file.write(content)


class TemporaryFolder(Folder):
    """A uniquely named temporary directory. Deletion is limited to the directory that this instance created."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a file from this directory to ``target``."""
        if not self._file_system.rename(
            self._hadoop_path(self._root, name), self._hadoop_path(target._root, name)
        ):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._root, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._root)
