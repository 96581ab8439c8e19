"""Path operations on any Hadoop-compatible file system: HDFS, an object store or local disk."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, file_system, path):
        self._file_system = file_system
        self._path = path

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> Location:
        """Resolve a path or URI to a fully qualified location."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(file_system, file_system.makeQualified(hadoop_path))

    def __truediv__(self, name: str) -> Location:
        return Location(self._file_system, self._path.suffix(f"/{name}"))

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self._file_system.listStatus(self._path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def names_like(self, pattern: str) -> list[str]:
        """Return the sorted names of the immediate children that match a glob pattern."""
        statuses = self._file_system.globStatus(self._path.suffix(f"/{pattern}")) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def remove(self) -> None:
        """Delete the directory recursively. Intended for directories created by this run."""
        self._file_system.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
