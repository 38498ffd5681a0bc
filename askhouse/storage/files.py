"""Folder listing and small-file I/O for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def absolute_uri(self) -> str:
        """Return the fully qualified URI, which resolves identically in other applications."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last glob match in name order, if any. Fast even with thousands of entries."""
        matches = self._fs.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this folder, failing if it already exists."""
        temp_file = self / f".{uuid4().hex}.draft"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. The target must not exist."""
        if target.exists():
            raise FileExistsError(f"Another writer has created {target.uri}")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on JVM exit. Its parent is left intact."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
