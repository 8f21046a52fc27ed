"""Read and write small metadata files on any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory at a Hadoop URI, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def absolute(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path())
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        if self.exists(name):
            raise FileExistsError(f"{self.location}/{name}")
        temp_path = self._path(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.location}/{name}")

    def _path(self, name: str = ""):
        return self._path_type(f"{self.location}/{name}")
