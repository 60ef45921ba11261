"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folders:
    """Hadoop FileSystem wrapper for listing, renaming and small-file I/O. It never deletes anything."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._at(path))

    def names(self, directory: str = ".") -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._at(directory))
        )

    def sizes(self, path: str = ".") -> dict[str, int | None]:
        """Return sizes in bytes, keyed by path, for a file or a directory's entries. Subdirectories map to None."""
        entries = self._system.listStatus(self._at(path))
        return {
            entry.getPath().toString(): entry.getLen() if entry.isFile() else None
            for entry in entries
        }

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._at(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Raise FileExistsError if `path` exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory. Raise FileExistsError if `dst` exists."""
        if self.exists(dst):
            raise FileExistsError(f"{self.root}/{dst}")
        if not self._system.rename(self._at(src), self._at(dst)):
            raise OSError(f"cannot move {src} to {dst} in {self.root}")

    def _at(self, path: str):
        return self._path(f"{self.root}/{path}")
