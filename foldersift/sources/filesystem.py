"""File system operations that Spark's readers and writers don't provide."""

import os
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class Location:
    """A path on any file system supported by the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system (the ``file`` scheme)."""
        return self._system.getUri().getScheme() == "file"

    def children(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete a folder created by :meth:`make_temporary_folder`. No-op for any other path."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def touch(self) -> None:
        """Create an empty file, unless the path exists."""
        self._system.createNewFile(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_exclusively(self, text: str) -> bool:
        """Atomically create this file with ``text`` if absent, and return whether it was created.

        Exactly one of several concurrent writers succeeds, provided the file system is locally
        mounted or has an atomic rename that never overwrites, as HDFS does.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        if self.is_mounted():
            uris = (
                self._system.makeQualified(path).toUri()
                for path in (temp_path, self._path)
            )
            return _create_via_hard_link(text, *(Path(uri.getPath()) for uri in uris))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists() and self._system.rename(temp_path, self._path):
            return True
        self._system.delete(temp_path, False)
        if not self.exists():
            raise OSError(f"Could not create {self._path.toString()}")
        return False


def _create_via_hard_link(text: str, temp_path: Path, target: Path) -> bool:
    """Create ``target`` atomically with a hard link, which unlike an OS rename never overwrites."""
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    with temp_path.open("x", encoding="utf-8") as stream:
        stream.write(text)
        stream.flush()
        os.fsync(stream.fileno())
    try:
        target.hardlink_to(temp_path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True
