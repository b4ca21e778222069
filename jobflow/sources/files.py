"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local or shared storage, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it on exit."""
        folder = self._new_path(self._path, f"temporary-{uuid4().hex}")
        self._system.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._system.delete(folder, True)

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last file by name that matches the glob, or ``None``. For small files only."""
        matches = self._system.globStatus(self._new_path(self._path, pattern))
        if not matches:
            return None
        stream = self._system.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small file in this folder without overwriting an existing one."""
        temp_path = self._new_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has published {target_path.toString()}"
            )
