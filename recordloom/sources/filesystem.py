"""Small-file operations on any file system Spark supports (HDFS, object stores, local disks)."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for the files inside."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def create_until_exit(self) -> Callable[[], None]:
        """Create the folder, which must not exist, and mark it for deletion at application exit.

        Returns a callback that deletes it early. Only folders created this way can be deleted.
        """
        folder = self._hadoop_path(self.path)
        if self._files.exists(folder):
            raise FileExistsError(self.path)
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)

        def cleanup() -> None:
            self._files.delete(folder, True)
            self._files.cancelDeleteOnExit(folder)

        return cleanup

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the folder is missing."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the rest from the JVM."""
        statuses = self._matching(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        final_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within this folder without overwriting."""
        src_path = self._child(name)
        dst_path = self._child(new_name)
        if self._files.exists(dst_path) or not self._files.rename(src_path, dst_path):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to another folder without overwriting. No-op if the source is missing."""
        src_path = self._child(name)
        dst_path = target._child(name)
        if not self._files.exists(src_path):
            return
        self._files.mkdirs(dst_path.getParent())
        if self._files.exists(dst_path) or not self._files.rename(src_path, dst_path):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matching(self, pattern: str):
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return statuses or []
