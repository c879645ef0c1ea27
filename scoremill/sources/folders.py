"""A thin Hadoop FileSystem wrapper for the file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder, which need not exist yet. All names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> str:
        """Create the folder if it does not exist, and return its fully qualified URI."""
        self._files.mkdirs(self._at(""))
        return self._files.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        return [
            self._relative(status, pattern)
            for status in self._files.globStatus(self._at(pattern)) or []
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last result of :meth:`matching`, or None, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._at(pattern))
        return (
            self._relative(statuses[len(statuses) - 1], pattern) if statuses else None
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        with closing(self._files.create(self._at(name))) as stream:
            stream.write(content)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)

    def rename_if_free(self, subfolder: str, new_name: str) -> bool:
        """Rename a subfolder, or leave it in place and return False if the destination already exists."""
        renamed = not self.exists(new_name) and self._files.rename(
            self._at(subfolder), self._at(new_name)
        )
        if not self.exists(new_name):
            raise OSError(f"cannot rename {subfolder} in {self.path}")
        # If the destination was created concurrently, the rename still succeeds but moves the subfolder inside it.
        if renamed and self.exists(f"{new_name}/{subfolder}"):
            if not self._files.rename(
                self._at(f"{new_name}/{subfolder}"), self._at(subfolder)
            ):
                raise OSError(
                    f"cannot move {subfolder} back out of {new_name} in {self.path}"
                )
            return False
        return renamed

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @staticmethod
    def _relative(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
