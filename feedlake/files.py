"""File utilities for any file system that Spark can read, such as HDFS or object stores."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A handle to a directory, which need not exist, and the job metadata files in it."""

    def __init__(self, spark: SparkSession, path: str):
        if not str(path).strip():
            raise ValueError("A location must not be empty")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of a child file or directory."""
        return f"{self.path}/{name}" if name else self.path

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toASCIIString()

    def encoded_path(self) -> str:
        """Return the absolute path without scheme or host, percent-encoded as Spark reports it."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().getRawPath()

    def is_file(self) -> bool:
        return self._fs.isFile(self._to_path(self.path))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._to_path(self.child(name)))

    def has(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def hidden(self) -> list[str]:
        """Recursively list paths that Spark's readers skip due to a leading ``_`` or ``.``."""
        hidden_paths, parent_glob = [], ""
        while self.has(f"{parent_glob}*"):
            hidden_paths += self.glob(f"{parent_glob}[_.]*")
            parent_glob += "[!_.]*/"
        return [
            path for path in hidden_paths if not re.search(r"(^|/)_[^/]*=[^/]*$", path)
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child file or directory, failing if the destination already exists."""
        src, dst = (self._to_path(self.child(path)) for path in (name, new_name))
        if self._fs.exists(dst) or not self._fs.rename(src, dst):
            raise OSError(f"Could not rename {self.child(name)} to {new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        final_path = self._to_path(self.child(name))
        temp_path = self._to_path(final_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, final_path):
            raise OSError(f"Could not create {self.child(name)}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._to_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
