"""Directory and small-file operations on Hadoop-compatible file systems, using Spark's credentials."""

import re
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme other file system clients need."""
        return self._fs.makeQualified(self._path).toString()

    def mounted_path(self) -> Path | None:
        """Return the local path, or None if the directory is not on a mounted file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def count(self, suffix: str) -> int:
        """Count the entries ending in ``suffix``, returning 0 if the directory does not exist."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._path.toString())
        return len(self._fs.globStatus(self._make_path(f"{escaped_path}/*{suffix}")))

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._make_path(self._path, name))

    def create(self, name: str = ".") -> None:
        """Create the directory or a subdirectory if it does not exist."""
        self._fs.mkdirs(self._make_path(self._path, name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        source, target = (
            self._make_path(self._path, path) for path in (name, new_name)
        )
        if self.has(new_name):
            raise FileExistsError(target.toString())
        if not self._fs.rename(source, target):
            raise OSError(f"could not move {source.toString()} to {target.toString()}")

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Write a file atomically via a temporary file. The target must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._make_path(self._path, temp_name), False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()
        self.move(temp_name, name)
