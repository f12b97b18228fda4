"""Utilities for small files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on a Hadoop-compatible file system, with files addressed by relative path."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def below(self, name: str) -> Folder:
        return Folder(self._spark, self.path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._resolve(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name, in sorted order, that matches a glob pattern, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        return [status.getPath().getName() for status in self._glob("*")]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._resolve(name))
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` instead of overwriting the destination."""
        self._fs.mkdirs(self._resolve(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))

    def _glob(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.location)}/{pattern}")
            )
            or []
        )
