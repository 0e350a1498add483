"""Hadoop FileSystem operations that PySpark does not expose, for any file system that Spark supports."""

import re
import time

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``. ``*`` matches within a single path segment."""
        escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", self.path)
        statuses = (
            self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        self._fs.setTimes(self._at(name), time.time_ns() // 1_000_000, -1)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to ``name``, raising ``FileExistsError`` if the destination exists.

        If two jobs race to publish a directory, the losing rename nests it inside the winner's and is rolled back.
        """
        if self.exists(name):
            raise FileExistsError(self / name)
        self._fs.mkdirs(self._at(name).getParent())
        if not self._fs.rename(self._at(staging_name), self._at(name)):
            raise OSError(f"Cannot publish {self / staging_name} as {self / name}")
        if self.exists(nested_name := f"{name}/{staging_name.rpartition('/')[2]}"):
            self._fs.rename(self._at(nested_name), self._at(staging_name))
            raise FileExistsError(self / name)

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self / name)
