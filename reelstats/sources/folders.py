"""Folders in whatever file system a path is in, through Spark's own access to it."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _located(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """The paths right below ``path``; none if it does not exist."""
    p, fs = _located(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(p)] if fs.exists(p) else []


class OwnFolders:
    """Folders that this process has written, the only ones it may remove again."""

    def __init__(self) -> None:
        self._written: dict[str, list[str]] = {}

    def add(self, group: str, path: str) -> None:
        self._written.setdefault(group, []).append(path)

    def discard(self, spark: SparkSession, group: str, keep_newest: bool = False) -> None:
        """Remove the folders written in ``group``, all or all but the newest."""
        written = self._written.pop(group, [])
        if keep_newest and written:
            self.add(group, written.pop())
        for path in written:
            p, fs = _located(spark, path)
            fs.delete(p, True)


OWN = OwnFolders()
