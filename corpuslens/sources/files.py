"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._apache = sc._jvm.org.apache
        self._as_path = self._apache.hadoop.fs.Path
        self._hadoop = self._as_path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._as_path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._as_path(path))

    def names(self, folder: str, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``; empty if the folder is missing."""
        statuses = self._hadoop.globStatus(
            self._as_path(escape_glob(f"{folder}/{prefix}") + "*")
        )
        if not statuses:
            return []
        # Fetch all paths as one "{path,path}" string to avoid JVM round trips for each entry.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._apache.commons.lang3.ArrayUtils.toString(paths)
        parent = paths[0].getParent().toString().rstrip("/")
        return f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]

    def create(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._hadoop.create(self._as_path(path), False).close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
