"""Versioned snapshots that atomically replace or append to earlier results."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from corpuslens.reporting import log
from corpuslens.sources.files import FileSystem

ROWS = "rows"

_MARKER = ".published"
_MARKER_PATTERN = re.compile(rf"(v(\d+)-[0-9a-f]+){re.escape(_MARKER)}")


class Snapshot(NamedTuple):
    version: int
    folder: str


class Snapshots:
    """A single-writer store of versioned snapshot folders under one path.

    Each write goes to a new folder and is committed by creating a marker file next to it, so a
    single listing finds all versions. If a job fails mid-write, readers still see the previous
    version and the job can safely be rerun.
    Nothing is renamed or deleted, which suits object stores and concurrent readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)

    def newest_first(self) -> Iterator[Snapshot]:
        """Iterate over published snapshots, newest first, deduplicated by version."""
        return self._published("v")

    def get(self, version: int) -> Snapshot | None:
        """Look up one version without iterating over the many that a stream accumulates."""
        return next(self._published(_version_prefix(version)), None)

    def latest(self, before: int | None = None) -> Snapshot | None:
        """Return the latest snapshot, optionally restricted to versions below ``before``."""
        if before is None:
            return next(self.newest_first(), None)
        older = (
            snapshot for snapshot in self.newest_first() if snapshot.version < before
        )
        return self.get(before - 1) or next(older, None)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"nothing has been published under {self.path}")
        return snapshot

    def holds(self, snapshot: Snapshot, table_name: str) -> bool:
        return self._files.exists(f"{snapshot.folder}/{table_name}")

    @contextmanager
    def publishing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new folder and publish it on success, by default as the next version."""
        if version is None:
            previous = self.latest()
            version = 0 if previous is None else previous.version + 1
        folder = f"{self.path}/{_version_prefix(version)}{uuid.uuid4().hex[:12]}"
        yield folder
        self._files.create(folder + _MARKER)
        log.info("published %s", folder)

    def publish(self, version: int | None = None, **tables: DataFrame) -> None:
        """Write the given tables atomically as one snapshot."""
        with self.publishing(version) as folder:
            for table_name, df in tables.items():
                df.write.parquet(f"{folder}/{table_name}")

    def read(self, table_name: str = ROWS) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.spark.read.parquet(f"{self.current().folder}/{table_name}")

    def read_latest(
        self, schema: str, before: int | None = None, table_name: str = ROWS
    ) -> DataFrame:
        """Read a table from ``latest(before)``; the result is empty if there is no snapshot."""
        snapshot = self.latest(before)
        return self.read_from(
            [] if snapshot is None else [snapshot], schema, table_name
        )

    def read_all(self, schema: str, table_name: str = ROWS) -> DataFrame:
        """Read a table across all snapshots, for append-only results."""
        return self.read_from(list(self.newest_first()), schema, table_name)

    def read_from(
        self, snapshots: list[Snapshot], schema: str, table_name: str = ROWS
    ) -> DataFrame:
        """Read the union of a table across ``snapshots``; the result is empty if there are none."""
        if not snapshots:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{s.folder}/{table_name}" for s in snapshots)
        )

    def _published(self, prefix: str) -> Iterator[Snapshot]:
        markers = filter(
            None, map(_MARKER_PATTERN.fullmatch, self._files.names(self.path, prefix))
        )
        published = sorted(
            Snapshot(int(match[2]), f"{self.path}/{match[1]}") for match in markers
        )
        return reversed({snapshot.version: snapshot for snapshot in published}.values())


def _version_prefix(version: int) -> str:
    return f"v{version:08d}-"
