"""Fault injection helpers for testing job recovery."""

from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from corpuslens.sources.snapshots import Snapshots


class Stopped(Exception):
    """Simulated application crash."""


@contextmanager
def stopping(phase: str, path_suffix: str = ""):
    """Crash just ``before`` or ``after`` publishing a fully written snapshot to a matching path."""
    original_publishing = Snapshots.publishing

    @contextmanager
    def publish_with_failure(self, version=None):
        with original_publishing(self, version) as snapshot_dir:
            yield snapshot_dir
            if not self.path.endswith(path_suffix):
                return
            if phase == "before":
                raise Stopped
        raise Stopped

    with mock.patch.object(Snapshots, "publishing", publish_with_failure):
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(sc._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)
