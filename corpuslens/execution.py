"""Execution utilities for checkpointing, partitioning and concurrent jobs."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Session config entries as (key, default) pairs.
CONCURRENT_JOBS = ("spark.corpuslens.concurrentJobs", "8")
TRAINING_ROWS_PER_PARTITION = ("spark.corpuslens.trainingRowsPerPartition", "20000")

# Maximum rows per training task, as a multiple of TRAINING_ROWS_PER_PARTITION.
_MAX_TASK_GROWTH = 64
# Target in-flight tasks per core, to keep cores busy while some jobs are between stages.
_TASKS_PER_CORE = 3


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when Python exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="corpuslens-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no explicit output path."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss.

    Spark deletes the files once the result is no longer referenced, provided the session was
    started with ``spark.cleaner.referenceTracking.cleanCheckpoints=true``.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated exactly once per row.

    Catalyst inlines a regular column's expression into every filter that references it and pushes
    that filter below repartitioning. Wrapping the expression in a generator prevents both.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan has too few splits to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # With few files, one split per core can still leave cores idle: each file may be one row group.
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism)


def get_training_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for iterative training, independent of cluster size.

    In every iteration, each task shuffles a model-sized gradient regardless of its row count.
    Partition count and size therefore both scale with the square root of ``n_rows``, until
    partitions reach their maximum size.
    """
    base_partitions = n_rows / int(spark.conf.get(*TRAINING_ROWS_PER_PARTITION))
    return math.ceil(
        max(1, math.sqrt(base_partitions), base_partitions / _MAX_TASK_GROWTH)
    )


def repartition_deterministically(df: DataFrame, n_partitions: int) -> DataFrame:
    """Materialize ``df`` with partitioning and row order that depend only on row values.

    MLlib sums floats in row order, so a seed alone does not make training reproducible. Rows are
    shuffled once, by hash. To avoid skew, a row whose duplicates exceed a tenth of an average
    partition is counted first, and its copies are distributed round-robin across partitions.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*df.columns))
    weighted_df = hashed_df.withColumn("_copies", F.lit(1))
    if n_partitions > 1:
        hash_counts_df = hashed_df.groupBy("_hash").agg(F.count("*").alias("_copies"))
        is_hot_key = F.col("_copies") > df.count() / n_partitions / 10
        hot_keys_df = F.broadcast(materialize(hash_counts_df.filter(is_hot_key)))
        if not hot_keys_df.isEmpty():
            deduped_hot_df = hashed_df.join(hot_keys_df, "_hash").dropDuplicates(
                ["_hash"]
            )
            weighted_df = weighted_df.join(
                hot_keys_df, "_hash", "left_anti"
            ).unionByName(deduped_hot_df)

    max_copy_index = F.col("_copies") - 1
    partition_offsets = F.sequence(
        F.lit(0), F.least(max_copy_index, F.lit(n_partitions - 1))
    )
    base_partition_id = F.pmod("_hash", F.lit(n_partitions))
    return materialize(
        weighted_df.withColumn("_hand", F.explode(partition_offsets))
        .repartitionById(n_partitions, (base_partition_id + F.col("_hand")).cast("int"))
        .sortWithinPartitions("_hash")
        .withColumn(
            "_copy", F.explode(F.sequence("_hand", max_copy_index, F.lit(n_partitions)))
        )
        .select(*df.columns)
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    tasks_per_item: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so its Spark jobs run concurrently.

    If set, ``tasks_per_item`` caps concurrency at the level needed to saturate the cores, since
    running more items at once would only use more memory.
    """
    max_workers = int(spark.conf.get(*CONCURRENT_JOBS))
    if tasks_per_item:
        parallelism = spark.sparkContext.defaultParallelism
        max_workers = min(
            max_workers, math.ceil(_TASKS_PER_CORE * parallelism / tasks_per_item)
        )
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
