"""Streaming sources and helpers for queries that publish micro-batches as snapshots."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from corpuslens.sources.exports import archive_to_pieces, read_file_pieces, is_archive
from corpuslens.sources.files import FileSystem, escape_glob
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import POST_SCHEMA, SCHEMAS

FILES_PER_BATCH = 1000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Spark's file source rereads the entire batch for each path that contains any of * ? [ ] { } \.
_GLOB_IN_URI = ("*", "%3F", "%5B", "%5D", "%7B", "%7D", "%5C")


def post_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream posts from a Parquet file or from files arriving in a folder."""
    return _parquet_stream(spark, path, POST_SCHEMA, files_per_batch)


def export_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV files arriving in a folder or an archive table; see ``read_batch_pieces``."""
    if is_archive(path):
        return _parquet_stream(spark, path, SCHEMAS["tweet_exports"], files_per_batch)
    reader = _file_reader(spark, _FILE_LISTING_SCHEMA, files_per_batch)
    return reader.format("binaryFile").load(str(path)).select("path")


def read_batch_pieces(batch_df: DataFrame) -> DataFrame | None:
    """Read the CSV pieces of an ``export_stream`` batch, or return None if it has no files.

    A folder stream contains only paths, at most ``files_per_batch`` per batch, so that large
    files can be read in parallel here. Spark can list a file twice; see ``_GLOB_IN_URI``.
    """
    if "content" in batch_df.columns:
        return archive_to_pieces(batch_df)
    paths = sorted({escape_glob(row.path) for row in batch_df.collect()})
    return read_file_pieces(batch_df.sparkSession, paths) if paths else None


def get_result_store(spark: SparkSession, output: str) -> Snapshots:
    """Return the job's snapshot store under ``output``, versioned by batch ID."""
    return Snapshots(spark, f"{output}/results")


def start(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. A restart may replay the last batch unchanged."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.option("checkpointLocation", f"{output}/progress")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def _file_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def _parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    source = str(path)
    if FileSystem(spark, source).is_file(source):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        parent, slash, name = escape_glob(source).rpartition("/")
        source = f"{parent}{slash}{{{name}}}"
    stream = _file_reader(spark, schema, files_per_batch).parquet(source)

    uri = F.col("_metadata.file_path")
    has_glob = reduce(or_, map(uri.contains, _GLOB_IN_URI))
    error_message = F.concat(
        F.lit("cannot stream a file with a glob character in its path: "), uri
    )
    return stream.filter(F.when(has_glob, F.raise_error(error_message)).otherwise(True))
