"""Read the raw text of CSV exports from files or an archive table.

Both sources yield *pieces*, ``(file_id, has_header, is_too_long, content)``: chunks containing
either complete records or part of a single oversized record. A small file is one piece. A large
file is split into many, so that no task has to read it all or hold it in memory.
"""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.operators.joins import broadcast_if_small
from corpuslens.sources.files import escape_glob
from corpuslens.sources.large_files import pieces_from_lines
from corpuslens.sources.tables import SCHEMAS

MAX_WHOLE_FILE_BYTES = 32 << 20


def is_archive(path: str) -> bool:
    """Return whether ``path`` is a Parquet table with one row per file, rather than CSV files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory, glob or archive table as pieces.

    ``file_id`` is the numeric file id for an archive, and the file URI otherwise.
    """
    if is_archive(path):
        return archive_to_pieces(
            spark.read.schema(SCHEMAS["tweet_exports"]).parquet(str(path))
        )
    return read_file_pieces(spark, [str(path)])


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List every ``file_id`` at ``path``, including empty files, without reading file contents."""
    if is_archive(path):
        return read_exports(spark, path).select("file_id")
    uris = pa.array(spark.read.text(str(path)).inputFiles(), pa.string())
    return spark.createDataFrame(pa.table({"uri": uris})).select(
        _normalize_file_uri("uri")
    )


def read_selected_exports(
    spark: SparkSession, path: str, selected_files: DataFrame
) -> DataFrame:
    """Read pieces only for ``selected_files``, a non-empty subset of ``list_exports`` rows."""
    file_ids = selected_files.select("file_id")
    if not is_archive(path):
        # Safe to collect: the driver already holds the full file listing to plan a directory scan.
        return read_file_pieces(
            spark, [escape_glob(unquote(row.file_id)) for row in file_ids.collect()]
        )
    in_range = F.col("file_id").between(
        *file_ids.agg(F.min("file_id"), F.max("file_id")).first()
    )
    pieces = read_exports(spark, path).filter(in_range)
    return pieces.join(broadcast_if_small(file_ids), "file_id", "left_semi")


def archive_to_pieces(archive: DataFrame) -> DataFrame:
    """Convert a ``(file_id, content)`` table to one piece per file."""
    flags = (F.lit(True).alias("has_header"), F.lit(False).alias("is_too_long"))
    return archive.select("file_id", *flags, "content")


def read_file_pieces(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the CSV files matching the given paths or globs as pieces."""
    file_id = _normalize_file_uri("_metadata.file_path")
    is_large = F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES

    whole_files = spark.read.text(list(paths), wholetext=True)
    pieces = archive_to_pieces(
        whole_files.filter(~is_large).select(file_id, F.col("value").alias("content"))
    )

    lines = spark.read.text(list(paths), lineSep="\n").filter(is_large)
    return (
        pieces
        if lines.isEmpty()
        else pieces.unionByName(pieces_from_lines(lines, file_id))
    )


def _normalize_file_uri(uri: str) -> Column:
    """Normalize ``file:///a`` to ``file:/a``, since Spark uses both forms."""
    return F.regexp_replace(uri, r"^(\w+):///", "$1:/").alias("file_id")
