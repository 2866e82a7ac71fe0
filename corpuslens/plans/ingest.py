"""Ingestion and validation of the collector's CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import new_scratch_path
from corpuslens.operators.profiling import is_complete
from corpuslens.sources.csv_records import (
    BAD_VALUE,
    TOO_LONG,
    WRONG_HEADER,
    WRONG_WIDTH,
    select_invalid_records,
    materialize_and_report,
    select_valid_rows,
    infer_columns,
    parse_exports,
)
from corpuslens.sources.exports import list_exports, read_exports
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import POST_SCHEMA, Tables
from corpuslens.sources.word_lists import WordLists

QUARANTINE = "quarantine"


def ingest_exports(
    spark: SparkSession,
    exports_path: str,
    output_path: str,
    schema: str | None = POST_SCHEMA,
) -> Snapshots:
    """Write valid records to a typed table and quarantine invalid ones with a rejection reason."""
    parsed = materialize_and_report(parse_exports(spark, exports_path, schema))
    store = Snapshots(spark, output_path)
    store.publish(
        rows=select_valid_rows(parsed), quarantine=select_invalid_records(parsed)
    )
    return store


def as_posts(df: DataFrame) -> DataFrame:
    """Require a ``tweet`` column, and add its hash as ``tweet_id`` if there is no id column."""
    if "tweet" not in df.columns:
        raise ValueError("the exports have no column named tweet")
    return (
        df
        if "tweet_id" in df.columns
        else df.withColumn("tweet_id", F.xxhash64("tweet"))
    )


def create_collection(
    exports_path: str,
    word_lists: WordLists,
    folder: str,
    schema: str | None = POST_SCHEMA,
) -> Tables:
    """Create a collection in a new ``folder``, with the exports as ``tweets`` and the word lists.

    With ``schema=None`` the schema is inferred. A missing ``collected_at`` column defaults to the
    current timestamp.
    """
    parsed = materialize_and_report(
        parse_exports(word_lists.spark, exports_path, schema)
    )
    posts = as_posts(select_valid_rows(parsed))
    if "collected_at" not in posts.columns:
        posts = posts.withColumn("collected_at", F.current_timestamp())
    output_tables = {
        "tweets": posts,
        QUARANTINE: select_invalid_records(parsed),
        "sentiment_lexicon": word_lists.lexicon,
        "sentiment_modifiers": word_lists.modifiers,
        "stop_words": word_lists.stop_words,
    }
    collection = Tables(word_lists.spark, folder)
    for name, df in output_tables.items():
        df.write.parquet(collection.path(name))
    return collection


def audit_exports(spark: SparkSession, exports_path: str) -> DataFrame:
    """Count the total, invalid (by reason), valid and complete records in each file."""
    parsed = parse_exports(spark, exports_path).select("file_id", "reason", "row.*")
    parsed = parsed.filter(~F.col("reason").eqNullSafe(WRONG_HEADER))
    is_valid = F.col("reason").isNull()
    counts_by_file = parsed.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("reason").isin(WRONG_WIDTH, TOO_LONG)).alias("n_wrong_width"),
        F.count_if(F.col("reason") == BAD_VALUE).alias("n_bad_value"),
        F.count_if(is_valid).alias("n_good"),
        F.count_if(is_valid & is_complete(parsed.drop("reason"))).alias("n_complete"),
    )
    return (
        list_exports(spark, exports_path)
        .join(counts_by_file, "file_id", "left")
        .fillna(0)
    )


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load exports into a typed table, preserving multi-line posts and quarantining bad records."""
    exports_path = Tables(spark, folder).exports_path
    return ingest_exports(
        spark, exports_path, new_scratch_path(spark, "ingested")
    ).read()


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid records with their raw text, rejection reason and offending column."""
    return select_invalid_records(
        parse_exports(spark, Tables(spark, folder).exports_path)
    )


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, invalid and complete records in each export file."""
    return audit_exports(spark, Tables(spark, folder).exports_path)


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the export schema: each column's name and the narrowest type that fits all its values."""
    return infer_columns(read_exports(spark, Tables(spark, folder).exports_path))
