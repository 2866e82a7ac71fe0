"""Streaming sentiment labelling of incoming CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.execution import cached, new_scratch_path
from corpuslens.plans.corpus import POST_VERSION_KEY, labelled_posts
from corpuslens.plans.ingest import QUARANTINE
from corpuslens.sources.csv_records import (
    select_invalid_records,
    select_valid_rows,
    parse_outcome,
    parse_records,
    report_outcomes,
)
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists
from corpuslens.streaming.runner import (
    read_batch_pieces,
    export_stream,
    get_result_store,
    start,
)

_LABELLED_SCHEMA = """
    tweet_id bigint, collected_at timestamp, created_at timestamp,
    polarity double, sentiment int, terms string
"""
_QUARANTINE_SCHEMA = "file_id string, record string, reason string, bad_column string"


def start_labelling(
    exports: DataFrame, words: WordLists, output: str, interval: str | None = None
) -> StreamingQuery:
    """Atomically append each batch's labelled English posts and quarantined records."""
    store = get_result_store(words.spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pieces = read_batch_pieces(batch_df)
        if pieces is None or store.get(batch_id):
            return
        with cached(parse_records(pieces)) as parsed:
            report_outcomes(parsed.groupBy(parse_outcome()).count())
            labelled = labelled_posts(select_valid_rows(parsed), words).select(
                *POST_VERSION_KEY,
                "created_at",
                "polarity",
                F.col("merged").alias("sentiment"),
                F.array_join("terms", " ").alias("terms"),
            )
            rejected = select_invalid_records(parsed).withColumn(
                "file_id", F.col("file_id").cast("string")
            )
            store.publish(batch_id, rows=labelled, quarantine=rejected)

    return start(exports, output, process_batch, interval)


def read_labelled(spark: SparkSession, output: str) -> DataFrame:
    """Read all posts appended by ``start_labelling``."""
    return get_result_store(spark, output).read_all(_LABELLED_SCHEMA)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read all records quarantined by ``start_labelling``."""
    return get_result_store(spark, output).read_all(_QUARANTINE_SCHEMA, QUARANTINE)


def stream_labelled_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream CSV exports into a table of labelled English posts, quarantining invalid records."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "labelled-exports")
    start_labelling(
        export_stream(spark, tables.exports_path), tables, output
    ).awaitTermination()
    return read_labelled(spark, output)
