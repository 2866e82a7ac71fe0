"""Streaming aggregations: hourly sentiment, daily word clouds and daily classifier agreement.

Each micro-batch is labelled and aggregated as a static DataFrame, so word lists of any size work.
Its counts are added to the previous snapshot and published under the batch ID, which makes
replays idempotent.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.execution import cached, new_scratch_path, ensure_min_partitions
from corpuslens.functions.columns import utc_day
from corpuslens.operators.evaluation import (
    CONFUSION_COLUMNS,
    confusion_counts,
    with_metrics,
)
from corpuslens.operators.profiling import class_distribution
from corpuslens.operators.terms import WORD_CLOUD_TERMS, term_counts, top_terms
from corpuslens.plans.corpus import (
    filter_english_posts,
    labelled_posts,
    with_sentiment,
    with_terms,
)
from corpuslens.plans.scoring import SentimentModel, train_model
from corpuslens.sources.csv_records import read_csv
from corpuslens.sources.snapshots import ROWS, Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists
from corpuslens.streaming.runner import post_stream, get_result_store, start

_HOURLY_SCHEMA = "hour_start timestamp, sentiment int, n_rows bigint"
_DAILY_TERMS_SCHEMA = "day date, rank int, term string, n bigint, size double"
_TERM_TOTALS_SCHEMA = "day date, term string, n bigint"
_DAYS_SCHEMA = "day date, version bigint"
_AGREEMENT_SCHEMA = "day date, tp bigint, fp bigint, fn bigint, tn bigint"


def start_hourly_sentiment(
    posts: DataFrame, words: WordLists, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts English posts by UTC hour and three-class sentiment."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        scored = with_sentiment(filter_english_posts(batch_df, words), words)
        hourly = scored.withColumn(
            "hour_start", F.window("created_at", "1 hour")["start"]
        )
        return class_distribution(hourly, "sentiment", ["hour_start"])

    return _start_running_totals(
        posts, aggregate_batch, _HOURLY_SCHEMA, ["n_rows"], output, interval
    )


def read_hourly_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts published by ``start_hourly_sentiment``."""
    return get_result_store(spark, output).read_latest(_HOURLY_SCHEMA)


def start_daily_terms(
    posts: DataFrame,
    words: WordLists,
    output: str,
    interval: str | None = None,
    n: int = WORD_CLOUD_TERMS,
) -> StreamingQuery:
    """Start a query that maintains the exact top ``n`` terms in English posts per UTC day.

    Each batch recomputes term totals and ranks only for the days it contains. Its snapshot
    includes an index that maps every day to the version storing that day's totals.
    """
    store = get_result_store(words.spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.get(batch_id):
            return
        dated_posts = filter_english_posts(
            ensure_min_partitions(batch_df), words
        ).withColumn("day", utc_day("created_at"))
        with cached(
            term_counts(with_terms(dated_posts, words), by=["day"])
        ) as batch_counts:
            _add_daily_terms(store, batch_id, batch_counts, n)

    return start(posts, output, process_batch, interval)


def read_daily_terms(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest word clouds published by ``start_daily_terms``."""
    return get_result_store(spark, output).read_latest(_DAILY_TERMS_SCHEMA)


def start_classifier_monitor(
    posts: DataFrame,
    words: WordLists,
    output: str,
    model_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that tracks a saved model's daily confusion matrix against lexicon labels.

    The first run copies the model into ``output``. Restarts load that copy, so retraining
    cannot mix predictions from two models in the same counts.
    """
    spark = words.spark
    pinned_model_path = _model_copy_path(output)
    if Snapshots(spark, pinned_model_path).latest() is None:
        SentimentModel.load(spark, model_path).save(spark, pinned_model_path)
    model = SentimentModel.load(spark, pinned_model_path)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        scored = model.score(labelled_posts(batch_df, words))
        return confusion_counts(
            scored.withColumn("day", utc_day("created_at")), ["day"]
        )

    return _start_running_totals(
        posts, aggregate_batch, _AGREEMENT_SCHEMA, CONFUSION_COLUMNS, output, interval
    )


def read_classifier_monitor(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest daily agreement metrics from ``start_classifier_monitor``."""
    return with_metrics(
        get_result_store(spark, output).read_latest(_AGREEMENT_SCHEMA)
    ).select(
        "day",
        sum(map(F.col, CONFUSION_COLUMNS)).alias("n_rows"),
        (F.col("tp") + F.col("fn")).alias("n_label1"),
        *CONFUSION_COLUMNS,
        "accuracy",
    )


def stream_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts into hourly sentiment counts; late posts update their event-time window."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "hourly-sentiment")
    posts = post_stream(spark, tables.path("tweets"))
    start_hourly_sentiment(posts, tables, output).awaitTermination()
    return read_hourly_sentiment(spark, output)


def stream_daily_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts into a word cloud of 500 terms for each day."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "daily-terms")
    posts = post_stream(spark, tables.path("tweets"))
    start_daily_terms(posts, tables, output).awaitTermination()
    return read_daily_terms(spark, output)


def stream_classifier_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the CSV exports, then track the model's daily agreement on the streamed posts."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "classifier-monitor")
    train_model(read_csv(spark, tables.exports_path), tables, _model_copy_path(output))
    posts = post_stream(spark, tables.path("tweets"))
    start_classifier_monitor(
        posts, tables, output, _model_copy_path(output)
    ).awaitTermination()
    return read_classifier_monitor(spark, output)


def _model_copy_path(output: str) -> str:
    return f"{output}/model"


def _start_running_totals(
    posts: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    schema: str,
    count_cols: Sequence[str],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Publish running totals of ``count_cols`` after each batch (a few rows per hour or day)."""
    store = get_result_store(posts.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.get(batch_id):
            return
        combined_counts = aggregate_batch(ensure_min_partitions(batch_df)).unionByName(
            store.read_latest(schema, before=batch_id)
        )
        store.publish(batch_id, rows=_sum_counters(combined_counts, count_cols))

    return start(posts, output, process_batch, interval)


def _add_daily_terms(
    store: Snapshots, batch_id: int, batch_counts: DataFrame, n: int
) -> None:
    affected_days = batch_counts.select("day").distinct()
    is_affected = F.col("day").isin([row.day for row in affected_days.collect()])
    day_index = store.read_latest(_DAYS_SCHEMA, batch_id, "days")
    days_by_version = (
        day_index.filter(is_affected).groupBy("version").agg(F.collect_list("day"))
    )
    previous_totals = (
        store.read_from([store.get(version)], _TERM_TOTALS_SCHEMA, "totals").filter(
            F.col("day").isin(days)
        )
        for version, days in days_by_version.collect()
    )
    totals = _sum_counters(
        reduce(DataFrame.unionByName, previous_totals, batch_counts), ["n"]
    )

    def replace_affected_days(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return (
            existing_df.filter(~is_affected).unionByName(updates_df).hint("rebalance")
        )

    with store.publishing(batch_id) as folder:
        totals.write.partitionBy("day").parquet(f"{folder}/totals")
        totals = store.spark.read.schema(_TERM_TOTALS_SCHEMA).parquet(
            f"{folder}/totals"
        )
        previous_top_terms = store.read_latest(_DAILY_TERMS_SCHEMA, before=batch_id)
        replace_affected_days(
            previous_top_terms, top_terms(totals, n, by=["day"])
        ).write.parquet(f"{folder}/{ROWS}")
        index_updates = affected_days.withColumn(
            "version", F.lit(batch_id).cast("bigint")
        )
        replace_affected_days(day_index, index_updates).write.parquet(f"{folder}/days")


def _sum_counters(counts: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    group_cols = [column for column in counts.columns if column not in count_cols]
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
