"""Incremental updates of stored results from new CSV exports, without reprocessing old posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import materialize, new_scratch_path
from corpuslens.operators.features import document_frequencies, hashed_tf, with_idf
from corpuslens.operators.joins import broadcast_if_small
from corpuslens.operators.ordering import top_rows
from corpuslens.operators.profiling import drop_incomplete
from corpuslens.plans.corpus import with_language, with_sentiment, with_terms
from corpuslens.sources.csv_records import (
    materialize_and_report,
    select_valid_rows,
    parse_records,
    read_csv,
)
from corpuslens.sources.exports import list_exports, read_selected_exports
from corpuslens.sources.snapshots import Snapshot, Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists

MAX_PENDING_MERGES = 16


class LatestPosts:
    """A merge-on-read table of each post's latest complete version, with language and sentiment.

    Each merge writes only the incoming versions, so its cost scales with the batch rather than
    the table. Reads apply these deltas to the base snapshot, and they are periodically compacted
    into a new base. Conflict resolution does not depend on arrival order, so merges are idempotent
    and batches can be applied in any order.
    """

    SCHEMA = """
        tweet_id bigint, collected_at timestamp, likes bigint, tweet string,
        lang string, sentiment int
    """

    def __init__(self, word_lists: WordLists, path: str):
        self.words = word_lists
        self.stored = Snapshots(word_lists.spark, path)

    @property
    def exists(self) -> bool:
        return self.stored.latest() is not None

    def merge(self, posts: DataFrame) -> None:
        """Upsert posts by ``tweet_id``. The first merge creates the table."""
        versions = drop_incomplete(posts).select(
            "tweet_id", "collected_at", "likes", "tweet"
        )
        labelled = with_sentiment(
            with_language(_get_latest_versions(versions), self.words), self.words
        )
        updates = labelled.select(*versions.columns, "lang", "sentiment")

        base, deltas = self._layers()
        if not base:
            self.stored.publish(base=updates)
            return
        self.stored.publish(changes=updates)
        if len(deltas) + 1 >= MAX_PENDING_MERGES:
            self.compact()

    def compact(self) -> None:
        """Compact all deltas into a new base snapshot, so that reads are a plain scan again."""
        self.stored.publish(base=self.read())

    def read(self) -> DataFrame:
        """Return the latest version of each post."""
        base, deltas = self._layers()
        base_df = self.stored.read_from(base, self.SCHEMA, "base")
        if not deltas:
            return base_df
        changes_df = self.stored.read_from(deltas, self.SCHEMA, "changes")
        changed_ids = broadcast_if_small(changes_df.select("tweet_id"))
        candidates = base_df.join(changed_ids, "tweet_id", "left_semi").unionByName(
            changes_df
        )
        return base_df.join(changed_ids, "tweet_id", "left_anti").unionByName(
            _get_latest_versions(candidates)
        )

    def _layers(self) -> tuple[list[Snapshot], list[Snapshot]]:
        """Return the latest base snapshot, if any, and the delta snapshots written after it."""
        deltas = []
        for snapshot in self.stored.newest_first():
            if self.stored.holds(snapshot, "base"):
                return [snapshot], deltas
            deltas.append(snapshot)
        return [], deltas


class DocumentFrequencies:
    """Stored document frequencies per hash bucket, with the list of processed files.

    Both are published in one snapshot, so an interrupted or repeated run cannot double-count a file.
    """

    def __init__(self, word_lists: WordLists, path: str):
        self.words = word_lists
        self.stored = Snapshots(word_lists.spark, path)

    @property
    def exists(self) -> bool:
        return self.stored.latest() is not None

    def start(self, posts: DataFrame) -> None:
        """Initialise the store with the counts from ``posts`` and an empty list of processed files."""
        empty_files_df = self.words.spark.range(0).select(F.lit("").alias("file"))
        self.stored.publish(rows=self._count(posts), files=empty_files_df)

    def add_exports(self, exports_path: str) -> None:
        """Update the counts with the valid records from files that have not been processed yet."""
        spark = self.words.spark
        processed_files = self.stored.read("files")
        file_key = F.col("file_id").cast("string")
        available_files = list_exports(spark, exports_path).withColumn("file", file_key)
        # Materialize the file list first, so files arriving mid-run are deferred to the next run.
        new_files = materialize(
            available_files.join(processed_files, "file", "left_anti")
        )
        if new_files.isEmpty():
            return
        raw_exports = read_selected_exports(spark, exports_path, new_files)
        merged = (
            self.stored.read()
            .unionByName(
                self._count(
                    select_valid_rows(
                        materialize_and_report(parse_records(raw_exports))
                    )
                )
            )
            .groupBy("bucket")
            .agg(F.sum("df").alias("df"), F.sum("n_docs").alias("n_docs"))
        )
        self.stored.publish(
            rows=merged, files=processed_files.unionByName(new_files.select("file"))
        )

    def weights(self) -> DataFrame:
        """Return the current ``(bucket, df, n_docs, idf)``; later updates do not affect the result."""
        return with_idf(self.stored.read())

    def _count(self, posts: DataFrame) -> DataFrame:
        return document_frequencies(hashed_tf(with_terms(posts, self.words)))


def labelled_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exports and return each post's latest version, language and sentiment."""
    tables = Tables(spark, folder)
    latest_posts = LatestPosts(tables, new_scratch_path(spark, "latest-posts"))
    latest_posts.merge(tables.read("tweets"))
    latest_posts.merge(read_csv(spark, tables.exports_path))
    return latest_posts.read()


def idf_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bucket's IDF before and after adding the exports to the stored frequencies."""
    tables = Tables(spark, folder)
    frequencies = DocumentFrequencies(
        tables, new_scratch_path(spark, "document-frequencies")
    )
    frequencies.start(tables.posts)
    idf_before = frequencies.weights().select(
        "bucket", F.col("idf").alias("idf_before")
    )
    frequencies.add_exports(tables.exports_path)
    idf_after = frequencies.weights()
    return idf_after.join(idf_before, "bucket").select(
        "bucket", "df", "n_docs", "idf_before", "idf"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each post's latest collected version, breaking ties by likes, then text, descending."""
    newest_first = [F.desc("collected_at"), F.desc("likes"), F.desc("tweet")]
    return top_rows(versions, newest_first, 1, by=["tweet_id"]).drop("rank")
