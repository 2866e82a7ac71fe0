"""Incremental updates of the ten-topic model from a stream of posts.

Uses streaming variational Bayes (Broderick et al., 2013): the posterior from earlier batches is
the prior for the next, so old posts are never reread. Feature hashing keeps the model's shape
fixed as the vocabulary grows, and TF-IDF weights use the cumulative document frequencies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.execution import cached, new_scratch_path, ensure_min_partitions
from corpuslens.operators.features import (
    NUM_HASH_BUCKETS,
    fit_idf,
    hashed_tf,
    summarize_buckets,
)
from corpuslens.operators.ordering import top_rows
from corpuslens.operators.splits import SEED
from corpuslens.operators.terms import term_counts
from corpuslens.operators.topic_updates import (
    compute_expected_counts,
    init_random_topics,
    to_sparse_documents,
)
from corpuslens.operators.topics import FEATURES_PER_TOPIC, NUM_ITERATIONS, NUM_TOPICS
from corpuslens.plans.corpus import filter_english_posts, with_terms
from corpuslens.reporting import log_metrics
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists
from corpuslens.streaming.runner import post_stream, get_result_store, start

# Each snapshot stores its batch's term counts. At this interval, a snapshot stores cumulative
# totals instead, which bounds the number of snapshots a read has to scan.
BATCHES_PER_TERM_TOTAL = 16

_MODEL_SCHEMA = (
    "bucket int, df bigint, counts array<double>, n_rows bigint, n_batches int"
)
_TERMS_SCHEMA = "term string, n bigint"
_PRIOR = 1 / NUM_TOPICS


@dataclass(frozen=True)
class TopicState:
    """Model state carried between batches: topic-by-bucket weights and document counts."""

    counts: np.ndarray
    df: np.ndarray
    n_rows: int = 0
    n_batches: int = 0

    @classmethod
    def from_frame(cls, state_df: DataFrame) -> "TopicState":
        """Load a state saved as one row per bucket. An empty DataFrame gives the initial state."""
        table = state_df.toArrow().sort_by("bucket")
        if table.num_rows == 0:
            return cls(
                np.zeros((NUM_TOPICS, NUM_HASH_BUCKETS)),
                np.zeros(NUM_HASH_BUCKETS, dtype=np.int64),
            )
        counts = (
            table["counts"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(NUM_HASH_BUCKETS, NUM_TOPICS)
            .T
        )
        totals = (table[name][0].as_py() for name in ("n_rows", "n_batches"))
        return cls(counts, table["df"].to_numpy(), *totals)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        offsets = np.arange(NUM_HASH_BUCKETS + 1, dtype=np.int32)
        columns = {
            "bucket": offsets[:-1],
            "df": self.df,
            "counts": pa.ListArray.from_arrays(
                offsets * NUM_TOPICS, self.counts.T.ravel()
            ),
        }
        totals = {
            "n_rows": F.lit(self.n_rows).cast("bigint"),
            "n_batches": F.lit(self.n_batches),
        }
        return spark.createDataFrame(pa.table(columns)).withColumns(totals)

    def updated(
        self, tf_vectors: DataFrame, retention: float, passes: int
    ) -> "TopicState":
        """Return the state after a batch of ``tf`` vectors, scaling old weights by ``retention``."""
        idf_model = fit_idf(tf_vectors)
        doc_freq = self.df + idf_model.docFreq
        n_rows = self.n_rows + idf_model.numDocs
        idf = Vectors.dense(np.log((n_rows + 1) / (doc_freq + 1)))
        idf_scaler = ElementwiseProduct(
            scalingVec=idf, inputCol="tf", outputCol="features"
        )

        # Random initial noise breaks symmetry, so topics with little data so far can specialise.
        topics = self.counts + init_random_topics(
            NUM_TOPICS, NUM_HASH_BUCKETS, SEED + self.n_batches
        )
        with cached(to_sparse_documents(idf_scaler.transform(tf_vectors))) as documents:
            for _ in range(passes):
                counts = retention * self.counts + compute_expected_counts(
                    documents, topics
                )
                topics = _PRIOR + counts
        return TopicState(counts, doc_freq, n_rows, self.n_batches + 1)


def start_topic_updates(
    posts: DataFrame,
    words: WordLists,
    output: str,
    interval: str | None = None,
    retention: float = 1.0,
    passes: int = NUM_ITERATIONS,
) -> StreamingQuery:
    """Start a query that trains the model for ``passes`` iterations on each batch and saves it.

    A ``retention`` below 1 exponentially decays the weight of earlier batches.
    """
    store = get_result_store(words.spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.get(batch_id):
            return
        corpus = with_terms(
            filter_english_posts(ensure_min_partitions(batch_df), words), words
        ).select("terms")
        with cached(hashed_tf(corpus)) as tf_vectors:
            if tf_vectors.count() == 0:
                return
            state = TopicState.from_frame(
                store.read_latest(_MODEL_SCHEMA, before=batch_id)
            )
            terms = term_counts(tf_vectors)
            if state.n_batches % BATCHES_PER_TERM_TOTAL == 0:
                terms = _sum_term_counts(terms.unionByName(_read_term_counts(store)))
            state = state.updated(tf_vectors, retention, passes)
            store.publish(batch_id, rows=state.to_frame(words.spark), terms=terms)
        log_metrics("topic model", {"batches": state.n_batches, "rows": state.n_rows})

    return start(posts, output, process_batch, interval)


def read_topics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest topics as ``(topic, rank, bucket, term, weight, n_rows, n_batches)``."""
    store = get_result_store(spark, output)
    smoothed = F.col("count") + _PRIOR
    top_buckets = (
        store.read_latest(_MODEL_SCHEMA)
        .select(
            "bucket",
            "n_rows",
            "n_batches",
            F.posexplode("counts").alias("topic", "count"),
        )
        .withColumn(
            "weight", smoothed / F.sum(smoothed).over(Window.partitionBy("topic"))
        )
        .transform(
            top_rows, [F.desc("weight"), "bucket"], FEATURES_PER_TOPIC, by=["topic"]
        )
    )
    terms = _sum_term_counts(_read_term_counts(store))
    bucket_terms = summarize_buckets(terms).select(
        "bucket", F.col("top_term").alias("term")
    )
    topic_terms = top_buckets.join(bucket_terms, "bucket", "left")
    return topic_terms.select(
        "topic", "rank", "bucket", "term", "weight", "n_rows", "n_batches"
    )


def stream_topic_update(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posts through a ten-topic model that is updated and saved after each batch."""
    tables = Tables(spark, folder)
    output = new_scratch_path(spark, "live-topics")
    posts = post_stream(spark, tables.path("tweets"))
    start_topic_updates(posts, tables, output).awaitTermination()
    return read_topics(spark, output)


def _read_term_counts(store: Snapshots) -> DataFrame:
    """Read the latest cumulative term totals and the counts of all subsequent batches."""
    snapshots = list(store.newest_first())
    batches_since_total = (len(snapshots) - 1) % BATCHES_PER_TERM_TOTAL
    return store.read_from(snapshots[: batches_since_total + 1], _TERMS_SCHEMA, "terms")


def _sum_term_counts(terms: DataFrame) -> DataFrame:
    return terms.groupBy("term").agg(F.sum("n").alias("n"))
