"""Latent Dirichlet allocation and summaries of document-topic distributions."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import evaluate_once, materialize
from corpuslens.operators.features import vector_width
from corpuslens.operators.ordering import top_rows
from corpuslens.operators.splits import SEED
from corpuslens.operators.topic_updates import (
    StoredTopics,
    pack_documents,
    to_sparse_documents,
    infer_topic_distribution,
)

# Default training parameters, and the number of features and documents reported per topic.
NUM_TOPICS = 10
NUM_ITERATIONS = 10
FEATURES_PER_TOPIC = 10
DOCUMENTS_PER_TOPIC = 5

# The learning rate at iteration t is (LEARNING_OFFSET + t) ** -LEARNING_DECAY.
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51

# Models up to 4 MB are collected and sent in the task closure; tasks read larger ones from storage.
MAX_INLINE_CELLS = 1 << 19

# With fewer documents, a task spends more time emitting its counts than computing them.
_MIN_DOCUMENTS_PER_TASK = 6_000


@dataclass
class TopicCorpus:
    """A corpus's ``features`` vectors, materialized for reuse across fits."""

    rows: DataFrame
    width: int
    packs: DataFrame = field(init=False)

    def __post_init__(self) -> None:
        self.packs = materialize(pack_documents(to_sparse_documents(self.rows)))

    @classmethod
    def of(cls, df: DataFrame, features: str = "features") -> "TopicCorpus":
        vectors = materialize(df.select(F.col(features).alias("features")))
        n_partitions = max(1, math.ceil(vectors.count() / _MIN_DOCUMENTS_PER_TASK))
        return cls(vectors.coalesce(n_partitions), vector_width(df, features))


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model, stored as topic-feature pseudo-counts."""

    stored: StoredTopics

    @property
    def spark(self) -> SparkSession:
        return self.stored.shards.sparkSession

    @property
    def k(self) -> int:
        return self.stored.k

    @cached_property
    def topics(self) -> np.ndarray:
        """The topic matrix, with one row per topic, collected to the driver on first access."""
        return self.stored.to_numpy()


def iter_training_steps(
    corpus: TopicCorpus, k: int = NUM_TOPICS, seed: int = SEED
) -> Iterator[TopicModel]:
    """Yield the model after each iteration of variational Bayes (Hoffman, Blei and Bach, 2010).

    Each iteration makes one full pass over the corpus, regardless of its size.
    """
    topics = StoredTopics.random(corpus.rows.sparkSession, k, corpus.width, seed)
    for iteration in count(1):
        topics = topics.updated(
            corpus.packs, (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
        )
        yield TopicModel(topics)


def fit_topics(
    corpus: TopicCorpus,
    k: int = NUM_TOPICS,
    iterations: int = NUM_ITERATIONS,
    seed: int = SEED,
) -> TopicModel:
    """Fit ``k`` topics by running ``iter_training_steps`` for a fixed number of iterations."""
    return next(islice(iter_training_steps(corpus, k, seed), iterations - 1, None))


def describe_topics(model: TopicModel, n: int | None = FEATURES_PER_TOPIC) -> DataFrame:
    """Return ``(topic, rank, feature, probability)`` for each topic's top ``n`` features.

    All features are returned if ``n`` is None.
    """
    return model.stored.heaviest(n)


def topic_distribution(
    model: TopicModel, df: DataFrame, features: str = "features"
) -> DataFrame:
    """Add ``mix``: an array of topic probabilities summing to 1, or zeros for an empty vector."""
    if model.k * model.stored.width > MAX_INLINE_CELLS:
        return model.stored.with_mixes(df, features)
    return evaluate_once(df, "mix", infer_topic_distribution(model.topics, features))


def dominant_topic(df: DataFrame) -> DataFrame:
    """Add the most probable ``topic`` and its ``probability``, breaking ties by lowest index.

    Both are null where ``mix`` is all zeros.
    """
    max_probability = F.nullif(F.array_max("mix"), F.lit(0.0))
    topic = (F.array_position("mix", max_probability) - 1).cast("int")
    return df.withColumns({"topic": topic, "probability": max_probability})


def top_documents(
    df: DataFrame,
    k: int,
    key: str,
    detail_cols: Sequence[str],
    n: int = DOCUMENTS_PER_TOPIC,
) -> DataFrame:
    """Return ``(topic, rank, key, *detail_cols, share)`` for each topic's top ``n`` keys by share.

    Rows with the same key are deduplicated by highest share, then by lowest ``detail_cols`` values.
    """
    documents = materialize(
        df.filter(F.array_max("mix") > 0).select(key, *detail_cols, "mix")
    )

    # Shuffle only keys and shares, then broadcast the top k * n rows to join their details back.
    max_shares = documents.groupBy(key).agg(
        F.array(*(F.max(F.col("mix")[t]) for t in range(k))).alias("best")
    )
    shares = max_shares.select(key, F.posexplode("best").alias("topic", "share"))
    top_keys = top_rows(shares, [F.desc("share"), key], n, by=["topic"])
    return (
        documents.join(F.broadcast(top_keys), key)
        .filter(F.get("mix", "topic") == F.col("share"))
        .groupBy("topic", "rank", key, "share")
        .agg(F.min(F.struct(*detail_cols)).alias("first"))
        .select("topic", "rank", key, "first.*", "share")
    )


def mean_topic_shares(
    df: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Return ``(topic, n_rows, mean_share)`` per group, excluding rows with an all-zero ``mix``."""
    weight = F.lit(1.0) if weight is None else weight
    shares = df.filter(F.array_max("mix") > 0).select(
        *by, weight.alias("_weight"), F.posexplode("mix").alias("topic", "share")
    )
    return shares.groupBy(*by, "topic").agg(
        F.count("*").alias("n_rows"),
        (F.sum(F.col("share") * F.col("_weight")) / F.sum("_weight")).alias(
            "mean_share"
        ),
    )
