"""Topic models are not collected to the driver during fitting."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from corpuslens.functions.vectors import alias_with_vector_size
from corpuslens.operators import features, topic_updates, topics


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected to the driver during a test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def test_fit_collects_only_final_topics_without_precision_loss(
    spark, monkeypatch, collected
):
    monkeypatch.setattr(topic_updates, "_BYTES_PER_PACK", 1)
    terms = F.array(*((F.col("id") % n).cast("string") for n in (7, 101, 20_011)))
    posts_df = spark.range(25_000, numPartitions=2).select(terms.alias("terms"))
    corpus = topics.TopicCorpus.of(features.hashed_tf(posts_df), "tf")
    fitted_topics = topics.fit_topics(corpus, k=3, iterations=3).topics
    assert sum(collected) < 1.01 * fitted_topics.nbytes

    documents = topic_updates.to_sparse_documents(corpus.rows)
    expected = topic_updates.init_random_topics(3, corpus.width)
    for iteration in (1, 2, 3):
        learning_rate = (topics.LEARNING_OFFSET + iteration) ** -topics.LEARNING_DECAY
        counts = topic_updates.compute_expected_counts(documents, expected)
        expected = (1 - learning_rate) * expected + learning_rate * (1 / 3 + counts)
    assert np.array_equal(fitted_topics, expected)


@pytest.mark.parametrize("n", [20, None])
def test_describe_topics_ranks_on_executors_and_breaks_ties_by_lowest_index(
    spark, many_partitions, collected, n
):
    matrix = topic_updates.init_random_topics(3, 10_000).round(1)
    shards = [
        (shard_id, block.tobytes())
        for shard_id, block in enumerate(np.hsplit(matrix, [4096, 8192]))
    ]
    shards_df = spark.createDataFrame(shards[::-1], "shard bigint, topics binary")
    model = topics.TopicModel(topic_updates.StoredTopics(shards_df, *matrix.shape))

    expected = [
        (topic, rank, feature, weights[feature])
        for topic, weights in enumerate(
            (matrix / matrix.sum(axis=1, keepdims=True)).tolist()
        )
        for rank, feature in enumerate(
            sorted(range(10_000), key=lambda f: (-weights[f], f))[:n], 1
        )
    ]
    assert sorted(topics.describe_topics(model, n).collect()) == expected
    assert not collected


def test_large_model_matches_in_memory_topic_distributions_without_being_collected(
    spark, monkeypatch, collected
):
    monkeypatch.setattr(topic_updates, "_BYTES_PER_PACK", 1)
    n_features = 200_000
    vectors = [
        Vectors.sparse(n_features, {n: 1.0, 5_000 * n + 50: 2.0 + n}) for n in range(40)
    ]
    vectors += [
        None,
        Vectors.sparse(n_features, {}),
        Vectors.sparse(n_features, {7: 0.0}),
    ]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, vectors[1])]
    df = spark.createDataFrame(rows, ["id", "tf"]).coalesce(2)
    df = df.select(
        "id",
        F.timestamp_micros("id").alias("seen.at"),
        alias_with_vector_size("tf", "tf", n_features),
    )
    model = topics.TopicModel(topic_updates.StoredTopics.random(spark, 3, n_features))

    actual_df = topics.topic_distribution(model, df, "tf")
    actual_rows = actual_df.collect()
    assert topics.topic_distribution(model, df.filter("id < 0"), "tf").collect() == []
    assert not collected

    expected_df = df.withColumn(
        "mix", topic_updates.infer_topic_distribution(model.topics, "tf")
    )
    assert actual_df.schema == expected_df.schema
    assert sorted(actual_rows, key=repr) == sorted(expected_df.collect(), key=repr)
