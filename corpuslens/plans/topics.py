"""Fit a ten-topic model on the corpus's TF-IDF vectors and compute per-post topic distributions.

Fitting is deterministic, so all jobs in this module use the same ten topics.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.functions.columns import ColumnOrName, utc_day
from corpuslens.functions.labels import SENTIMENTS
from corpuslens.functions.vectors import alias_with_vector_size, vector_entries
from corpuslens.operators import features, topics
from corpuslens.operators.frames import create_small_dataframe
from corpuslens.operators.profiling import class_distribution
from corpuslens.plans.corpus import POST_VERSION_KEY, labelled_posts
from corpuslens.plans.features import WeightedPosts, build_weighted_corpus
from corpuslens.sources.tables import Tables

NO_TOPIC = -1


def fit_topic_model(tfidf_df: DataFrame) -> topics.TopicModel:
    """Fit the ten-topic model on posts with TF-IDF ``features``."""
    return topics.fit_topics(topics.TopicCorpus.of(tfidf_df))


def name_topics(model: topics.TopicModel, posts: DataFrame) -> DataFrame:
    """Return ``(topic, rank, bucket, term, weight)``, mapping hash buckets to post ``terms``."""
    topic_buckets = topics.describe_topics(model).toDF(
        "topic", "rank", "bucket", "weight"
    )
    topic_terms = topic_buckets.join(
        features.get_top_bucket_terms(posts), "bucket", "left"
    )
    return topic_terms.select("topic", "rank", "bucket", "term", "weight")


def with_topic_features(model: topics.TopicModel, df: DataFrame) -> DataFrame:
    """Add ``mix`` (the topic distribution) and ``assembled`` (TF-IDF concatenated with ``mix``)."""
    topic_df = topics.topic_distribution(model, df)
    topic_df = topic_df.select(
        "*", alias_with_vector_size(array_to_vector(F.col("mix")), "_shares", model.k)
    )
    return features.assemble_features(topic_df, ["features", "_shares"]).drop("_shares")


def topic_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten topics and return the ten highest-weighted hash buckets of each, with their terms."""
    corpus = build_weighted_corpus(Tables(spark, folder), ["terms"])
    topic_terms = name_topics(fit_topic_model(corpus.rows), corpus.rows).select(
        "*", corpus.size
    )
    return (
        topic_terms.limit(0)
        if corpus.rows.filter(F.size("terms") > 0).isEmpty()
        else topic_terms
    )


def topic_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corpus post's topic distribution, with one row per post and topic."""
    topic_df = _corpus_topic_distributions(
        spark, folder, [*POST_VERSION_KEY, F.size("terms").alias("n_terms")]
    )
    shares = topic_df.select(
        *POST_VERSION_KEY, "n_terms", F.posexplode("mix").alias("topic", "share")
    )
    return shares.select(*POST_VERSION_KEY, "topic", "n_terms", "share")


def dominant_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return each corpus post's most probable topic and its probability."""
    topic_df = _corpus_topic_distributions(
        spark, folder, [*POST_VERSION_KEY, F.size("terms").alias("n_terms")]
    )
    return topics.dominant_topic(topic_df).select(
        *POST_VERSION_KEY, "n_terms", "topic", "probability"
    )


def top_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most representative posts for each topic."""
    topic_df = _corpus_topic_distributions(spark, folder, [*POST_VERSION_KEY, "tweet"])
    return topics.top_documents(
        topic_df, topics.NUM_TOPICS, "tweet_id", ["collected_at", "tweet"]
    )


def topic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each topic's mean share per UTC day."""
    topic_df = _corpus_topic_distributions(
        spark, folder, [utc_day("created_at").alias("day")]
    )
    return topics.mean_topic_shares(topic_df, by=["day"])


def topic_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts by dominant topic and three-way sentiment. Topic -1 means no dominant topic."""
    tables = Tables(spark, folder)
    corpus = WeightedPosts.of(labelled_posts(tables.posts, tables), ["sentiment"])
    topic_df = topics.topic_distribution(fit_topic_model(corpus.rows), corpus.rows)
    assignments = topics.dominant_topic(topic_df).fillna(NO_TOPIC, ["topic"])

    join_keys = ["topic", "sentiment"]
    key_pairs = [
        (topic, code)
        for topic in range(NO_TOPIC, topics.NUM_TOPICS)
        for code in SENTIMENTS
    ]
    topic_total, class_total = (
        F.sum("n_rows").over(Window.partitionBy(key)) for key in join_keys
    )
    return (
        create_small_dataframe(spark, key_pairs, "topic int, sentiment int")
        .join(
            class_distribution(assignments, "sentiment", by=["topic"]),
            join_keys,
            "left",
        )
        .fillna(0)
        .withColumns(
            {"share": F.try_divide("n_rows", topic_total), "class_rows": class_total}
        )
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the 40,010-dimensional TF-IDF and topic vectors to a row per used bucket or topic."""
    corpus = build_weighted_corpus(Tables(spark, folder), POST_VERSION_KEY)
    feature_df = with_topic_features(fit_topic_model(corpus.rows), corpus.rows)

    def to_topic_entry(share: Column, topic: Column) -> Column:
        return F.struct(
            (features.NUM_HASH_BUCKETS + topic).alias("index"), share.alias("value")
        )

    # The assembled vector does not store zeros, so recover them from its two inputs.
    input_entries = F.concat(
        vector_entries("features"), F.transform("mix", to_topic_entry)
    )
    zeros = F.filter(input_entries, lambda entry: entry["value"] == 0)
    nonzeros = F.filter(vector_entries("assembled"), lambda entry: entry["value"] != 0)
    return feature_df.select(
        *POST_VERSION_KEY, F.inline(F.concat(nonzeros, zeros)).alias("feature", "value")
    )


def _corpus_topic_distributions(
    spark: SparkSession, folder: str, keep_cols: Sequence[ColumnOrName]
) -> DataFrame:
    corpus = build_weighted_corpus(Tables(spark, folder), keep_cols)
    return topics.topic_distribution(fit_topic_model(corpus.rows), corpus.rows)
