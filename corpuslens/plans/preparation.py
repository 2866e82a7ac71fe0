"""Profile the raw posts, drop incomplete rows and create the train/test split."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.operators import ordering, profiling, splits
from corpuslens.plans.corpus import (
    POST_VERSION_KEY,
    corpus_posts,
    flag_english_posts,
    with_sentiment,
)
from corpuslens.sources.tables import Tables


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five posts by id, independent of the table's physical layout."""
    return ordering.preview(
        Tables(spark, folder).read("tweets"), [*POST_VERSION_KEY, "tweet"]
    )


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of missing values in each column of the raw posts."""
    return profiling.missing_profile(Tables(spark, folder).read("tweets"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop posts with a missing value in any column."""
    return profiling.drop_incomplete(Tables(spark, folder).read("tweets"))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts remaining at each successive stage: loaded, complete and English."""
    tables = Tables(spark, folder)
    stage_filters = {
        "loaded": F.lit(True),
        "complete": F.col("tweet").isNotNull(),
        "english": F.col("is_english"),
    }
    return profiling.stage_counts(
        flag_english_posts(tables.posts, tables), stage_filters
    )


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running maximum of likes over time and flag posts that set or tie it."""
    posts = (
        Tables(spark, folder).read("tweets").select("tweet_id", "created_at", "likes")
    )
    return ordering.running_max(posts, "likes", "created_at", name="max_likes")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign posts to the 70/30 train/test split shared by all models, and to validation folds."""
    posts = Tables(spark, folder).read("tweets").select(*POST_VERSION_KEY)
    return splits.train_test_split(posts, "tweet_id")


def split_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per binary sentiment class in the corpus, the training set and the test set."""
    tables = Tables(spark, folder)
    corpus = splits.train_test_split(
        with_sentiment(corpus_posts(tables), tables), "tweet_id"
    )
    class_counts = corpus.groupBy(F.col("merged").alias("sentiment")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("side") == splits.TRAIN).alias("n_train"),
        F.count_if(F.col("side") == splits.TEST).alias("n_test"),
    )
    global_window = Window.partitionBy()
    share = F.col("n_rows") / F.sum("n_rows").over(global_window)
    return class_counts.select(
        "sentiment", "n_rows", share.alias("share"), "n_train", "n_test"
    )
