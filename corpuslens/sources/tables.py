"""Schemas and readers for the Parquet tables in a dataset of posts."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from corpuslens.execution import ensure_min_partitions
from corpuslens.sources.word_lists import WordLists

# One row per observation of a post. There is no primary key: a post can be collected many times,
# and duplicate rows are possible.
POST_SCHEMA = """
    tweet_id bigint, created_at timestamp, tweet string, likes bigint, retweet_count bigint,
    source string, user_id bigint, user_screen_name string, user_followers_count bigint,
    user_location string, lat double, lon double, country string, province string,
    collected_at timestamp
"""

SCHEMAS = {
    "tweets": POST_SCHEMA,
    "tweet_exports": "file_id bigint, delivered_at timestamp, content string",
    "rated_tweets": "tweet_id bigint, tweet string, rating int",
    "language_samples": "sample_id bigint, lang string, text string",
    "documents": "doc_id bigint, text string, lang string",
    "sentiment_lexicon": "term string, milli int",
    "sentiment_modifiers": "term string, pct int",
    "stop_words": "word string, lang string",
}


class Tables(WordLists):
    """Reader for a folder of ``<name>.parquet`` tables. Unused tables do not need to exist.

    Word lists in the folder replace the built-in ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or the inferred one if ``tweets`` lacks columns."""
        declared_df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if name != "tweets":
            return declared_df
        inferred_df = self.spark.read.parquet(self.path(name))
        return (
            declared_df
            if set(declared_df.columns) <= set(inferred_df.columns)
            else inferred_df
        )

    def read_texts(self, name: str) -> DataFrame:
        """Read a table with enough partitions for text analysis to use all cores."""
        return ensure_min_partitions(self.read(name))

    @cached_property
    def posts(self) -> DataFrame:
        return self.read_texts("tweets")

    @property
    def exports_path(self) -> str:
        return self.path("tweet_exports")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")

    @cached_property
    def modifiers(self) -> DataFrame:
        return self.read("sentiment_modifiers")

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.read("stop_words")
