"""The input corpus for most jobs: complete English posts, labelled and cleaned.

Labels are derived from the lexicon, so a classifier trained on them learns to reproduce the
lexicon rather than human judgement. Neutral is merged into negative: label 1 means "not positive".
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import new_scratch_path, ensure_min_partitions
from corpuslens.functions.columns import ColumnOrName
from corpuslens.functions.labels import binary_label, merge_neutral, sentiment_class
from corpuslens.functions.text import clean_text, clean_tokens
from corpuslens.operators.language import (
    ENGLISH,
    detect_by_profiles,
    detect_by_stop_words,
    filter_by_language,
)
from corpuslens.operators.profiling import drop_incomplete, is_complete
from corpuslens.operators.sentiment import sentiment_polarity
from corpuslens.operators.terms import remove_stopwords
from corpuslens.reporting import log_metrics
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists

# Composite key identifying the collected version of a post that a result row refers to.
POST_VERSION_KEY = ("tweet_id", "collected_at")


def filter_english_posts(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return the posts that have no missing values and are detected as English."""
    return filter_by_language(with_language(drop_incomplete(posts), word_lists)).drop(
        "lang", "votes"
    )


def flag_english_posts(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add ``is_english``, marking the posts that ``filter_english_posts`` would keep.

    All rows are retained so that filtered posts can be counted. ``tweet`` is set to null for
    incomplete posts to avoid processing their text.
    """
    texts = posts.withColumn("tweet", F.when(is_complete(posts), F.col("tweet")))
    return with_language(texts, word_lists).withColumn(
        "is_english", F.col("lang").eqNullSafe(ENGLISH)
    )


def corpus_posts(tables: Tables) -> DataFrame:
    """Return the complete English rows of the ``tweets`` table."""
    return filter_english_posts(tables.posts, tables)


def with_language(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add ``lang``, detected from the raw text by trained profiles if available, else stop words."""
    if word_lists.profiles is not None:
        return detect_by_profiles(posts, "tweet", word_lists.profiles).drop(
            "score", "n_grams"
        )
    return detect_by_stop_words(posts, "tweet", word_lists.stop_words)


def with_terms(
    posts: DataFrame, word_lists: WordLists, text_col: ColumnOrName = "tweet"
) -> DataFrame:
    """Add ``terms``: the cleaned tokens with English stop words removed."""
    return remove_stopwords(posts, clean_tokens(text_col), word_lists.stop_words)


def with_sentiment(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add the raw text's ``polarity``, three-class ``sentiment``, ``merged`` class and ``label``."""
    sentiment = sentiment_class("polarity")
    merged = merge_neutral(sentiment)
    scored = sentiment_polarity(
        posts, "tweet", word_lists.lexicon, word_lists.modifiers
    )
    return scored.withColumns(
        {"sentiment": sentiment, "merged": merged, "label": binary_label(merged)}
    )


def labelled_posts(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return the complete English posts with their sentiment columns and ``terms``."""
    return with_terms(
        with_sentiment(filter_english_posts(posts, word_lists), word_lists), word_lists
    )


def write_labelled_corpus(
    posts: DataFrame, word_lists: WordLists, output_path: str
) -> DataFrame:
    """Build the labelled corpus and write it to ``output_path``, replacing any previous version."""
    corpus = labelled_posts(ensure_min_partitions(posts), word_lists).select(
        *POST_VERSION_KEY,
        F.col("merged").alias("sentiment"),
        "label",
        clean_text("tweet").alias("cleaned"),
        F.array_join("terms", " ").alias("terms"),
    )
    store = Snapshots(word_lists.spark, output_path)
    store.publish(rows=corpus)
    output_df = store.read()

    n_loaded, n_complete = posts.agg(
        F.count("*"), F.count_if(is_complete(posts))
    ).first()
    log_metrics(
        "rows",
        {"loaded": n_loaded, "complete": n_complete, "english": output_df.count()},
    )
    return output_df


def labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the English corpus from raw posts, with labels, cleaned text and terms."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "labelled-corpus")
    return write_labelled_corpus(tables.read("tweets"), tables, output_path)
