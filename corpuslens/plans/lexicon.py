"""Sentiment lexicon coverage and expansion.

A post with no lexicon match is labelled not positive, so a small lexicon biases the labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import new_scratch_path
from corpuslens.operators.language import ENGLISH, UNDETERMINED
from corpuslens.operators.profiling import drop_incomplete
from corpuslens.operators.sentiment import expand_lexicon
from corpuslens.plans.corpus import filter_english_posts, with_language, with_sentiment
from corpuslens.reporting import log_metrics
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists


def report_coverage(n_hit: int, n_rows: int) -> None:
    """Log how many posts in a corpus contain at least one lexicon word."""
    coverage = round(n_hit / n_rows, 4) if n_rows else None
    log_metrics(
        "lexicon coverage",
        {"with_hit": n_hit, "without": n_rows - n_hit, "share": coverage},
    )


def write_expanded_lexicon(
    posts: DataFrame, word_lists: WordLists, output_path: str
) -> DataFrame:
    """Expand the lexicon from the complete English posts and write it to ``output_path``."""
    stop_words = word_lists.stop_words.filter(F.col("lang") == ENGLISH).select("word")
    corpus = filter_english_posts(posts, word_lists)
    store = Snapshots(word_lists.spark, output_path)
    store.publish(
        rows=expand_lexicon(
            corpus, "tweet", word_lists.lexicon, word_lists.modifiers, stop_words
        )
    )
    return store.read()


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per language, posts scored by the lexicon and unmatched posts that default to neutral."""
    tables = Tables(spark, folder)
    scored = with_sentiment(
        with_language(drop_incomplete(tables.posts), tables), tables
    )
    hits, polarity = F.col("hits"), F.col("polarity")
    n_rows = F.col("n_rows")
    n_no_hit = F.col("n_no_hit")
    return (
        scored.fillna(UNDETERMINED, ["lang"])
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(hits == 0).alias("n_no_hit"),
            F.count_if((hits > 0) & (polarity == 0)).alias("n_zero"),
            F.count_if(polarity > 0).alias("n_positive"),
            F.count_if(polarity < 0).alias("n_negative"),
        )
        .withColumn("hit_share", (n_rows - n_no_hit) / n_rows)
        .withColumn(
            "unscored_share", F.try_divide(n_no_hit, n_rows - F.col("n_positive"))
        )
    )


def lexicon_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the lexicon by inferring the polarity of new words from the posts that contain them."""
    tables = Tables(spark, folder)
    return write_expanded_lexicon(
        tables.posts, tables, new_scratch_path(spark, "expanded-lexicon")
    )
