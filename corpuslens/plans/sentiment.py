"""Score posts with the sentiment lexicon and aggregate by day, place, author, hashtag and term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import utc_day
from corpuslens.functions.labels import POSITIVE, class_counts
from corpuslens.functions.text import extract_hashtags
from corpuslens.operators import sentiment
from corpuslens.operators.explorer import WORDS_SHOWN, relevance
from corpuslens.operators.language import ENGLISH
from corpuslens.operators.ordering import top_rows
from corpuslens.operators.profiling import drop_incomplete
from corpuslens.operators.sketches import quantiles
from corpuslens.operators.terms import term_counts
from corpuslens.plans.corpus import (
    POST_VERSION_KEY,
    corpus_posts,
    labelled_posts,
    with_language,
    with_sentiment,
)
from corpuslens.sources.tables import Tables

PERCENTILES = (5, 25, 50, 75, 95)


def sentiment_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw post's lexicon hits and polarity, applying negators and intensifiers."""
    tables = Tables(spark, folder)
    return with_sentiment(tables.posts, tables).select(
        *POST_VERSION_KEY, "hits", "polarity"
    )


def sentiment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's three-way class, binary class (neutral as negative) and training label."""
    tables = Tables(spark, folder)
    labelled = with_sentiment(tables.posts.filter("tweet IS NOT NULL"), tables)
    return labelled.select(*POST_VERSION_KEY, "sentiment", "merged", "label")


def lexicon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each lexicon entry is matched and negated, including unused entries."""
    tables = Tables(spark, folder)
    return sentiment.lexicon_usage(
        tables.posts, "tweet", tables.lexicon, tables.modifiers
    )


def sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate corpus sentiment by UTC posting date."""
    by_day = _load_scored_corpus(spark, folder).groupBy(
        utc_day("created_at").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("n_rows"),
        *class_counts("sentiment"),
        (F.count_if(F.col("sentiment") == POSITIVE) / F.count("*")).alias(
            "positive_share"
        ),
        F.avg("polarity").alias("mean_polarity"),
    )


def sentiment_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Count complete and English posts per province, with the positive share of English posts."""
    tables = Tables(spark, folder)
    posts = with_language(drop_incomplete(tables.posts), tables)
    english_text = F.when(F.col("lang") == ENGLISH, F.col("tweet"))
    return (
        with_sentiment(posts.withColumn("tweet", english_text), tables)
        .groupBy("country", "province")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("tweet").alias("n_english"),
            F.count_if(F.col("sentiment") == POSITIVE).alias("n_positive"),
        )
        .withColumn("positive_share", F.try_divide("n_positive", "n_english"))
    )


def sentiment_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment and corpus share per author to identify accounts that skew the totals."""
    # Spark aggregates by author and post first, which spreads a skewed author key across all tasks.
    author_counts = materialize(
        _load_scored_corpus(spark, folder)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("tweet_id").alias("n_tweets"),
            F.count_if(F.col("sentiment") == POSITIVE).alias("n_positive"),
        )
    )
    return author_counts.withColumns(
        {
            "positive_share": F.col("n_positive") / F.col("n_rows"),
            "corpus_share": F.col("n_rows")
            / author_counts.agg(F.sum("n_rows")).scalar(),
        }
    )


def sentiment_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per sentiment class and distinct authors for each hashtag in the corpus."""
    exploded = _load_scored_corpus(spark, folder).withColumn(
        "hashtag", F.explode(extract_hashtags("tweet"))
    )
    return exploded.groupBy("hashtag").agg(
        F.count("*").alias("n_rows"),
        *class_counts("sentiment"),
        F.count_distinct("user_id").alias("n_users"),
    )


def sentiment_term_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terms per sentiment class by the topic explorer's relevance metric."""
    tables = Tables(spark, folder)
    counts = materialize(
        term_counts(labelled_posts(tables.posts, tables), by=["sentiment"])
    )
    class_totals = counts.groupBy("sentiment").agg(F.sum("n").alias("class_total"))
    term_totals = counts.groupBy("term").agg(F.sum("n").alias("term_total"))
    share_cols = {
        "probability": F.col("n") / F.col("class_total"),
        "term_share": F.col("term_total") / counts.agg(F.sum("n")).scalar(),
    }
    return (
        counts.join(term_totals, "term")
        .join(F.broadcast(class_totals), "sentiment")
        .withColumns(share_cols)
        .withColumn("relevance", relevance("probability", "term_share"))
        .transform(
            top_rows, [F.desc("relevance"), "term"], WORDS_SHOWN, by=["sentiment"]
        )
        .select("sentiment", "rank", "term", "n", *share_cols, "relevance")
    )


def approx_polarity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate polarity percentiles per country to show the intensity that class labels omit."""
    return quantiles(
        _load_scored_corpus(spark, folder), "polarity", PERCENTILES, by=["country"]
    )


def _load_scored_corpus(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return with_sentiment(corpus_posts(tables), tables)
