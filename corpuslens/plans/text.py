"""Clean and tokenize raw posts, and compute term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions import text
from corpuslens.functions.columns import utc_day
from corpuslens.operators import sketches, terms
from corpuslens.operators.ordering import top_rows
from corpuslens.plans.corpus import POST_VERSION_KEY, corpus_posts, with_terms
from corpuslens.sources.tables import Tables


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each post to lower-case ASCII letters and single spaces."""
    return Tables(spark, folder).posts.select(
        *POST_VERSION_KEY, text.clean_text("tweet").alias("cleaned")
    )


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each cleaned post into one row per token, with its zero-based position."""
    tokens = F.posexplode(text.clean_tokens("tweet")).alias("position", "token")
    return Tables(spark, folder).posts.select(*POST_VERSION_KEY, tokens)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Remove English stop words from each post's tokens to produce its terms.

    Cleaning has already removed apostrophes, so "don't" is kept as ``dont``.
    """
    tables = Tables(spark, folder)
    tokenized = tables.posts.select(
        *POST_VERSION_KEY, text.clean_tokens("tweet").alias("tokens")
    )
    return terms.remove_stopwords(tokenized, "tokens", tables.stop_words).select(
        *POST_VERSION_KEY,
        F.array_join("terms", " ").alias("terms"),
        F.size("terms").alias("n_terms"),
        (F.size("tokens") - F.size("terms")).alias("n_removed"),
    )


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Extract words of 2 to 15 letters, including stop words, for the bag-of-words topic models."""
    posts = Tables(spark, folder).posts.withColumn("words", text.word_tokens("tweet"))
    return posts.select(
        *POST_VERSION_KEY,
        F.array_join("words", " ").alias("words"),
        F.size("words").alias("n_words"),
    )


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the indexed vocabulary of all posts, with term and document frequencies."""
    tables = Tables(spark, folder)
    return terms.vocabulary(with_terms(tables.posts, tables))


def word_cloud_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 500 most frequent corpus terms for a word cloud, sized relative to the top one."""
    tables = Tables(spark, folder)
    return terms.top_terms(terms.term_counts(with_terms(corpus_posts(tables), tables)))


def word_cloud_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 500 most frequent bigram collocations, to show as single word cloud entries."""
    tables = Tables(spark, folder)
    tokens = text.clean_tokens("tweet")
    bigrams = terms.extract_bigrams(corpus_posts(tables), tokens, tables.stop_words)
    collocations = terms.find_collocations(bigrams, "pairs")
    ranked = top_rows(collocations, [F.desc("n"), "phrase"], terms.WORD_CLOUD_TERMS)
    return ranked.select("rank", "phrase", "n", "score")


def document_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten terms of each long document by TF-IDF over the exact vocabulary."""
    tables = Tables(spark, folder)
    return terms.extract_keywords(
        with_terms(tables.read_texts("documents"), tables, "text"), "doc_id"
    )


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms with a frequency of at least 0.1% across all posts, using approximate counts."""
    tables = Tables(spark, folder)
    return sketches.frequent_terms(with_terms(tables.posts, tables))


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct terms, for sizing the hash space and vocabulary."""
    tables = Tables(spark, folder)
    posts = tables.posts.filter("created_at IS NOT NULL").withColumn(
        "day", utc_day("created_at")
    )
    return sketches.vocabulary_growth(with_terms(posts, tables))
