"""Feature extraction for posts, as vectors and as flattened tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import IDFModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import ColumnOrName
from corpuslens.functions.text import count_terms
from corpuslens.functions.vectors import vector_entries, vector_indices, vector_values
from corpuslens.operators import features
from corpuslens.operators.joins import skew_aware_join
from corpuslens.operators.terms import term_counts, vocabulary
from corpuslens.plans.corpus import POST_VERSION_KEY, corpus_posts, with_terms
from corpuslens.sources.tables import Tables


@dataclass(frozen=True)
class WeightedPosts:
    """Posts with 40,000-dimensional term frequency (``tf``) and TF-IDF (``features``) vectors."""

    rows: DataFrame
    idf: IDFModel
    is_fitted_on_all: bool

    @classmethod
    def of(
        cls,
        posts: DataFrame,
        keep_cols: Sequence[ColumnOrName] = (),
        fit_filter: Column | None = None,
    ) -> "WeightedPosts":
        """Hash ``terms`` and apply an IDF model fitted on all posts or those matching ``fit_filter``.

        The hashed vectors are materialized so that text processing runs only once. Only
        ``keep_cols`` are retained alongside the vectors.
        """
        hashed = materialize(features.hashed_tf(posts).select(*keep_cols, "tf"))
        idf = features.fit_idf(
            hashed if fit_filter is None else hashed.filter(fit_filter)
        )
        return cls(idf.transform(hashed), idf, fit_filter is None)

    @property
    def size(self) -> Column:
        """The number of posts as a literal ``n_rows`` column."""
        # Reuse the IDF model's count where possible. An empty input is fitted on one placeholder
        # document, so a count of 1 is ambiguous.
        can_reuse_count = self.is_fitted_on_all and self.idf.numDocs > 1
        n_rows = self.idf.numDocs if can_reuse_count else self.rows.count()
        return F.lit(n_rows).cast("bigint").alias("n_rows")


def build_weighted_corpus(
    tables: Tables, keep_cols: Sequence[ColumnOrName] = ()
) -> WeightedPosts:
    """Build TF-IDF vectors with IDF fitted on the whole corpus, retaining ``keep_cols``."""
    return WeightedPosts.of(with_terms(corpus_posts(tables), tables), keep_cols)


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's term frequencies in 40,000 hash buckets; no vocabulary is required."""
    tables = Tables(spark, folder)
    hashed = features.hashed_tf(with_terms(tables.posts, tables))
    exploded = hashed.select(
        *POST_VERSION_KEY, F.inline(vector_entries("tf")).alias("bucket", "tf")
    )
    return exploded.withColumn("tf", F.col("tf").cast("int"))


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post as a bag of words over the indexed vocabulary."""
    tables = Tables(spark, folder)
    posts = materialize(
        with_terms(tables.posts, tables).select(*POST_VERSION_KEY, "terms")
    )
    # Term length is unbounded here, so join the vocabulary instead of collecting it to the driver.
    term_freqs = posts.select(*POST_VERSION_KEY, F.inline(count_terms("terms")))
    indexed = skew_aware_join(term_freqs, materialize(vocabulary(posts)), "term", "df")
    return indexed.select(*POST_VERSION_KEY, "term_id", "tf")


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency and smoothed IDF of every hash bucket."""
    tables = Tables(spark, folder)
    hashed = features.hashed_tf(with_terms(tables.posts, tables))
    return features.with_idf(features.document_frequencies(hashed))


def bucket_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hash bucket's most frequent term and collisions, to interpret hashed features."""
    tables = Tables(spark, folder)
    return features.summarize_buckets(term_counts(with_terms(tables.posts, tables)))


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF vectors used by the topic models and classifiers, one row per entry."""
    corpus = build_weighted_corpus(Tables(spark, folder), POST_VERSION_KEY)
    entries = F.arrays_zip(
        vector_indices("tf"), vector_values("tf"), vector_values("features")
    )
    exploded = corpus.rows.select(
        *POST_VERSION_KEY, F.inline(entries).alias("bucket", "tf", "weight")
    )
    return exploded.withColumn("tf", F.col("tf").cast("int"))
