"""Feature vectors: hashed counts, dictionary counts, TF-IDF and their concatenation."""

from collections.abc import Sequence

from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    HashingTF,
    IDFModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import ColumnOrName
from corpuslens.functions.vectors import alias_with_vector_size, vector_indices
from corpuslens.operators.terms import inverse_document_frequency, term_counts

# Default dimension of hashed feature vectors.
NUM_HASH_BUCKETS = 40_000
MAX_DICTIONARY_TERMS = 1 << 21

_DOCUMENT_COUNT_SENTINEL = -1
_TERM_SEPARATOR = "\0"


def hashed_tf(
    df: DataFrame, terms: str = "terms", buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Add ``tf``, a sparse vector of term counts by MurmurHash3 bucket. Collisions are summed."""
    return HashingTF(inputCol=terms, outputCol="tf", numFeatures=buckets).transform(df)


def summarize_buckets(counts: DataFrame, buckets: int = NUM_HASH_BUCKETS) -> DataFrame:
    """Aggregate ``(term, n)`` to ``(bucket, n_terms, n, top_term, top_share)`` per used bucket."""
    hashed_df = hashed_tf(counts.withColumn("terms", F.array("term")), buckets=buckets)
    top_entry = F.min(F.struct((-F.col("n")).alias("deficit"), "term"))
    return hashed_df.groupBy(vector_indices("tf")[0].alias("bucket")).agg(
        F.count("*").alias("n_terms"),
        F.sum("n").alias("n"),
        top_entry["term"].alias("top_term"),
        (-top_entry["deficit"] / F.sum("n")).alias("top_share"),
    )


def get_top_bucket_terms(
    df: DataFrame, terms: ColumnOrName = "terms", buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Return the most frequent ``term`` in each used ``bucket``, breaking ties alphabetically."""
    summary_df = summarize_buckets(term_counts(df, terms), buckets)
    return summary_df.select("bucket", F.col("top_term").alias("term"))


def count_vectors(
    df: DataFrame, vocabulary_df: DataFrame, terms: str = "terms"
) -> DataFrame:
    """Add ``tf``, a sparse vector of term counts by ``term_id``. Unknown terms are ignored.

    The vocabulary is broadcast, so it is limited to ``MAX_DICTIONARY_TERMS`` terms. Use
    ``hashed_tf`` for larger vocabularies.
    """
    vocabulary_table = (
        vocabulary_df.select("term_id", "term")
        .limit(MAX_DICTIONARY_TERMS + 1)
        .toArrow()
    )
    if vocabulary_table.num_rows > MAX_DICTIONARY_TERMS:
        raise ValueError(
            f"more than {MAX_DICTIONARY_TERMS} terms: use hashed_tf instead"
        )

    # Send all terms in one JVM call; CountVectorizerModel.from_vocabulary makes one call per term.
    jvm = df.sparkSession.sparkContext._jvm
    joined_terms = _TERM_SEPARATOR.join(
        vocabulary_table.sort_by("term_id")["term"].to_pylist()
    )
    java_terms = jvm.java.util.regex.Pattern.compile(_TERM_SEPARATOR).split(
        joined_terms, -1
    )
    model = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
    return model.setInputCol(terms).setOutputCol("tf").transform(df)


def document_frequencies(df: DataFrame, tf: str = "tf") -> DataFrame:
    """Return ``(bucket, df, n_docs)`` for every count vector index, including unused ones."""
    active_bucket = F.explode(
        F.array_append(vector_indices(tf), _DOCUMENT_COUNT_SENTINEL)
    )
    counts_df = materialize(
        df.select(active_bucket.alias("bucket")).groupBy("bucket").count()
    )
    n_docs = (
        counts_df.filter(F.col("bucket") == _DOCUMENT_COUNT_SENTINEL)
        .select("count")
        .scalar()
    )
    buckets_df = df.sparkSession.range(vector_width(df, tf))
    return (
        buckets_df.select(F.col("id").cast("int").alias("bucket"))
        .join(counts_df, "bucket", "left")
        .select("bucket", F.col("count").alias("df"), n_docs.alias("n_docs"))
        .fillna(0)
    )


def with_idf(frequencies_df: DataFrame) -> DataFrame:
    """Add ``idf`` to the output of ``document_frequencies``."""
    return frequencies_df.withColumn("idf", inverse_document_frequency("df", "n_docs"))


def fit_idf(df: DataFrame, tf: str = "tf") -> IDFModel:
    """Fit an IDF model whose ``transform`` adds unnormalised TF-IDF vectors as ``features``.

    All weights are 0 if the input is empty.
    """
    if df.isEmpty():
        df = create_zero_vectors(df.sparkSession, tf, vector_width(df, tf))
        return IDF(inputCol=tf, outputCol="features", minDocFreq=1).fit(df)
    return IDF(inputCol=tf, outputCol="features").fit(df)


def assemble_features(
    df: DataFrame, columns: Sequence[str], name: str = "assembled"
) -> DataFrame:
    """Concatenate the given vector columns into a new vector column."""
    width = sum(vector_width(df, column) for column in columns)
    assembled_df = VectorAssembler(inputCols=list(columns), outputCol=name).transform(
        df
    )
    # Drop VectorAssembler's per-feature column metadata, which can grow to megabytes.
    return assembled_df.select(*df.columns, alias_with_vector_size(name, name, width))


def vector_width(df: DataFrame, column: str) -> int:
    """Return the vector size from the column metadata, falling back to the first row."""
    width = df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")
    return df.select(column).first()[0].size if width is None else width


def create_zero_vectors(
    spark: SparkSession, name: str, width: int, rows: int = 1
) -> DataFrame:
    """Create zero vectors with an ``id``, used to fit a fallback model when the input is empty."""
    empty_terms_df = spark.range(rows, numPartitions=1).withColumn(
        "terms", F.array().cast("array<string>")
    )
    return hashed_tf(empty_terms_df, buckets=width).select(
        "id", alias_with_vector_size("tf", name, width)
    )
