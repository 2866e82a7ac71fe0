"""Language detection for posts, and evaluation of the detectors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.operators import language
from corpuslens.operators.profiling import drop_incomplete
from corpuslens.operators.splits import TEST, TRAIN, filter_split, train_test_split
from corpuslens.plans.corpus import POST_VERSION_KEY, with_language
from corpuslens.reporting import log_metrics
from corpuslens.sources.tables import Tables


def with_trained_language(tables: Tables) -> Tables:
    """Return the same collection, set up to detect language with profiles trained on its samples."""
    tables_with_profiles = Tables(tables.spark, tables.folder)
    tables_with_profiles.profiles = materialize(
        language_profiles(tables.spark, tables.folder)
    )
    return tables_with_profiles


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each post's language by stop-word voting, which requires no training."""
    tables = Tables(spark, folder)
    return with_language(tables.posts, tables).select(
        *POST_VERSION_KEY, "lang", "votes"
    )


def language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Train character n-gram weights for each language from the labelled samples."""
    return language.language_profiles(
        Tables(spark, folder).read_texts("language_samples")
    )


def detect_language_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each post's language with the trained profiles, even if it has no stop words."""
    posts = Tables(spark, folder).posts
    profiles = language_profiles(spark, folder)
    detected = language.detect_by_profiles(posts, "tweet", profiles)
    return detected.select(*POST_VERSION_KEY, "lang", "score", "n_grams")


def filter_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete posts that the trained profiles detect as English, and log their count."""
    posts = drop_incomplete(Tables(spark, folder).posts)
    detected = language.detect_by_profiles(
        posts, "tweet", language_profiles(spark, folder)
    )
    english_posts = materialize(
        language.filter_by_language(detected).select(posts.columns)
    )
    log_metrics("rows", {"english": english_posts.count()})
    return english_posts


def language_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trained detector's recall per language on a 30% holdout of the samples."""
    samples = (
        Tables(spark, folder)
        .read_texts("language_samples")
        .dropna(subset=["lang", "text"])
    )
    samples = train_test_split(
        samples.withColumnRenamed("lang", "declared"), "sample_id"
    )
    profiles = language.language_profiles(filter_split(samples, TRAIN), lang="declared")

    is_test = F.col("side") == TEST
    return (
        language.detect_by_profiles(samples, F.when(is_test, F.col("text")), profiles)
        .groupBy("declared")
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(is_test).alias("n_test"),
            F.count_if(F.col("lang") == F.col("declared")).alias("n_correct"),
        )
        .withColumnRenamed("declared", "lang")
        .withColumn("recall", F.try_divide("n_correct", "n_test"))
    )


def language_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate both detectors' predictions to show what the cheaper stop-word filter misses."""
    tables = Tables(spark, folder)
    stop_word_predictions = with_language(tables.posts, tables).withColumnRenamed(
        "lang", "by_stop_words"
    )
    stop_word_lang_window = Window.partitionBy("by_stop_words")
    return (
        language.detect_by_profiles(
            stop_word_predictions, "tweet", language_profiles(spark, folder)
        )
        .fillna(language.UNDETERMINED, ["by_stop_words", "lang"])
        .groupBy("by_stop_words", F.col("lang").alias("by_profiles"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(stop_word_lang_window)
        )
    )


def language_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stop-word detector's confusion matrix on the labelled long documents."""
    tables = Tables(spark, folder)
    documents = tables.read_texts("documents").withColumnRenamed("lang", "declared")
    declared_lang_window = Window.partitionBy("declared")
    return (
        language.detect_by_stop_words(documents, "text", tables.stop_words)
        .fillna(language.UNDETERMINED, ["declared", "lang"])
        .groupBy("declared", F.col("lang").alias("detected"))
        .agg(F.count("*").alias("n_docs"))
        .withColumn(
            "share", F.col("n_docs") / F.sum("n_docs").over(declared_lang_window)
        )
    )
