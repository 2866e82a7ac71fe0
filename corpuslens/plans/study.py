"""End-to-end pipelines that turn CSV exports into summary counts or the full analysis."""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import nested_literal
from corpuslens.operators.evaluation import CONFUSION_COLUMNS
from corpuslens.operators.splits import TEST, TRAIN, train_test_split
from corpuslens.plans.classifiers import Experiment
from corpuslens.plans.corpus import flag_english_posts, with_sentiment, with_terms
from corpuslens.plans.ingest import as_posts
from corpuslens.plans.lexicon import report_coverage
from corpuslens.plans.topics import name_topics
from corpuslens.reporting import log_metrics
from corpuslens.sources.csv_records import parse_outcome, parse_exports, report_outcomes
from corpuslens.sources.tables import POST_SCHEMA, Tables
from corpuslens.sources.word_lists import WordLists

STAGES = ("loaded", "complete", "english", TRAIN, TEST)


@dataclass(frozen=True)
class StudyResult:
    """Results of a run: row counts by stage and class, ten topics and metrics for four models."""

    classes: DataFrame
    topics: DataFrame
    models: DataFrame


def count_classes(scored: DataFrame) -> DataFrame:
    """Count flagged, scored posts in one pass; log and return ``(stage, sentiment, n_rows)``.

    The ``loaded`` stage has no class. The ``complete`` stage uses three-way sentiment, and from the
    English filter on, neutral is merged into negative.
    """
    binary_class = F.when(F.col("is_english"), F.col("merged"))
    class_by_stage = {
        "loaded": F.lit(None).cast("int"),
        "complete": F.col("sentiment"),
        "english": binary_class,
        **{
            split: F.when(F.col("side") == split, binary_class)
            for split in (TRAIN, TEST)
        },
    }
    has_hit = (F.col("is_english") & (F.col("hits") > 0)).alias("has_hit")
    group_counts = materialize(
        train_test_split(scored, "tweet_id")
        .groupBy(
            "_outcome",
            has_hit,
            *(expr.alias(stage) for stage, expr in class_by_stage.items()),
        )
        .count()
    )
    report_outcomes(group_counts)
    stage_counts = (
        group_counts.filter(F.col("_outcome.reason").isNull())
        .unpivot("count", STAGES, "stage", "sentiment")
        .filter(F.col("sentiment").isNotNull() | (F.col("stage") == "loaded"))
        .groupBy("stage", "sentiment")
        .agg(F.sum("count").alias("n_rows"))
    )

    by_stage = {stage: {} for stage in STAGES}
    for stage, sentiment, n_rows in sorted(stage_counts.collect()):
        by_stage[stage][sentiment] = n_rows
    log_metrics(
        "rows", {stage: sum(counts.values()) for stage, counts in by_stage.items()}
    )
    for stage in STAGES[1:]:
        log_metrics(f"{stage} rows by sentiment", by_stage[stage])
    n_with_hits = group_counts.filter("has_hit").agg(F.sum("count")).first()[0] or 0
    report_coverage(n_with_hits, sum(by_stage["english"].values()))
    return stage_counts


def report_sentiment(
    exports_path: str, word_lists: WordLists, schema: str | None = POST_SCHEMA
) -> DataFrame:
    """Return sentiment counts for CSV exports at the ``complete`` and ``english`` stages."""
    counts = count_classes(
        _score_posts(_read_posts(word_lists.spark, exports_path, schema), word_lists)
    )
    return counts.filter(F.col("stage").isin("complete", "english"))


def run_study(
    exports_path: str,
    word_lists: WordLists,
    schema: str | None = POST_SCHEMA,
    tune_by: str = "accuracy",
) -> StudyResult:
    """Run the full analysis on the CSV exports at ``exports_path``, logging intermediate results.

    With ``schema=None`` the schema is inferred, and only the ``tweet`` column is required.
    """
    scored = _score_posts(
        _read_posts(word_lists.spark, exports_path, schema), word_lists
    )
    posts = materialize(
        with_terms(
            scored, word_lists, F.when(F.col("is_english"), F.col("tweet"))
        ).select(
            "_outcome",
            "tweet_id",
            "is_english",
            "hits",
            "sentiment",
            "merged",
            "label",
            "terms",
        )
    )
    class_counts = count_classes(posts)

    experiment = Experiment(posts.filter("is_english"), ["terms"], tune_by=tune_by)
    model_metrics = experiment.compare()
    topics = materialize(name_topics(experiment.topic_model, experiment.corpus.rows))
    for topic, rows in groupby(sorted(topics.collect()), key=lambda row: row.topic):
        log_metrics(
            f"topic {topic}", {r.term or r.bucket: f"{r.weight:.4f}" for r in rows}
        )
    return StudyResult(class_counts, topics, model_metrics)


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts in the CSV exports per sentiment class, for all languages and English only."""
    tables = Tables(spark, folder)
    return report_sentiment(tables.exports_path, tables)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count collected posts per sentiment class at each stage, from load to train/test split."""
    tables = Tables(spark, folder)
    valid_outcome = nested_literal({}, "struct<reason: string, file: string>")
    return count_classes(
        _score_posts(tables.posts.withColumn("_outcome", valid_outcome), tables)
    )


def sentiment_topic_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compare four classifiers on one test set from the exports to evaluate topic features."""
    tables = Tables(spark, folder)
    metric_cols = ("accuracy", "f1", "weighted_f1", "auc", "accuracy_gain", "f1_gain")
    model_metrics = run_study(tables.exports_path, tables).models
    return model_metrics.select(
        "model", "n_rows", "n_features", *CONFUSION_COLUMNS, *metric_cols
    )


def _read_posts(
    spark: SparkSession, exports_path: str, schema: str | None
) -> DataFrame:
    """Read all records with ``_outcome`` for single-pass counting; invalid ones get null text."""
    posts = as_posts(
        parse_exports(spark, exports_path, schema).select("row.*", parse_outcome())
    )
    return posts.withColumn(
        "tweet", F.when(F.col("_outcome.reason").isNull(), F.col("tweet"))
    )


def _score_posts(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    return with_sentiment(flag_english_posts(posts, word_lists), word_lists)
