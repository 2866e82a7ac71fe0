"""End-to-end analysis of CSV files with an unknown schema, given only the text column's name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import run_concurrently, materialize, new_scratch_path
from corpuslens.operators import topics
from corpuslens.operators.classify import TrainingSet, predict, tune_classifier
from corpuslens.operators.evaluation import CONFUSION_COLUMNS, roc_curve
from corpuslens.operators.profiling import is_complete
from corpuslens.operators.splits import TEST, TRAIN, filter_split
from corpuslens.operators.terms import term_counts, top_terms
from corpuslens.plans.classifiers import Experiment, metrics_by_split
from corpuslens.plans.corpus import flag_english_posts, with_sentiment, with_terms
from corpuslens.plans.language import with_trained_language
from corpuslens.plans.lexicon import report_coverage
from corpuslens.plans.topics import fit_topic_model, name_topics
from corpuslens.plans.word_topics import (
    WordCorpus,
    fit_topic_counts,
    score_topic_counts,
)
from corpuslens.reporting import log_metrics
from corpuslens.sources.csv_records import parse_outcome, parse_exports, report_outcomes
from corpuslens.sources.snapshots import ROWS, Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists

Results = dict[str, DataFrame]


def analyse_csv(
    exports_path: str, text_col: str, word_lists: WordLists, output_path: str
) -> Snapshots:
    """Analyse the complete English records of any CSV files and publish the results as one snapshot.

    Column types are inferred. ``text_col`` is also the split key, so identical texts are assigned
    to the same split. The snapshot's tables are:

    ``rows``           train and test metrics of a classifier tuned by ROC AUC
    ``roc_curve``      the classifier's ROC curve on the test split
    ``word_cloud``     the most frequent terms
    ``topics``         ten topics with their highest-weighted terms
    ``top_texts``      the most representative texts for each topic
    ``topic_search``   coherence scores for models with 2 to 10 topics, with the best one flagged
    """
    posts = _load_labelled_records(exports_path, text_col, word_lists)
    counts = _count(posts)
    corpus = posts.filter("is_english")
    features_df = Experiment(corpus, ["tweet", "terms"], key="tweet").rows()
    steps = [
        lambda: _search_topics(corpus),
        lambda: _classify(features_df, counts),
        lambda: _describe_corpus(features_df),
    ]
    step_results = run_concurrently(word_lists.spark, lambda step: step(), steps)
    store = Snapshots(word_lists.spark, output_path)
    store.publish(
        **{name: table for results in step_results for name, table in results.items()}
    )
    return store


def schemaless_csv_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse the exports using an inferred schema and the trained language filter."""
    tables = with_trained_language(Tables(spark, folder))
    return analyse_csv(
        tables.exports_path, "tweet", tables, new_scratch_path(spark, "analysis")
    ).read()


def _load_labelled_records(
    exports_path: str, text_col: str, word_lists: WordLists
) -> DataFrame:
    """Load and label all records, nulling the text of incomplete or non-English ones."""
    records = parse_exports(word_lists.spark, exports_path, schema=None).select(
        "row.*", parse_outcome()
    )
    if text_col not in records.columns:
        raise ValueError(
            f"the exports at {exports_path} have no column named {text_col}"
        )
    complete = F.col("_outcome.reason").isNull() & is_complete(records)
    tweet = F.when(complete, F.struct("*")[text_col].cast("string"))
    texts = records.select(
        "_outcome", complete.alias("is_complete"), tweet.alias("tweet")
    )
    flagged = flag_english_posts(texts, word_lists)
    masked = flagged.withColumn("tweet", F.when(F.col("is_english"), F.col("tweet")))
    labelled = with_terms(with_sentiment(masked, word_lists), word_lists)
    output_cols = (
        "_outcome",
        "is_complete",
        "is_english",
        "tweet",
        "hits",
        "label",
        "terms",
    )
    return materialize(labelled.select(*output_cols))


def _count(posts: DataFrame) -> dict[str, int]:
    report_outcomes(posts.groupBy("_outcome").count())
    counts_df = posts.agg(
        F.count_if(F.col("_outcome.reason").isNull()).alias("n_loaded"),
        F.count_if("is_complete").alias("n_complete"),
        F.count_if("is_english").alias("n_rows"),
        F.count_if(F.col("is_english") & (F.col("label") == 1)).alias("n_label1"),
        F.count_if(F.col("hits") > 0).alias("n_hit"),
    )
    counts = counts_df.first().asDict()
    report_coverage(counts.pop("n_hit"), counts["n_rows"])
    log_metrics("rows", counts)
    return counts


def _classify(features_df: DataFrame, counts: dict[str, int]) -> Results:
    tuned = tune_classifier(
        TrainingSet.of(filter_split(features_df, TRAIN)), metric="auc"
    )
    predictions = predict(tuned.model, features_df)
    summary = metrics_by_split(predictions).select(
        "side",
        *(F.lit(n).cast("bigint").alias(name) for name, n in counts.items()),
        *(F.lit(value).alias(name) for name, value in tuned.setting._asdict().items()),
        F.lit(tuned.cv_auc).cast("double").alias("cv_auc"),
        *CONFUSION_COLUMNS,
        "accuracy",
        "auc",
    )
    return {
        ROWS: summary,
        "roc_curve": roc_curve(filter_split(predictions, TEST), "margin"),
    }


def _describe_corpus(features_df: DataFrame) -> Results:
    model = fit_topic_model(features_df)
    distributions = topics.topic_distribution(model, features_df)
    return {
        "word_cloud": top_terms(term_counts(features_df)),
        "topics": name_topics(model, features_df),
        "top_texts": topics.top_documents(distributions, model.k, "tweet", ["label"]),
    }


def _search_topics(corpus: DataFrame) -> Results:
    word_corpus = WordCorpus.of(corpus)
    return {
        "topic_search": score_topic_counts(word_corpus, fit_topic_counts(word_corpus))
    }
