"""Evaluate lexicon-based sentiment against human ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.labels import (
    POSITIVE,
    binary_label,
    merge_neutral,
    sentiment_class,
)
from corpuslens.functions.text import clean_text
from corpuslens.operators import evaluation
from corpuslens.operators.language import UNDETERMINED
from corpuslens.operators.sentiment import sentiment_polarity
from corpuslens.plans.corpus import with_language
from corpuslens.sources.tables import Tables


def rated_posts(tables: Tables) -> DataFrame:
    """Return posts with text and a rating. ``label`` is 0.0 if rated positive, otherwise 1.0."""
    rated = tables.read_texts("rated_tweets").dropna(subset=["tweet", "rating"])
    return rated.withColumn("label", (F.col("rating") != POSITIVE).cast("double"))


def lexicon_predictions(tables: Tables) -> DataFrame:
    """Return the rated posts with the lexicon's ``prediction`` and its ``score`` for label 1."""
    scored = sentiment_polarity(
        rated_posts(tables), "tweet", tables.lexicon, tables.modifiers
    )
    # Subtract from zero instead of negating to avoid producing -0.0.
    return scored.withColumns(
        {"prediction": _lexicon_label(), "score": 0.0 - F.col("polarity")}
    )


def label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lexicon's confusion counts, precision, recall and F1 per label."""
    return evaluation.label_metrics(lexicon_predictions(Tables(spark, folder)))


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lexicon's accuracy, label-1 F1 and weighted F1 per detected language."""
    tables = Tables(spark, folder)
    predictions = with_language(lexicon_predictions(tables), tables).fillna(
        UNDETERMINED, ["lang"]
    )
    return evaluation.overall_metrics(predictions, by=["lang"])


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC curve of lexicon polarity, with one point per distinct score."""
    return evaluation.roc_curve(lexicon_predictions(Tables(spark, folder)))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of lexicon polarity."""
    return evaluation.roc_auc(lexicon_predictions(Tables(spark, folder)))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC of lexicon polarity using about 1,000 score bins."""
    return evaluation.approx_roc_auc(lexicon_predictions(Tables(spark, folder)))


def compare_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the lexicon with and without negators and intensifiers, on raw and cleaned text."""
    tables = Tables(spark, folder)
    variants = F.create_map(
        F.lit(""), F.col("tweet"), F.lit("_cleaned"), clean_text("tweet")
    )
    wide_df = rated_posts(tables).select(
        "label", F.explode(variants).alias("variant", "text")
    )
    scorers = {"modified": tables.modifiers, "plain": None}
    for scorer, modifiers in scorers.items():
        scored = sentiment_polarity(wide_df, "text", tables.lexicon, modifiers)
        wide_df = scored.withColumn(scorer, _lexicon_label())

    predictions = wide_df.unpivot(
        ["label", "variant"], list(scorers), "scorer", "prediction"
    )
    predictions = predictions.withColumn("model", F.concat("scorer", "variant"))
    baselines = {"modified": "plain", "modified_cleaned": "plain_cleaned"}
    return evaluation.with_gains(
        evaluation.overall_metrics(predictions, by=["model"]), baselines
    )


def _lexicon_label() -> Column:
    return binary_label(merge_neutral(sentiment_class("polarity")))
