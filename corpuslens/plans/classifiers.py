"""Untuned and tuned sentiment classifiers on TF-IDF, with and without topic features.

All four use the same train/test split, so their test results can be compared row for row. The IDF
and topic models are unsupervised and fitted on the whole corpus; test labels are only used for
evaluation.
"""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import run_concurrently, materialize
from corpuslens.operators import evaluation
from corpuslens.operators.classify import (
    UNPENALISED,
    Hyperparameters,
    TrainingSet,
    TunedClassifier,
    cross_validate,
    feature_weights,
    fit_classifier,
    predict,
    tune_classifier,
)
from corpuslens.operators.evaluation import CONFUSION_COLUMNS
from corpuslens.operators.features import get_top_bucket_terms
from corpuslens.operators.frames import create_small_dataframe
from corpuslens.operators.splits import TEST, TRAIN, filter_split, train_test_split
from corpuslens.operators.topics import TopicModel
from corpuslens.plans.corpus import POST_VERSION_KEY, labelled_posts
from corpuslens.plans.features import WeightedPosts
from corpuslens.plans.topics import fit_topic_model, with_topic_features
from corpuslens.reporting import log_metrics
from corpuslens.sources.tables import Tables

MODELS = ("base", "enhanced", "tuned", "enhanced_tuned")
# Maps each model that uses topic features to the baseline it is compared against.
ENHANCED_TO_BASELINE = {"enhanced": "base", "enhanced_tuned": "tuned"}
TUNED_MODELS = ("tuned", "enhanced_tuned")

# Regularisation makes the optimal weights unique, and therefore interpretable.
INTERPRETABLE_SETTING = Hyperparameters(penalty=0.5)

_MODEL_SCHEMA = """
    model string, n_features int, penalty double, l1_mix double, max_iter int, cv_accuracy double
"""
_UNTUNED_METRICS = (*CONFUSION_COLUMNS, "accuracy", "precision", "recall", "f1", "auc")
_TUNING_COLUMNS = (*Hyperparameters._fields, "cv_accuracy")
_TUNED_METRICS = (
    *_TUNING_COLUMNS,
    *CONFUSION_COLUMNS,
    "accuracy",
    "f1",
    "weighted_f1",
    "auc",
)
_GAIN_COLUMNS = ("accuracy_gain", "f1_gain")


class Experiment:
    """A labelled corpus with TF-IDF features and a train/test split, for evaluating the four models.

    With ``train_only``, the IDF and topic models are fitted on the train split only. Rows with the
    same ``key`` are assigned to the same split and fold. ``tune_by`` is ``accuracy`` or ``auc``.
    """

    def __init__(
        self,
        labelled: DataFrame,
        keep_cols: Sequence[str] = (),
        train_only: bool = False,
        key: str = "tweet_id",
        tune_by: str = "accuracy",
    ):
        self.spark = labelled.sparkSession
        self._tune_by = tune_by
        self._fit_on = F.col("side") == TRAIN if train_only else F.lit(True)
        split_df = train_test_split(labelled, key)
        self.corpus = WeightedPosts.of(
            split_df, [*keep_cols, "label", "side", "fold"], self._fit_on
        )

    @cached_property
    def topic_model(self) -> TopicModel:
        return fit_topic_model(self.corpus.rows.filter(self._fit_on))

    def rows(self, with_topics: bool = False) -> DataFrame:
        """Return the corpus with TF-IDF ``features``, optionally including the topic distribution."""
        if not with_topics:
            return self.corpus.rows
        enhanced = with_topic_features(self.topic_model, self.corpus.rows)
        enhanced = enhanced.drop("tf", "features", "mix").withColumnRenamed(
            "assembled", "features"
        )
        return materialize(enhanced)

    def compare(self, models: Sequence[str] = MODELS) -> DataFrame:
        """Return hyperparameters, test metrics, gain over baseline and ``train_accuracy`` per model."""
        families = [
            [m for m in models if (m in ENHANCED_TO_BASELINE) == uses_topics]
            for uses_topics in (False, True)
        ]
        results = run_concurrently(self.spark, self._try_family, filter(None, families))
        model_info, predictions = (
            reduce(DataFrame.unionByName, dfs) for dfs in zip(*results)
        )
        train_confusion = evaluation.confusion_counts(
            filter_split(predictions, TRAIN), ["model"]
        )
        train_accuracy = evaluation.with_metrics(train_confusion).select(
            "model", "accuracy"
        )
        metrics = _compute_group_metrics(
            filter_split(predictions, TEST), model_info, "model"
        ).join(
            train_accuracy.withColumnRenamed("accuracy", "train_accuracy"),
            "model",
            "left",
        )
        return evaluation.with_gains(metrics, ENHANCED_TO_BASELINE).select(
            "*", self.corpus.size
        )

    def _try_family(self, models: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Fit models that share a feature set and return their hyperparameters and predictions."""
        features_df = self.rows(with_topics=models[0] in ENHANCED_TO_BASELINE)
        training_set = _build_training_set(features_df)

        def train(name: str) -> TunedClassifier:
            if name not in TUNED_MODELS:
                return TunedClassifier(fit_classifier(training_set), UNPENALISED)
            tuned = tune_classifier(training_set, metric=self._tune_by)
            log_metrics(f"setting of {name}", tuned.setting._asdict())
            return tuned

        fits = list(zip(models, run_concurrently(self.spark, train, models)))
        model_info = [
            (name, training_set.width, *fit.setting, fit.cv_accuracy)
            for name, fit in fits
        ]
        output_cols = ("side", "label", "margin", "prediction")
        predictions = (
            predict(fit.model, features_df).select(
                F.lit(name).alias("model"), *output_cols
            )
            for name, fit in fits
        )
        return create_small_dataframe(self.spark, model_info, _MODEL_SCHEMA), reduce(
            DataFrame.union, predictions
        )


def metrics_by_split(predictions: DataFrame) -> DataFrame:
    """Compute all metrics for the train and test splits, returning a row even for an empty split."""
    splits = create_small_dataframe(
        predictions.sparkSession, [(TRAIN,), (TEST,)], "side string"
    )
    return _compute_group_metrics(predictions, splits, "side")


def baseline_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return train and test metrics for the unregularised TF-IDF classifier."""
    experiment = _build_experiment(spark, folder)
    metrics = metrics_by_split(_baseline_predictions(experiment))
    return metrics.select("side", experiment.corpus.size, *_UNTUNED_METRICS)


def classifier_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline classifier's margin, probability and prediction for each corpus post."""
    predictions = _baseline_predictions(
        _build_experiment(spark, folder, POST_VERSION_KEY)
    )
    return predictions.select(
        *POST_VERSION_KEY, "label", "side", "margin", "probability", "prediction"
    )


def cross_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return validation accuracy and ROC AUC for the eight parameter sets on each of ten folds."""
    experiment = _build_experiment(spark, folder)
    return cross_validate(_build_training_set(experiment.rows())).select(
        *Hyperparameters._fields,
        "fold",
        experiment.corpus.size,
        "n_valid",
        "n_correct",
        "accuracy",
        "auc",
    )


def tuned_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best hyperparameters from a ten-fold grid search on TF-IDF, with test metrics."""
    return (
        _build_experiment(spark, folder)
        .compare(["tuned"])
        .select("model", "n_rows", *_TUNED_METRICS)
    )


def tuned_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tuned classifier's ROC curve on the test split, one point per distinct margin."""
    features_df = _build_experiment(spark, folder).rows()
    tuned = tune_classifier(_build_training_set(features_df))
    return evaluation.roc_curve(
        predict(tuned.model, filter_split(features_df, TEST)), "margin"
    )


def topic_enhanced_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return test metrics and gain over baseline for the classifier on TF-IDF and topic features."""
    result = _compare_with_baseline(_build_experiment(spark, folder), "enhanced")
    return result.select(
        "model", "n_rows", "n_features", *_UNTUNED_METRICS, *_GAIN_COLUMNS
    )


def tuned_topic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the tuned classifier with topic features against the tuned TF-IDF baseline."""
    result = _compare_with_baseline(_build_experiment(spark, folder), "enhanced_tuned")
    return result.select(
        "model", "n_rows", "n_features", *_TUNED_METRICS, *_GAIN_COLUMNS
    )


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the hyperparameters and metrics of all four classifiers on the collected posts."""
    columns = (*_TUNING_COLUMNS, *_UNTUNED_METRICS, "weighted_f1", *_GAIN_COLUMNS)
    return (
        _build_experiment(spark, folder)
        .compare()
        .select("model", "n_rows", "n_features", *columns)
    )


def classifier_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return a regularised classifier's weight and the top term for each non-empty hash bucket.

    Bucket -1 is the intercept, and positive weights favour the "not positive" class. The result is
    empty unless the corpus contains both labels.
    """
    tables = Tables(spark, folder)
    corpus = WeightedPosts.of(labelled_posts(tables.posts, tables), ["label", "terms"])
    training_set = TrainingSet.of(corpus.rows)
    weights = feature_weights(
        spark, fit_classifier(training_set, INTERPRETABLE_SETTING)
    )
    term_weights = (
        weights.withColumnRenamed("feature", "bucket")
        .join(get_top_bucket_terms(corpus.rows), "bucket", "left")
        .filter(F.col("term").isNotNull() | (F.col("bucket") < 0))
        .select("bucket", "term", "weight")
    )
    return term_weights if training_set.has_both_labels else term_weights.limit(0)


def _build_experiment(
    spark: SparkSession, folder: str, keep_cols: Sequence[str] = ()
) -> Experiment:
    tables = Tables(spark, folder)
    return Experiment(labelled_posts(tables.posts, tables), keep_cols)


def _build_training_set(features_df: DataFrame) -> TrainingSet:
    training_set = TrainingSet.of(filter_split(features_df, TRAIN))
    log_metrics(
        "train rows by label",
        {label: training_set.label_counts[label] for label in (0, 1)},
    )
    return training_set


def _baseline_predictions(experiment: Experiment) -> DataFrame:
    features_df = experiment.rows()
    return predict(fit_classifier(_build_training_set(features_df)), features_df)


def _compare_with_baseline(experiment: Experiment, model: str) -> DataFrame:
    return experiment.compare([ENHANCED_TO_BASELINE[model], model]).filter(
        F.col("model") == model
    )


def _compute_group_metrics(
    predictions: DataFrame, groups: DataFrame, key: str
) -> DataFrame:
    """Add all metrics to each row of ``groups``, including groups with no predictions."""
    counts = groups.join(
        evaluation.evaluate(predictions, by=[key]), key, "left"
    ).fillna(0, CONFUSION_COLUMNS)
    return evaluation.with_metrics(counts)
