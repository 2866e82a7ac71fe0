"""Evaluation metrics for binary classifiers and scores.

Inputs have a ``label`` of 0 or 1 and, as needed, a ``prediction`` of 0 or 1 and a score that is
higher for label 1. Label 1 is the positive class unless stated otherwise.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import nested_literal, safe_divide
from corpuslens.operators.ordering import running_sums

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
ROC_RANGES = 1000


def confusion_counts(predicted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix counts ``(tp, fp, fn, tn)`` for each group."""
    actual_pos = F.col("label") == 1
    predicted_pos = F.col("prediction") == 1
    conditions = (
        actual_pos & predicted_pos,
        ~actual_pos & predicted_pos,
        actual_pos & ~predicted_pos,
        ~actual_pos & ~predicted_pos,
    )
    return predicted.groupBy(*by).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in zip(CONFUSION_COLUMNS, conditions)
        )
    )


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``accuracy``, ``precision``, ``recall``, ``f1`` and ``weighted_f1`` to confusion counts.

    ``weighted_f1`` weights each class's F1 by its support. With a zero denominator, accuracy is
    null and the other metrics are 0.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    total = tp + fp + fn + tn
    f1, negative_f1 = (
        safe_divide(2 * n_correct, 2 * n_correct + fp + fn) for n_correct in (tp, tn)
    )
    return counts_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, total),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": f1,
            "weighted_f1": safe_divide(f1 * (tp + fn) + negative_f1 * (tn + fp), total),
        }
    )


def label_metrics(predicted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return confusion counts, precision, recall and F1, treating each ``label`` as positive."""

    def build_label_counts(label: int, source_cols: Sequence[str]) -> Column:
        fields = (
            F.col(source).alias(name)
            for source, name in zip(source_cols, CONFUSION_COLUMNS)
        )
        return F.struct(F.lit(label).alias("label"), *fields)

    label_counts = F.array(
        build_label_counts(0, ("tn", "fn", "fp", "tp")),
        build_label_counts(1, CONFUSION_COLUMNS),
    )
    per_label_df = confusion_counts(predicted, by).select(*by, F.inline(label_counts))
    return with_metrics(per_label_df).drop("accuracy", "weighted_f1")


def overall_metrics(predicted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(n_rows, accuracy, f1, weighted_f1)`` for each group."""
    n_rows = sum(map(F.col, CONFUSION_COLUMNS)).alias("n_rows")
    metrics_df = with_metrics(confusion_counts(predicted, by))
    return metrics_df.select(*by, n_rows, "accuracy", "f1", "weighted_f1")


def with_gains(metrics_df: DataFrame, baselines: Mapping[str, str]) -> DataFrame:
    """Add each ``model``'s ``accuracy_gain`` (percentage points) and ``f1_gain`` over its baseline.

    ``baselines`` maps challenger models to baseline models. Gains are null for the baselines.
    """
    if set(baselines) & set(baselines.values()):
        raise ValueError("a model cannot be both a challenger and a baseline")
    baseline = nested_literal(dict(baselines), "map<string, string>")[F.col("model")]
    baseline_window = Window.partitionBy(F.coalesce(baseline, "model"))

    def compute_gain(metric: str) -> Column:
        baseline_value = F.max(F.when(baseline.isNull(), F.col(metric))).over(
            baseline_window
        )
        return F.when(baseline.isNotNull(), F.col(metric) - baseline_value)

    return metrics_df.withColumns(
        {"accuracy_gain": 100 * compute_gain("accuracy"), "f1_gain": compute_gain("f1")}
    )


def roc_curve(scored_df: DataFrame, score: str = "score") -> DataFrame:
    """Return ``(rank, threshold, tp, fp, tpr, fpr)`` per distinct score, ranked highest first."""
    counts_df = materialize(_count_labels_by_score(scored_df, score))
    sum_cols = {"rank": F.lit(1), "tp": "n_label1", "fp": "n_label0"}
    return running_sums(counts_df, sum_cols, [F.desc(score)]).select(
        "rank",
        F.col(score).alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", counts_df.agg(F.sum("n_label1")).scalar()).alias("tpr"),
        F.try_divide("fp", counts_df.agg(F.sum("n_label0")).scalar()).alias("fpr"),
    )


def roc_auc(
    scored_df: DataFrame, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(n_label1, n_label0, auc)`` per group. AUC is exact, or null if a class is absent."""
    return _compute_auc(
        _count_labels_by_score(scored_df, score, by),
        score,
        by,
        ["n_label1", "n_label0"],
    )


def approx_roc_auc(
    scored_df: DataFrame, score: str = "score", n_bins: int = ROC_RANGES
) -> DataFrame:
    """Approximate ``roc_auc`` using about ``n_bins`` score bins instead of a global sort.

    Bins are split at quantiles, and each quantile value gets its own bin. A bin with multiple
    distinct scores thus holds at most about ``2 / n_bins`` of the rows, which bounds the error.
    """
    scores_df = materialize(
        scored_df.select("label", (F.col(score) + 0.0).alias("score"))
    )
    n_quantiles = max(n_bins // 2, 1)
    quantiles = scores_df.approxQuantile(
        "score", [(i + 0.5) / n_quantiles for i in range(n_quantiles)], 0.1 / n_bins
    )
    edges = {
        -math.inf,
        0.0,
        math.inf,
        *quantiles,
        *(math.nextafter(q, math.inf) for q in quantiles),
    }
    binned_df = Bucketizer(
        splits=sorted(edges), inputCol="score", outputCol="range"
    ).transform(scores_df)

    # The unpartitioned window has only one row per bin.
    cumulative_window = Window.orderBy(F.desc("range")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    curve_df = _count_labels_by_score(binned_df, "range").withColumn(
        "_found", F.sum("n_label1").over(cumulative_window)
    )
    return _integrate_trapezoids(curve_df, (), ["n_label1", "n_label0"])


def evaluate(
    scored_df: DataFrame, score: str = "margin", by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and the exact ROC ``auc`` for each group in one pass."""
    counts_df = confusion_counts(scored_df, [*by, score]).withColumns(
        {"n_label1": F.col("tp") + F.col("fn"), "n_label0": F.col("fp") + F.col("tn")}
    )
    return _compute_auc(counts_df, score, by, CONFUSION_COLUMNS)


def _count_labels_by_score(
    scored_df: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    return scored_df.groupBy(*by, score).agg(
        F.count_if(F.col("label") == 1).alias("n_label1"),
        F.count_if(F.col("label") == 0).alias("n_label0"),
    )


def _compute_auc(
    counts_df: DataFrame, score: str, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    return _integrate_trapezoids(
        running_sums(counts_df, {"_found": "n_label1"}, [F.desc(score)], by),
        by,
        sum_cols,
    )


def _integrate_trapezoids(
    curve_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute AUC by the trapezoidal rule, using decimals as pair counts can overflow 64 bits."""
    width = F.col("n_label0").cast("decimal(19, 0)")
    twice_area = F.sum(width * (2 * F.col("_found") - F.col("n_label1"))).cast("double")
    auc = F.try_divide(twice_area, 2.0 * F.sum("n_label1") * F.sum("n_label0"))
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols)
    return curve_df.groupBy(*by).agg(*sums, auc.alias("auc"))
