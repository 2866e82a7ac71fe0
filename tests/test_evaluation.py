"""Tests for metrics and ROC analysis against worked examples and MLlib's evaluators."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from corpuslens.catalog import JOBS
from corpuslens.operators import evaluation
from tests import plain

pytestmark = pytest.mark.usefixtures("many_partitions")

EXAMPLE = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.7),
    (1, 0.6),
    (0, 0.55),
    (1, 0.4),
    (0, 0.3),
]


def make_scored_df(spark, rows):
    df = spark.createDataFrame(
        [(float(y), s) for y, s in rows], "label double, score double"
    )
    return df.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


def make_noisy_rows(n_rows):
    """Generate noisy (label, score) pairs, with about a third of the scores tied at 0.5."""
    rng = random.Random(4)
    labels = [rng.random() < 0.4 for _ in range(n_rows)]
    return [
        (y, 0.5 if rng.random() < 1 / 3 else rng.gauss(0.4 + 0.3 * y, 0.3))
        for y in labels
    ]


def test_metrics_match_worked_example(spark):
    df = make_scored_df(spark, EXAMPLE)
    assert evaluation.overall_metrics(df).first() == pytest.approx(
        (8, 0.625, 8 / 11, 0.6045454)
    )
    label0, label1 = sorted(evaluation.label_metrics(df).collect())
    assert label0 == pytest.approx((0, 1, 1, 2, 4, 0.5, 1 / 3, 0.4))
    assert label1 == pytest.approx((1, 4, 2, 1, 1, 2 / 3, 0.8, 8 / 11))
    points = [
        (point.fp, point.tp) for point in sorted(evaluation.roc_curve(df).collect())
    ]
    assert points == [(0, 1), (1, 2), (1, 3), (1, 4), (2, 4), (2, 5), (3, 5)]
    assert evaluation.roc_auc(df).first() == (5, 3, 0.7)


def test_metrics_match_mllib(spark):
    df = make_scored_df(spark, make_noisy_rows(3000))
    actual = evaluation.with_metrics(evaluation.evaluate(df, "score")).first()
    auc_evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert actual.auc == pytest.approx(auc_evaluator.evaluate(df))
    mllib_names = {"accuracy": "accuracy", "weighted_f1": "f1", "f1": "fMeasureByLabel"}
    for name, mllib_name in mllib_names.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_name, metricLabel=1.0
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(df))


def test_auc_is_computed_per_group(spark):
    df = make_scored_df(spark, make_noisy_rows(900)).withColumn(
        "grp", F.nullif(F.hash("score") % 2, F.lit(0))
    )
    rows = df.collect()
    for group in evaluation.roc_auc(df, by=["grp"]).collect():
        group_rows = [(row.label, row.score) for row in rows if row.grp == group.grp]
        assert group.auc == pytest.approx(plain.auc(*zip(*group_rows)))


@pytest.mark.parametrize("area", [evaluation.roc_auc, evaluation.approx_roc_auc])
def test_auc_requires_both_classes_and_treats_signed_zeros_as_equal(spark, area):
    assert area(make_scored_df(spark, [])).collect() == [(0, 0, None)]
    assert area(make_scored_df(spark, [(1, 0.1), (1, 0.2)])).collect() == [(2, 0, None)]
    assert area(make_scored_df(spark, [(1, 0.0), (0, -0.0)])).collect() == [(1, 1, 0.5)]


@pytest.mark.parametrize(
    "rows",
    [
        make_noisy_rows(8000),
        [(0, 0.5)] * 8000 + [(1, 0.5001), (1, 0.5002), (1, 0.4999)],
    ],
    ids=["noisy", "rare label beside one heavy score"],
)
def test_approx_auc_is_within_tolerance(spark, rows):
    estimate = evaluation.approx_roc_auc(make_scored_df(spark, rows)).first().auc
    assert estimate == pytest.approx(plain.auc(*zip(*rows)), abs=0.003)


@pytest.mark.parametrize("collection", ["medium", "odd", "empty"])
def test_lexicon_approx_auc_is_close_to_exact_auc(spark, request, collection):
    collection_dir = request.getfixturevalue(collection)
    estimate, exact = (
        JOBS[name](spark, collection_dir).first()
        for name in ("approx_roc_auc", "roc_auc")
    )
    assert estimate == pytest.approx(exact, abs=0.003)
