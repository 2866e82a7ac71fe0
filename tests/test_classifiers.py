"""Test classifier training, tuning, comparison, persistence and scoring."""

import logging
import math
import random
import threading
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from corpuslens.catalog import JOBS
from corpuslens.execution import TRAINING_ROWS_PER_PARTITION
from corpuslens.functions.vectors import class_score
from corpuslens.operators import classify
from corpuslens.operators.classify import Hyperparameters, TrainingSet
from corpuslens.operators.splits import train_test_split
from corpuslens.plans.classifiers import MODELS, Experiment
from corpuslens.plans.corpus import labelled_posts
from corpuslens.plans.features import WeightedPosts
from corpuslens.plans.scoring import SentimentModel
from corpuslens.sources.tables import Tables
from tests import builders, plain

CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def make_noisy_examples(spark):
    rng = random.Random(5)
    points = [[rng.gauss(0, scale) for scale in (1, 5, 0.2, 1)] for _ in range(300)]
    rows = [
        (float(x[0] + x[1] / 5 + rng.gauss(0.3, 1) > 0), n % 3, Vectors.dense(x))
        for n, x in enumerate(points)
    ]
    return spark.createDataFrame(rows, ["label", "fold", "features"])


@pytest.fixture(scope="module")
def examples(spark):
    return TrainingSet.of(make_noisy_examples(spark))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows-per-partition setting so a few hundred rows are partitioned like millions."""
    spark.conf.set(TRAINING_ROWS_PER_PARTITION[0], "3")
    yield
    spark.conf.unset(TRAINING_ROWS_PER_PARTITION[0])


def test_training_partitions_scale_with_square_root_of_row_count(
    spark, examples, tiny_tasks
):
    df = make_noisy_examples(spark)
    small_set = TrainingSet.of(df.limit(3))
    large_set = TrainingSet.of(df)
    assert [
        training_set.rows.rdd.getNumPartitions()
        for training_set in (small_set, large_set)
    ] == [1, 10]
    assert large_set.rows.count() == 300

    partitioned_model, reference_model = (
        classify.fit_classifier(e, Hyperparameters(0.5)) for e in (large_set, examples)
    )
    assert partitioned_model.coefficients.toArray() == pytest.approx(
        reference_model.coefficients.toArray()
    )


def test_fits_run_sequentially_when_each_saturates_all_cores(
    spark, tiny_tasks, monkeypatch
):
    large_set = TrainingSet.of(make_noisy_examples(spark))
    original_fit = classify.fit_classifier
    thread_ids = []

    def spy_fit(training_set, setting):
        thread_ids.append(threading.get_ident())
        return original_fit(training_set, setting)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(classify, "fit_classifier", spy_fit)
    scores = classify.cross_validate(
        large_set, [Hyperparameters(max_iter=1)], folds=3
    ).collect()
    assert [row.n_valid for row in scores] == [100] * 3
    assert thread_ids == thread_ids[:1] * 3


def test_predict_matches_model_transform(examples):
    model = classify.fit_classifier(examples)
    expected_df = model.transform(examples.rows).select(
        class_score("rawPrediction"), class_score("probability"), "prediction"
    )
    actual_df = classify.predict(model, examples.rows).select(
        "margin", "probability", "prediction"
    )
    assert np.array(actual_df.collect()) == pytest.approx(
        np.array(expected_df.collect())
    )


def test_predict_works_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    examples = TrainingSet.of(make_noisy_examples(session))
    assert (
        len(
            classify.predict(classify.fit_classifier(examples), examples.rows).collect()
        )
        == 300
    )


def test_single_class_fit_predicts_smoothed_log_odds(examples):
    positives_df = examples.rows.filter("label = 1")
    scored_df = classify.predict(
        classify.fit_classifier(TrainingSet.of(positives_df)), examples.rows
    )
    margins = [row.margin for row in scored_df.select("margin").distinct().collect()]
    assert margins == pytest.approx([math.log(positives_df.count() + 1)])


def test_cross_validation_matches_mllib(examples):
    grid = [
        Hyperparameters(0, 0, 1),
        Hyperparameters(0, 0.5, 1),
        Hyperparameters(0.1, 0.5, 10),
        Hyperparameters(2, 1, 5),
    ]
    grid += [Hyperparameters(0, 0, 10), Hyperparameters(2, 1, 10)]
    estimator = LogisticRegression()
    params = (estimator.regParam, estimator.elasticNetParam, estimator.maxIter)
    mllib_cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[dict(zip(params, setting)) for setting in grid],
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=3,
        foldCol="fold",
        parallelism=6,
    ).fit(examples.rows)

    scores = classify.cross_validate(examples, grid, folds=3).collect()
    mean_accuracies = [
        mean(row.accuracy for row in scores if row[:3] == setting) for setting in grid
    ]
    assert mean_accuracies == pytest.approx(mllib_cv_model.avgMetrics)
    assert classify.tune_classifier(examples, grid, 3).cv_accuracy == pytest.approx(
        max(mean_accuracies)
    )


def test_tuning_breaks_ties_by_smallest_hyperparameters_and_supports_auc(examples):
    tied_grid = [
        Hyperparameters(3, 1, 5),
        Hyperparameters(2, 1, 10),
        Hyperparameters(2, 1, 5),
    ]
    assert classify.tune_classifier(examples, tied_grid, 3).setting == Hyperparameters(
        2, 1, 5
    )

    # With an L2 penalty this strong the predicted class is constant, but scores still rank the rows.
    high_penalty_grid = [Hyperparameters(2, 1, 5), Hyperparameters(1000, 0, 5)]
    assert (
        classify.tune_classifier(examples, high_penalty_grid, 3).setting
        == high_penalty_grid[0]
    )
    assert (
        classify.tune_classifier(examples, high_penalty_grid, 3, metric="auc").setting
        == high_penalty_grid[1]
    )


def test_cross_validation_rejects_out_of_range_folds(examples):
    with pytest.raises(ValueError, match="fold"):
        classify.cross_validate(examples, folds=2)


@pytest.mark.parametrize("collection", ["medium", "odd", "empty"])
def test_baseline_metrics_match_predictions(spark, request, collection):
    folder = request.getfixturevalue(collection)
    predictions = JOBS["classifier_predictions"](spark, folder).collect()
    split_metrics = JOBS["baseline_classifier"](spark, folder).collect()

    labels = Counter((post["tweet_id"], post["label"]) for post in plain.corpus(folder))
    assert Counter((row.tweet_id, row.label) for row in predictions) == labels
    assert sorted(metrics.side for metrics in split_metrics) == ["test", "train"]
    for metrics in split_metrics:
        split_rows = [row for row in predictions if row.side == metrics.side]
        counts = Counter((row.label, row.prediction) for row in split_rows)
        assert metrics.n_rows == len(predictions)
        assert [metrics[name] for name in CONFUSION_CELLS] == [
            counts[cell] for cell in CONFUSION_CELLS.values()
        ]
        assert metrics.auc == pytest.approx(
            plain.auc([r.label for r in split_rows], [r.margin for r in split_rows])
        )
        if collection == "medium":
            assert metrics.auc > 0.7
            assert metrics.accuracy > max(
                metrics.tp + metrics.fn, metrics.fp + metrics.tn
            ) / len(split_rows)


@pytest.mark.parametrize("collection", ["medium", "planted"])
def test_tuned_model_uses_best_hyperparameters_and_roc_curve_matches_auc(
    spark, request, collection
):
    folder = request.getfixturevalue(collection)
    fold_accuracies = defaultdict(list)
    for row in JOBS["cross_validation_scores"](spark, folder).collect():
        fold_accuracies[row[:3]].append(row.accuracy)
    assert {
        setting: len(accuracies) for setting, accuracies in fold_accuracies.items()
    } == dict.fromkeys(classify.PARAM_GRID, 10)

    tuned = JOBS["tuned_classifier"](spark, folder).first()
    best_setting = max(
        sorted(fold_accuracies), key=lambda setting: mean(fold_accuracies[setting])
    )
    assert (tuned.penalty, tuned.l1_mix, tuned.max_iter) == best_setting
    assert tuned.cv_accuracy == pytest.approx(mean(fold_accuracies[best_setting]))
    assert tuned.auc > 0.75

    roc_curve = sorted(JOBS["tuned_roc_curve"](spark, folder).collect())
    auc = np.trapezoid(
        [0, *(p.tpr for p in roc_curve)], [0, *(p.fpr for p in roc_curve)]
    )
    assert auc == pytest.approx(tuned.auc)
    assert (roc_curve[-1].tp, roc_curve[-1].fp) == (
        tuned.tp + tuned.fn,
        tuned.fp + tuned.tn,
    )


@pytest.mark.parametrize(
    "name, baseline",
    [
        ("topic_enhanced_classifier", "baseline_classifier"),
        ("tuned_topic_classifier", "tuned_classifier"),
    ],
)
def test_enhanced_models_are_evaluated_on_baseline_test_set(
    spark, medium, name, baseline
):
    (enhanced,) = JOBS[name](spark, medium).collect()
    (base,) = [
        row for row in JOBS[baseline](spark, medium).collect() if row[0] != "train"
    ]

    assert enhanced.n_features == 40_010
    assert enhanced.tp + enhanced.fn == base.tp + base.fn
    assert enhanced.fp + enhanced.tn == base.fp + base.tn
    assert enhanced.accuracy_gain == pytest.approx(
        100 * (enhanced.accuracy - base.accuracy)
    )
    assert enhanced.f1_gain == pytest.approx(enhanced.f1 - base.f1)
    assert enhanced.auc > 0.7


@pytest.mark.parametrize("collection", ["odd", "empty"])
def test_compares_all_models_on_small_or_empty_input(spark, request, collection):
    folder = request.getfixturevalue(collection)
    models = JOBS["compare_models"](spark, folder).collect()
    n_test = sum(
        row.n_test for row in JOBS["split_class_balance"](spark, folder).collect()
    )
    assert sorted(row.model for row in models) == sorted(MODELS)
    assert {sum(row[cell] for cell in CONFUSION_CELLS) for row in models} == {n_test}
    assert {row.n_rows for row in models} == {len(plain.corpus(folder))}


def test_train_only_prevents_test_set_leakage_into_features(spark, planted):
    tables = Tables(spark, planted)
    posts_df = train_test_split(labelled_posts(tables.posts, tables), "tweet_id")
    altered_terms = F.when(F.col("side") == "test", F.lit(["tram"])).otherwise(
        F.col("terms")
    )
    before, after = (
        Experiment(df, train_only=True).topic_model.topics
        for df in (posts_df, posts_df.withColumn("terms", altered_terms))
    )
    assert np.allclose(before, after)


def test_classifier_weights_minimize_regularized_loss(spark, planted):
    weights = sorted(JOBS["classifier_weights"](spark, planted).collect())
    tables = Tables(spark, planted)
    rows = WeightedPosts.of(
        labelled_posts(tables.posts, tables), ["label"]
    ).rows.collect()
    x = np.array(
        [[1, *row.features.toArray()[[w.bucket for w in weights[1:]]]] for row in rows]
    )
    y = np.array([row.label for row in rows])
    variance = x.var(axis=0, ddof=1)

    def loss(w):
        return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + 0.25 * variance @ w**2

    optimal_weights = np.zeros(x.shape[1])
    for _ in range(10):
        p = 1 / (1 + np.exp(-x @ optimal_weights))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + np.diag(0.5 * variance)
        optimal_weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + 0.5 * variance * optimal_weights
        )

    assert loss(np.array([w.weight for w in weights])) - loss(optimal_weights) < 1e-7
    assert weights[0][:2] == (-1, None)
    assert {w.term: w.weight for w in weights}["good"] < 0


def test_classifier_weights_are_empty_without_both_classes(spark, tmp_path, empty):
    folder = builders.write(
        tmp_path, tweets=[builders.make_post(n, "the good news") for n in range(5)]
    )
    assert JOBS["classifier_weights"](spark, folder).isEmpty()
    assert JOBS["classifier_weights"](spark, empty).isEmpty()


def test_study_learns_synthetic_labels_and_logs_each_step(spark, planted, caplog):
    with caplog.at_level(logging.INFO, "corpuslens"):
        models = {
            row.model: row
            for row in JOBS["sentiment_topic_study"](spark, planted).collect()
        }

    feature_counts = {
        "base": 40_000,
        "enhanced": 40_010,
        "tuned": 40_000,
        "enhanced_tuned": 40_010,
    }
    assert {name: row.n_features for name, row in models.items()} == feature_counts
    assert len({(row.tp + row.fn, row.fp + row.tn) for row in models.values()}) == 1
    assert all(row.auc > 0.9 for row in models.values())
    assert {name for name, row in models.items() if row.f1_gain is None} == {
        "base",
        "tuned",
    }
    for log_fragment in [
        "loaded=",
        "complete rows by",
        "topic 9",
        "of tuned",
        "of enhanced_tuned",
    ]:
        assert log_fragment in caplog.text


def test_model_save_and_load_preserves_scores(spark, planted, tmp_path):
    tables = Tables(spark, planted)
    posts_df = labelled_posts(tables.posts, tables)
    model = SentimentModel.fit(posts_df)
    model.save(spark, str(tmp_path))
    reloaded = SentimentModel.load(spark, str(tmp_path))
    before_df, after_df = (
        m.score(posts_df).select("tweet", "probability") for m in (model, reloaded)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


@pytest.mark.parametrize("collection", ["medium", "planted"])
def test_export_scoring_flags_new_posts_and_meets_auc_threshold(
    spark, request, collection
):
    folder = request.getfixturevalue(collection)
    scored = JOBS["score_new_exports"](spark, folder).collect()
    known_ids = {post["tweet_id"] for post in plain.read(folder, "tweets")}
    new_rows = [row for row in scored if row.is_new]

    labelled = JOBS["stream_labelled_exports"](spark, folder).collect()
    expected = Counter((row.tweet_id, row.sentiment - 1) for row in labelled)
    assert Counter((row.tweet_id, row.label) for row in scored) == expected
    assert all(row.is_new == (row.tweet_id not in known_ids) for row in scored)
    assert all(row.prediction == (row.probability > 0.5) for row in scored)
    assert (
        plain.auc(
            [row.label for row in new_rows], [row.probability for row in new_rows]
        )
        > 0.8
    )


def test_rated_classifier_has_no_test_set_leakage(spark, planted, tmp_path):
    before = JOBS["rated_sentiment_classifier"](spark, planted).collect()
    test_rows = {row.tweet_id: row for row in before if row.side == "test"}
    assert (
        plain.auc(*zip(*((row.label, row.probability) for row in test_rows.values())))
        > 0.95
    )

    altered_rows = [
        (
            row | {"tweet": "ballot clinic train", "rating": 1}
            if row["tweet_id"] in test_rows
            else row
        )
        for row in plain.read(planted, "rated_tweets")
    ]
    invalid_rows = [(1, None, 1), (2, "the good", None)]
    folder = builders.write(tmp_path, rated_tweets=altered_rows + invalid_rows)
    after = JOBS["rated_sentiment_classifier"](spark, folder).collect()
    assert len(after) == len(before)
    assert {row for row in after if row.side == "train"} == set(before) - set(
        test_rows.values()
    )
