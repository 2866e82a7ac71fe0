"""Binary logistic regression, tuned by cross-validation over the folds of a keyed split."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product
from statistics import mean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import (
    cached,
    run_concurrently,
    materialize,
    repartition_deterministically,
    get_training_partition_count,
)
from corpuslens.functions.vectors import (
    alias_with_vector_size,
    vector_indices,
    vector_sum,
    vector_values,
)
from corpuslens.operators.evaluation import (
    CONFUSION_COLUMNS,
    confusion_counts,
    evaluate,
)
from corpuslens.operators.features import create_zero_vectors, vector_width
from corpuslens.operators.frames import create_small_dataframe
from corpuslens.operators.splits import NUM_FOLDS


class Hyperparameters(NamedTuple):
    """Regularisation strength on standardised features, L1 ratio and iteration limit.

    Ties during tuning are broken by ascending tuple order.
    """

    penalty: float = 0.0
    l1_mix: float = 0.0
    max_iter: int = 100

    @property
    def objective(self) -> tuple[float, float]:
        """The parameters that define the loss. The L1 ratio is ignored when the penalty is 0."""
        return self.penalty, self.l1_mix if self.penalty else 0.0


UNPENALISED = Hyperparameters()
# The tuning grid: regularisation strengths, L1 ratios and iteration limits.
PARAM_GRID = tuple(
    Hyperparameters(*values) for values in product((0.0, 0.5), (0.0, 0.5), (5, 10))
)


@dataclass(frozen=True)
class TrainingSet:
    """``(label, fold, features)`` rows, deterministically partitioned for reproducible fits."""

    rows: DataFrame
    width: int
    counts: dict[tuple[int | None, float], int]

    @classmethod
    def of(cls, df: DataFrame, features_col: str = "features") -> "TrainingSet":
        """Build a training set from ``label``, ``features_col`` and an optional ``fold`` column."""
        width = vector_width(df, features_col)
        fold = F.col("fold") if "fold" in df.columns else F.lit(None).cast("int")
        train_df = df.select(
            "label",
            fold.alias("fold"),
            alias_with_vector_size(features_col, "features", width),
        )
        count_rows = train_df.groupBy("fold", "label").count().collect()
        counts = {(fold, label): n for fold, label, n in count_rows}
        n_partitions = get_training_partition_count(
            df.sparkSession, sum(counts.values())
        )
        return cls(repartition_deterministically(train_df, n_partitions), width, counts)

    def without_fold(self, fold: int) -> "TrainingSet":
        counts = {key: n for key, n in self.counts.items() if key[0] != fold}
        return TrainingSet(self.rows.filter(F.col("fold") != fold), self.width, counts)

    @property
    def label_counts(self) -> Counter:
        totals = Counter()
        for (_, label), n in self.counts.items():
            totals[label] += n
        return totals

    @property
    def has_both_labels(self) -> bool:
        return len(self.label_counts) > 1


class TunedClassifier(NamedTuple):
    """A model fitted on all training rows, with its hyperparameters and mean validation scores."""

    model: LogisticRegressionModel
    setting: Hyperparameters
    cv_accuracy: float | None = None
    cv_auc: float | None = None


def fit_classifier(
    training_set: TrainingSet, params: Hyperparameters = UNPENALISED
) -> LogisticRegressionModel:
    """Fit a model with an intercept, falling back to smoothed priors if either class is absent."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=params.penalty,
        elasticNetParam=params.l1_mix,
        maxIter=params.max_iter,
    )
    if training_set.has_both_labels:
        return estimator.fit(training_set.rows)

    # MLlib fails on empty input and produces an infinite intercept on single-class input.
    counts = training_set.label_counts
    weight = F.when(F.col("id") == 1, counts[1] + 1).otherwise(counts[0] + 1)
    priors_df = create_zero_vectors(
        training_set.rows.sparkSession, "features", training_set.width, rows=2
    )
    priors_df = priors_df.withColumns(
        {"label": F.col("id").cast("double"), "weight": weight}
    )
    return estimator.setWeightCol("weight").fit(priors_df)


def predict(
    model: LogisticRegressionModel, df: DataFrame, features_col: str = "features"
) -> DataFrame:
    """Add ``margin`` (log-odds) and ``probability`` for label 1, and a binary ``prediction``."""
    # model.transform would serialize the training summary, including the session, with the tasks.
    # On Spark 4.1 that fails in any session that has used an Observation.
    weights = Vectors.dense(model.coefficients.toArray())
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol=features_col, outputCol="_products"
    )
    margin = vector_sum("_products") + model.intercept
    return _with_predictions(
        scaler.transform(df).withColumn("margin", margin).drop("_products")
    )


def feature_weights(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """Return ``(feature, weight)`` on the original feature scale; feature -1 is the intercept."""
    weights = np.append(model.intercept, model.coefficients.toArray())
    feature_ids = np.arange(-1, len(weights) - 1, dtype=np.int32)
    return spark.createDataFrame(pa.table({"feature": feature_ids, "weight": weights}))


def cross_validate(
    training_set: TrainingSet,
    grid: Sequence[Hyperparameters] = PARAM_GRID,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Return validation metrics for each hyperparameter combination and fold.

    Output columns: ``(penalty, l1_mix, max_iter, fold, n_valid, n_correct, accuracy, auc)``.
    """
    metrics_df = evaluate(
        _score_out_of_fold(training_set, grid, folds), by=["candidate", "fold"]
    )
    grid_df = create_small_dataframe(
        training_set.rows.sparkSession,
        [
            (_get_candidate_index(grid, p), *p, fold)
            for p in grid
            for fold in range(folds)
        ],
        "candidate int, penalty double, l1_mix double, max_iter int, fold int",
    )
    n_valid = sum(map(F.col, CONFUSION_COLUMNS))
    n_correct = F.col("tp") + F.col("tn")
    return (
        grid_df.join(metrics_df, ["candidate", "fold"], "left")
        .fillna(0, CONFUSION_COLUMNS)
        .select(
            *Hyperparameters._fields,
            "fold",
            n_valid.alias("n_valid"),
            n_correct.alias("n_correct"),
            F.try_divide(n_correct, n_valid).alias("accuracy"),
            "auc",
        )
    )


def tune_classifier(
    training_set: TrainingSet,
    grid: Sequence[Hyperparameters] = PARAM_GRID,
    folds: int = NUM_FOLDS,
    metric: str = "accuracy",
) -> TunedClassifier:
    """Select hyperparameters by mean validation ``accuracy`` or ``auc``, then refit on all rows."""
    if metric not in ("accuracy", "auc"):
        raise ValueError(f"metric must be accuracy or auc, not {metric}")
    compute_metrics = evaluate if metric == "auc" else confusion_counts
    metrics_df = compute_metrics(
        _score_out_of_fold(training_set, grid, folds), by=["candidate", "fold"]
    )

    # Use exact fractions so that equal accuracies tie regardless of fold order.
    scores = {"accuracy": defaultdict(list), "auc": defaultdict(list)}
    for row in metrics_df.collect():
        n_valid = sum(row[name] for name in CONFUSION_COLUMNS)
        scores["accuracy"][row.candidate].append(Fraction(row.tp + row.tn, n_valid))
        if metric == "auc" and row.auc is not None:
            scores["auc"][row.candidate].append(row.auc)

    best_params = max(
        sorted(grid),
        key=lambda p: mean(scores[metric][_get_candidate_index(grid, p)] or [0]),
    )
    fold_scores = (
        scores[name][_get_candidate_index(grid, best_params)]
        for name in ("accuracy", "auc")
    )
    mean_scores = (float(mean(values)) if values else None for values in fold_scores)
    return TunedClassifier(
        fit_classifier(training_set, best_params), best_params, *mean_scores
    )


def _get_candidate_index(
    grid: Sequence[Hyperparameters], params: Hyperparameters
) -> int:
    """Return the index of the first grid entry that produces the same model as ``params``."""
    return [(p.objective, p.max_iter) for p in grid].index(
        (params.objective, params.max_iter)
    )


def _score_out_of_fold(
    training_set: TrainingSet, grid: Sequence[Hyperparameters], folds: int
) -> DataFrame:
    """Return out-of-fold predictions for every row and each distinct ``candidate`` in the grid."""
    if any(fold not in range(folds) for fold, _ in training_set.counts):
        raise ValueError(f"every training row needs a fold from 0 to {folds - 1}")
    spark = training_set.rows.sparkSession
    candidates_by_objective = defaultdict(list)
    for candidate in sorted(
        {_get_candidate_index(grid, p) for p in grid}, key=lambda c: grid[c].max_iter
    ):
        candidates_by_objective[grid[candidate].objective].append(candidate)
    models = {
        candidate: [None] * folds
        for group in candidates_by_objective.values()
        for candidate in group
    }

    def fit_candidates(task: tuple[int, list[int]]) -> None:
        fold, candidates = task
        train_split = training_set.without_fold(fold)
        model = None
        for candidate in candidates:
            # Reuse a model that converged early: a higher max_iter would give the same result.
            if model is None or model.summary.totalIterations >= model.getMaxIter():
                model = fit_classifier(train_split, grid[candidate])
            models[candidate][fold] = model

    # Each concurrent fit caches its own copy of the training data.
    n_partitions = get_training_partition_count(
        spark, sum(training_set.counts.values())
    )
    with cached(training_set.rows):
        run_concurrently(
            spark,
            fit_candidates,
            product(range(folds), candidates_by_objective.values()),
            n_partitions,
        )
        scored_df = materialize(
            training_set.rows.select("fold", "label", _fold_margins(spark, models))
        )
    margins = F.explode(F.map_from_arrays(F.lit(list(models)), "margins"))
    return _with_predictions(
        scored_df.select("fold", "label", margins.alias("candidate", "margin"))
    )


def _fold_margins(
    spark: SparkSession, models: dict[int, list[LogisticRegressionModel]]
) -> Column:
    """Build a ``margins`` array column with one out-of-fold margin per candidate.

    The weights are broadcast once. Their size scales with the grid, not with the row count.
    """
    intercepts = np.array(
        [[m.intercept for m in fold_models] for fold_models in models.values()]
    )
    broadcast_weights = spark.sparkContext.broadcast(
        np.array(
            [
                [m.coefficients.toArray() for m in fold_models]
                for fold_models in models.values()
            ]
        )
    )

    @F.arrow_udf("array<double>")
    def compute_margins(
        folds: pa.Array, indices: pa.Array, values: pa.Array
    ) -> pa.Array:
        fold_ids = folds.to_numpy()
        flat_values = values.flatten().to_numpy()
        row_ids = np.arange(len(fold_ids)).repeat(indices.value_lengths().to_numpy())
        weight_indices = fold_ids[row_ids], indices.flatten().to_numpy()
        dot_products = [
            np.bincount(row_ids, w[weight_indices] * flat_values, len(fold_ids))
            for w in broadcast_weights.value
        ]
        margins = (dot_products + intercepts[:, fold_ids]).T
        return pa.ListArray.from_arrays(
            np.arange(0, margins.size + 1, len(dot_products)), margins.ravel()
        )

    return compute_margins(
        "fold", vector_indices("features"), vector_values("features")
    ).alias("margins")


def _with_predictions(df: DataFrame) -> DataFrame:
    probability = 1 / (1 + F.exp(-F.col("margin")))
    prediction = (probability > 0.5).cast("double")
    return df.withColumns({"probability": probability, "prediction": prediction})
