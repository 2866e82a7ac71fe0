"""Train and save a sentiment model, then use it to score other posts."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import materialize, new_scratch_path
from corpuslens.operators.classify import (
    Hyperparameters,
    TrainingSet,
    fit_classifier,
    predict,
)
from corpuslens.operators.features import hashed_tf
from corpuslens.operators.joins import skew_aware_join
from corpuslens.operators.splits import TRAIN, filter_split, train_test_split
from corpuslens.plans.corpus import POST_VERSION_KEY, labelled_posts, with_terms
from corpuslens.plans.features import WeightedPosts
from corpuslens.plans.ratings import lexicon_predictions
from corpuslens.sources.csv_records import read_csv
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.sources.word_lists import WordLists

# Elastic net regularisation zeroes out the many rare terms that would otherwise cause overfitting.
DEFAULT_SETTING = Hyperparameters(penalty=0.01, l1_mix=0.5, max_iter=20)


@dataclass(frozen=True)
class SentimentModel:
    """An IDF model and the classifier trained on its output. They must be used together."""

    weighting: IDFModel
    classifier: LogisticRegressionModel

    @classmethod
    def fit(
        cls, labelled: DataFrame, params: Hyperparameters = DEFAULT_SETTING
    ) -> "SentimentModel":
        """Fit the model using only the ``terms`` and ``label`` columns."""
        corpus = WeightedPosts.of(labelled, ["label"])
        return cls(corpus.idf, fit_classifier(TrainingSet.of(corpus.rows), params))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Load the latest model saved under ``path``."""
        snapshot_dir = Snapshots(spark, path).current().folder
        idf_model = IDFModel.load(f"{snapshot_dir}/weighting")
        return cls(
            idf_model, LogisticRegressionModel.load(f"{snapshot_dir}/classifier")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both models in one new snapshot so readers never load mismatched versions."""
        with Snapshots(spark, path).publishing() as snapshot_dir:
            self.weighting.save(f"{snapshot_dir}/weighting")
            self.classifier.save(f"{snapshot_dir}/classifier")

    def score(self, posts: DataFrame) -> DataFrame:
        """Score batch or streaming ``terms``, adding ``margin``, ``probability`` and ``prediction``."""
        tfidf_df = self.weighting.transform(
            hashed_tf(posts, buckets=self.classifier.numFeatures)
        )
        return predict(self.classifier, tfidf_df).drop("tf", "features")


def train_model(
    posts: DataFrame,
    word_lists: WordLists,
    model_path: str,
    params: Hyperparameters = DEFAULT_SETTING,
) -> None:
    """Label raw posts with the lexicon, then fit and save a model."""
    SentimentModel.fit(labelled_posts(posts, word_lists), params).save(
        word_lists.spark, model_path
    )


def score_exports(
    exports_path: str, tables: Tables, model_path: str, output_path: str
) -> DataFrame:
    """Score the complete English posts in CSV exports with a saved model and write the results.

    ``is_new`` flags posts whose id is not in the ``tweets`` table.
    """
    spark = tables.spark
    posts = labelled_posts(read_csv(spark, exports_path), tables)
    result_cols = ("label", "probability", "prediction")
    scored = SentimentModel.load(spark, model_path).score(posts)
    scored = materialize(scored.select(*POST_VERSION_KEY, *result_cols))

    existing_ids = (
        tables.read("tweets")
        .select("tweet_id", F.lit(False).alias("is_new"))
        .distinct()
    )
    id_counts = (
        scored.groupBy("tweet_id")
        .count()
        .join(existing_ids, "tweet_id", "left")
        .fillna(True)
    )
    flagged = skew_aware_join(scored, materialize(id_counts), "tweet_id", "count")

    store = Snapshots(spark, output_path)
    store.publish(rows=flagged.select(*POST_VERSION_KEY, "is_new", *result_cols))
    return store.read()


def score_new_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model on the collected posts, then reload it to score the exports."""
    tables = Tables(spark, folder)
    scratch_dir = new_scratch_path(spark, "scoring")
    train_model(tables.posts, tables, f"{scratch_dir}/model")
    return score_exports(
        tables.exports_path, tables, f"{scratch_dir}/model", f"{scratch_dir}/scored"
    )


def rated_sentiment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on human ratings and return classifier and lexicon predictions for each rated post.

    Both the IDF model and the classifier are fitted on the training set only.
    """
    tables = Tables(spark, folder)
    rated = with_terms(lexicon_predictions(tables), tables)
    columns = ("tweet_id", "label", "lexicon_label", "side")
    split_df = train_test_split(
        rated.withColumnRenamed("prediction", "lexicon_label"), "tweet_id"
    )
    posts = materialize(split_df.select(*columns, "terms"))
    scored = SentimentModel.fit(filter_split(posts, TRAIN)).score(posts)
    return scored.select(*columns, "probability", "prediction")
