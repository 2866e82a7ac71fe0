"""Distributed inference and update steps shared by all topic models.

Each task assigns its documents' weights to topics by variational inference, and Spark sums the
assignments by feature. The sums use fixed-point arithmetic, so they are identical under any
partitioning, and documents never need to be shuffled. Topics stay in shared storage between
training iterations, so the data for a large vocabulary moves only between executors.

MLlib's LDA is not used because it samples each iteration's documents with replacement, even at a
rate of 1, and supports neither streaming updates nor evaluation between iterations.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from corpuslens.execution import materialize
from corpuslens.functions.columns import ColumnOrName
from corpuslens.functions.vectors import vector_indices, vector_values
from corpuslens.operators.splits import SEED

MAX_MODEL_CELLS = 1 << 25

# A fixed step count makes a document's topic distribution independent of the rest of its batch.
_INFERENCE_STEPS = 20
_ENTRIES_PER_SLICE = 1 << 13
_BYTES_PER_PACK = 1 << 23
_FEATURES_PER_SHARD = 1 << 12
_SHARD_SCHEMA = "shard bigint, topics binary"
_FIXED_POINT_SCALE = 1 << 20
# Pseudo-counts are initialized near 1, with enough noise to break symmetry in a few iterations.
_INIT_GAMMA_SHAPE = 10.0

_Batches = Iterator[pa.RecordBatch]


def init_random_topics(k: int, n_features: int, seed: int = SEED) -> np.ndarray:
    """Return a randomly initialized ``k`` by ``n_features`` matrix of topic pseudo-counts."""
    _check_model_size(k, n_features)
    return np.random.default_rng(seed).gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, (k, n_features)
    )


def has_weight(vector: ColumnOrName) -> Column:
    """Return whether a vector has a positive value; other vectors carry no topic information."""
    return F.coalesce(F.array_max(vector_values(vector)) > 0, F.lit(False))


def to_sparse_documents(df: DataFrame, features: str = "features") -> DataFrame:
    """Convert a column's non-empty vectors to ``(indices, values)``, this module's input format."""
    return df.filter(has_weight(features)).select(
        vector_indices(features).alias("indices"),
        vector_values(features).alias("values"),
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Serialize documents into Arrow IPC rows of a few megabytes, to join with the full model."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, first_batch.schema) as stream:
                for batch in chain([first_batch], batches):
                    stream.write_batch(batch)
                    if sink.tell() >= _BYTES_PER_PACK:
                        break
            yield pa.record_batch({"pack": [sink.getvalue().to_pybytes()]})

    return documents.mapInArrow(serialize_batches, "pack binary")


@dataclass(frozen=True)
class StoredTopics:
    """A ``k`` by ``width`` topic matrix in shared storage, sharded as one row per feature range."""

    shards: DataFrame
    k: int
    width: int

    @classmethod
    def random(
        cls, spark: SparkSession, k: int, n_features: int, seed: int = SEED
    ) -> "StoredTopics":
        """Initialize the topics with ``init_random_topics`` and store them as shards."""
        _check_model_size(k, n_features)

        def generate_shards(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            boundaries = range(_FEATURES_PER_SHARD, n_features, _FEATURES_PER_SHARD)
            for shard_id, shard in enumerate(
                np.hsplit(init_random_topics(k, n_features, seed), boundaries)
            ):
                yield pa.record_batch(
                    {"shard": [shard_id], "topics": [shard.tobytes()]}
                )

        shards = spark.range(1, numPartitions=1).mapInArrow(
            generate_shards, _SHARD_SCHEMA
        )
        return cls(materialize(shards), k, n_features)

    def updated(self, packs: DataFrame, learning_rate: float) -> "StoredTopics":
        """Return the topics updated by ``learning_rate`` towards their expected counts in ``packs``.

        ``packs`` is the output of ``pack_documents``.
        """
        k, count_cols = self.k, _count_columns(self.k)

        def compute_counts(batches: _Batches, likelihoods: np.ndarray) -> _Batches:
            yield _compute_feature_topic_counts(batches, likelihoods)

        def update_shard(shard: pa.Table, sums: pa.Table) -> pa.Table:
            topics = _shards_to_matrix(shard["topics"], k)
            new_topics = (1 - learning_rate) * topics + learning_rate * (
                1 / k + _to_count_matrix(sums, *topics.shape)
            )
            return pa.table({"shard": shard["shard"], "topics": [new_topics.tobytes()]})

        sums = (
            self._map_packs(packs, compute_counts, _counts_schema(k))
            .withColumn("shard", F.floor(F.col("feature") / _FEATURES_PER_SHARD))
            .withColumn("feature", F.col("feature") % _FEATURES_PER_SHARD)
            .repartition("shard")
            .groupBy("shard", "feature")
            .sum(*count_cols)
        )
        cogrouped = self.shards.groupBy("shard").cogroup(sums.groupBy("shard"))
        return replace(
            self,
            shards=materialize(cogrouped.applyInArrow(update_shard, _SHARD_SCHEMA)),
        )

    def with_mixes(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``mix`` as ``infer_topic_distribution`` computes it, without collecting the matrix."""

        def infer(batches: _Batches, likelihoods: np.ndarray) -> _Batches:
            for batch in batches:
                distributions = _infer_distributions(
                    batch["indices"], batch["values"], batch["is_weighted"], likelihoods
                )
                yield pa.record_batch({"row": batch["row"], "mix": distributions})

        documents = df.drop("mix").select(
            F.struct("*").alias("row"),
            vector_indices(features).alias("indices"),
            vector_values(features).alias("values"),
            has_weight(features).alias("is_weighted"),
        )
        schema = StructType([documents.schema["row"]]).add(
            "mix", ArrayType(DoubleType())
        )
        return self._map_packs(pack_documents(documents), infer, schema).select(
            "row.*", "mix"
        )

    def heaviest(self, n: int | None) -> DataFrame:
        """Return each topic's ``n`` most probable features, or all of them if ``n`` is None.

        Ranking runs on the executors, one topic at a time.
        """

        def rank_features(topic_slices: pa.Table) -> pa.Table:
            (counts,) = _shards_to_matrix(topic_slices.sort_by("shard")["part"], 1)
            probabilities = counts / counts.sum()
            features = np.argsort(-probabilities, kind="stable")[:n].astype(np.int32)
            return pa.table(
                {
                    "topic": pa.repeat(topic_slices["topic"][0], len(features)),
                    "rank": np.arange(1, len(features) + 1, dtype=np.int32),
                    "feature": features,
                    "probability": probabilities[features],
                }
            )

        # Shards are stored in row-major order, so each topic is a contiguous byte range.
        bytes_per_topic = (F.length("topics") / self.k).cast("int")
        topic_slice = F.substring(
            "topics", F.col("topic") * bytes_per_topic + 1, bytes_per_topic
        )
        return (
            self.shards.withColumn(
                "topic", F.explode(F.sequence(F.lit(0), F.lit(self.k - 1)))
            )
            .select("topic", "shard", topic_slice.alias("part"))
            .groupBy("topic")
            .applyInArrow(
                rank_features, "topic int, rank int, feature int, probability double"
            )
        )

    def to_numpy(self) -> np.ndarray:
        """Collect the topic matrix to the driver."""
        return _shards_to_matrix(
            self.shards.toArrow().sort_by("shard")["topics"], self.k
        )

    def _map_packs(
        self,
        packs: DataFrame,
        func: Callable[[_Batches, np.ndarray], _Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``func`` once per non-empty partition with its documents and the topic likelihoods."""
        k = self.k

        def process_partition(batches: _Batches) -> _Batches:
            if (first_batch := next(batches, None)) is not None:
                likelihoods = _compute_likelihoods(
                    _shards_to_matrix(first_batch["topics"][0].values, k)
                )
                yield from func(
                    _unpack_batches(chain([first_batch], batches)), likelihoods
                )

        # The hint makes each task read the shards; a broadcast would collect them to the driver.
        sorted_shards = F.sort_array(F.collect_list(F.struct("shard", "topics")))[
            "topics"
        ]
        full_model = (
            self.shards.coalesce(1)
            .agg(sorted_shards.alias("topics"))
            .hint("shuffle_replicate_nl")
        )
        return packs.crossJoin(full_model).mapInArrow(process_partition, schema)


def compute_expected_counts(documents: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Return the expected topic-feature counts of ``documents`` under ``topics`` (the E-step)."""
    k, n_features = topics.shape
    with _managed_broadcast(
        documents.sparkSession, _compute_likelihoods(topics)
    ) as likelihoods_bc:

        def compute_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _compute_feature_topic_counts(batches, likelihoods_bc.value)

        counts = documents.mapInArrow(compute_counts, _counts_schema(k))
        sums = counts.groupBy("feature").sum(*_count_columns(k)).toArrow()
    return _to_count_matrix(sums, k, n_features)


def infer_topic_distribution(topics: np.ndarray, features: str = "features") -> Column:
    """Infer a vector's topic distribution: an array summing to 1, or zeros if it has no weight."""
    likelihoods = _compute_likelihoods(topics)

    @F.arrow_udf("array<double>")
    def infer(indices: pa.Array, values: pa.Array, is_weighted: pa.Array) -> pa.Array:
        return _infer_distributions(indices, values, is_weighted, likelihoods)

    return infer(
        vector_indices(features), vector_values(features), has_weight(features)
    )


def held_out_perplexity(documents: DataFrame, topics: np.ndarray) -> float | None:
    """Compute perplexity by document completion (Wallach et al., 2009).

    Every second feature of a document is held out and predicted from the topic distribution
    inferred from the rest. Returns None if nothing can be scored.
    """
    with _managed_broadcast(
        documents.sparkSession, topics / topics.sum(axis=1, keepdims=True)
    ) as topics_bc:

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                held_out = block.weights * (np.arange(len(block.weights)) % 2)[:, None]
                _, doc_topics = _infer_block(
                    block._replace(weights=block.weights - held_out), topics_bc.value
                )
                doc_topics = (doc_topics / doc_topics.sum(axis=0))[:, None]
                predicted = (doc_topics * topics_bc.value[:, block.features]).sum(
                    axis=0
                )
                neg_log_likelihood = -(held_out * np.log(predicted)).sum()
                yield pa.record_batch(
                    {"surprise": [neg_log_likelihood], "weight": [held_out.sum()]}
                )

        scored = documents.mapInArrow(score_batches, "surprise double, weight double")
        cross_entropy = scored.agg(
            F.try_divide(F.sum("surprise"), F.sum("weight"))
        ).first()[0]
    return None if cross_entropy is None else math.exp(cross_entropy)


def _check_model_size(k: int, n_features: int) -> None:
    if k * n_features > MAX_MODEL_CELLS:
        raise ValueError(
            f"{k} topics of {n_features} features are too many to broadcast"
        )


def _unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch["pack"]:
            yield from pa.ipc.open_stream(
                pack.as_buffer()
            ).read_all().combine_chunks().to_batches()


def _shards_to_matrix(shards: Iterable[pa.BinaryScalar], k: int) -> np.ndarray:
    return np.hstack(
        [np.frombuffer(shard.as_buffer()).reshape(k, -1) for shard in shards]
    )


def _count_columns(k: int) -> list[str]:
    return [f"topic_{topic}" for topic in range(k)]


def _counts_schema(k: int) -> str:
    return ", ".join(f"{name} bigint" for name in ["feature", *_count_columns(k)])


def _compute_feature_topic_counts(
    batches: Iterable[pa.RecordBatch], likelihoods: np.ndarray
) -> pa.RecordBatch:
    """Return one row per observed feature with its fixed-point expected count in each topic."""
    k, n_features = likelihoods.shape
    totals = np.zeros((k, n_features))
    for block in _iter_blocks(batches):
        assignments = np.rint(_infer_block(block, likelihoods)[0] * _FIXED_POINT_SCALE)
        for topic in range(k):
            np.add.at(totals[topic], block.features.ravel(), assignments[topic].ravel())
    nonzero_features = np.flatnonzero(totals.any(axis=0))
    columns = [nonzero_features, *totals[:, nonzero_features].astype(np.int64)]
    return pa.record_batch(columns, ["feature", *_count_columns(k)])


def _infer_distributions(
    indices: pa.Array, values: pa.Array, is_weighted: pa.Array, likelihoods: np.ndarray
) -> pa.Array:
    k = len(likelihoods)
    weighted_batch = pa.record_batch({"indices": indices, "values": values}).filter(
        is_weighted
    )
    distributions = np.zeros((len(indices), k))
    row_indices = np.flatnonzero(is_weighted.to_numpy(zero_copy_only=False))
    for block in _iter_blocks([weighted_batch]):
        _, doc_topics = _infer_block(block, likelihoods)
        distributions[row_indices[block.rows]] = (doc_topics / sum(doc_topics)).T
    return pa.ListArray.from_arrays(
        np.arange(0, distributions.size + 1, k), distributions.ravel()
    )


def _to_count_matrix(sums: pa.Table, k: int, n_features: int) -> np.ndarray:
    """Build a dense matrix from per-``feature`` rows whose last ``k`` columns are fixed-point sums."""
    counts = np.zeros((k, n_features))
    counts[:, sums["feature"].to_numpy()] = [
        column.to_numpy() for column in sums.columns[-k:]
    ]
    return counts / _FIXED_POINT_SCALE


class _DocumentBlock(NamedTuple):
    """Equal-length documents, one per matrix column; ``rows`` holds their indices in the batch."""

    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_DocumentBlock]:
    for batch in batches:
        lengths = batch["indices"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        features, weights = (column.flatten().to_numpy() for column in batch.columns)
        for length in np.unique(lengths):
            same_length_rows = np.flatnonzero(lengths == length)
            n_blocks = math.ceil(
                len(same_length_rows) / math.ceil(_ENTRIES_PER_SLICE / length)
            )
            for rows in np.array_split(same_length_rows, n_blocks):
                entry_indices = offsets[rows] + np.arange(length)[:, None]
                yield _DocumentBlock(
                    rows, features[entry_indices], weights[entry_indices]
                )


def _infer_block(
    block: _DocumentBlock, likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected topic counts per entry and unnormalized topic distributions per document."""
    if len(block.rows) == 1:
        # Duplicate the document: NumPy sums a single column in another order, changing the rounding.
        duplicated = _DocumentBlock(*(array.repeat(2, axis=-1) for array in block))
        return tuple(
            result[..., :1] for result in _infer_block(duplicated, likelihoods)
        )

    k = len(likelihoods)
    entry_topics = likelihoods.take(block.features, axis=1)
    doc_topics = np.ones((k, len(block.rows)))
    for _ in range(_INFERENCE_STEPS):
        topic_weights = _exp_digamma(doc_topics)
        scales = block.weights / np.einsum("ted,td->ed", entry_topics, topic_weights)
        doc_topics = 1 / k + topic_weights * np.einsum(
            "ted,ed->td", entry_topics, scales
        )
    entry_topics *= topic_weights[:, None]
    entry_topics *= scales
    return entry_topics, doc_topics


def _compute_likelihoods(topics: np.ndarray) -> np.ndarray:
    return _exp_digamma(topics) / _exp_digamma(topics.sum(axis=1, keepdims=True))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to five digits.

    Evaluates a series expansion at ``x + 3`` and shifts back with the digamma recurrence.
    """
    y = x + 2.5
    series = y + (1 / 24 - 37 / 5760 / (y * y)) / y
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


@contextmanager
def _managed_broadcast(spark: SparkSession, matrix: np.ndarray) -> Iterator[Broadcast]:
    broadcast = spark.sparkContext.broadcast(matrix)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
