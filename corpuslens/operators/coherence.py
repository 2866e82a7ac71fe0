"""C_v topic coherence (Röder, Both and Hinneburg, 2015) for many topics in one pass.

Co-occurrences are counted in a sliding window; a document shorter than the window counts as one
window. Each topic word is represented by a vector of its normalised pointwise mutual information
(NPMI) with every word in the topic. Coherence is the mean cosine similarity between those vectors
and their sum.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.columns import ColumnOrName, safe_divide
from corpuslens.operators.batches import bounded_slices

WINDOW_SIZE = 110
WORDS_PER_TOPIC = 20
MAX_WORD_PAIRS = 4_000_000

# Avoids log(0) for words that never co-occur.
_EPSILON = 1e-12
_TOKENS_PER_SLICE = 1 << 20
_CELLS_PER_BLOCK = 1 << 20


def topic_coherence(
    documents: DataFrame,
    tokens: ColumnOrName,
    topics: DataFrame,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Add ``coherence`` to ``topics``, which holds an array of distinct ``words`` per topic.

    Words absent from the documents are skipped. The word lists are sent to every task, so they are
    limited to ``MAX_WORD_PAIRS`` pairs; split larger topic sets across multiple calls.
    """
    n_pairs = topics.agg(F.sum(F.pow(F.size("words") + 1, 2))).first()[0] or 0
    if n_pairs > MAX_WORD_PAIRS:
        raise ValueError(f"these topics have more than {MAX_WORD_PAIRS} pairs of words")
    topics_table = topics.toArrow()
    indexed_table = topics_table.append_column(
        "_topic", pa.array(range(topics_table.num_rows), pa.int32())
    )

    cooccurrence_df = _compute_cooccurrence_probabilities(
        documents, tokens, topics_table["words"].to_pylist(), window
    )
    scored_df = documents.sparkSession.createDataFrame(indexed_table).join(
        _score(cooccurrence_df), "_topic", "left"
    )
    return scored_df.fillna(0.0, ["coherence"]).drop("_topic")


def flag_best_topic_count(scored_df: DataFrame) -> DataFrame:
    """Add ``mean_coherence`` per ``k`` and flag the highest, breaking ties by smallest ``k``."""
    means_df = scored_df.withColumn(
        "mean_coherence", F.avg("coherence").over(Window.partitionBy("k"))
    )
    # The unpartitioned window has only one row per topic. Round so float error cannot break ties.
    ranking_window = Window.orderBy(F.round("mean_coherence", 12).desc(), "k")
    return means_df.withColumn(
        "is_best", F.first("k").over(ranking_window) == F.col("k")
    )


def _compute_cooccurrence_probabilities(
    documents: DataFrame,
    tokens: ColumnOrName,
    word_lists: Sequence[Sequence[str]],
    window: int,
) -> DataFrame:
    """Compute ``p_both``, the fraction of windows containing both topic words ``a`` and ``b``."""
    vocabulary = sorted({word for word_list in word_lists for word in word_list})
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    topic_word_ids = [
        [word_to_id[word] for word in word_list] for word_list in word_lists
    ]

    # Pre-aggregate each partition into one small matrix per topic. No rows are emitted per window
    # or occurrence pair, so shuffle size is independent of document length.
    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = [
            np.zeros((len(word_ids), len(word_ids))) for word_ids in topic_word_ids
        ]
        n_windows = 0
        for occurrences in _iter_occurrence_matrices(
            batches, pa.array(vocabulary, pa.string()), window
        ):
            n_windows += occurrences.shape[1]
            for matrix, word_ids in zip(cooccurrences, topic_word_ids):
                topic_occurrences = occurrences[word_ids]
                matrix += topic_occurrences @ topic_occurrences.T
        yield pa.record_batch(
            {
                "_topic": pa.array(range(len(topic_word_ids)), pa.int32()),
                "n_words": pa.array(map(len, topic_word_ids), pa.int32()),
                "n_windows": pa.array([n_windows] * len(topic_word_ids), pa.int64()),
                "matrix": pa.array(
                    map(np.ravel, cooccurrences), pa.list_(pa.float64())
                ),
            }
        )

    tokens_df = documents.select(F.coalesce(tokens, F.array()).alias("tokens"))
    schema = "_topic int, n_words int, n_windows bigint, matrix array<double>"
    partial_counts_df = tokens_df.mapInArrow(count_cooccurrences, schema).select(
        "_topic", "n_words", "n_windows", F.posexplode("matrix").alias("cell", "n")
    )
    return partial_counts_df.groupBy(
        "_topic",
        F.expr("cell div n_words").alias("a"),
        F.expr("cell % n_words").alias("b"),
    ).agg(F.try_divide(F.sum("n"), F.sum("n_windows")).alias("p_both"))


def _iter_occurrence_matrices(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, window: int
) -> Iterator[np.ndarray]:
    """Yield word-by-window matrices of bounded size, with 1 where the window contains the word."""
    windows_per_block = max(_CELLS_PER_BLOCK // max(len(vocabulary), 1), 1)
    for batch in batches:
        lengths = batch["tokens"].value_lengths().to_numpy()
        for row_slice in bounded_slices(lengths, _TOKENS_PER_SLICE):
            word_ids, starts, ends, n_windows = _find_window_ranges(
                batch["tokens"][row_slice], vocabulary, window
            )
            for offset in range(0, n_windows, windows_per_block):
                size = min(windows_per_block, n_windows - offset)
                overlap = slice(
                    ends.searchsorted(offset, "right"),
                    starts.searchsorted(offset + size),
                )
                deltas = np.zeros((len(vocabulary), size + 1), dtype=np.int32)
                np.add.at(
                    deltas,
                    (word_ids[overlap], np.maximum(starts[overlap] - offset, 0)),
                    1,
                )
                np.add.at(
                    deltas,
                    (word_ids[overlap], np.minimum(ends[overlap] - offset, size)),
                    -1,
                )
                yield (deltas.cumsum(axis=1, dtype=np.int32)[:, :size] > 0).astype(
                    np.float32
                )


def _find_window_ranges(
    texts: pa.ListArray, vocabulary: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each occurrence's word ID and ``[start, end)`` window range, plus the window count."""
    lengths = texts.value_lengths().to_numpy()
    window_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
    word_ids = pc.index_in(texts.flatten(), vocabulary).fill_null(-1).to_numpy()
    match_indices = np.flatnonzero(word_ids >= 0)
    text_ids = np.arange(len(lengths)).repeat(lengths)[match_indices]
    positions = match_indices - (np.cumsum(lengths) - lengths)[text_ids]
    window_offsets = (np.cumsum(window_counts) - window_counts)[text_ids]
    starts = window_offsets + np.maximum(positions - window + 1, 0)
    ends = window_offsets + np.minimum(positions + 1, window_counts[text_ids])
    return word_ids[match_indices], starts, ends, int(window_counts.sum())


def _score(cooccurrence_df: DataFrame) -> DataFrame:
    """Compute each topic's coherence from its word co-occurrence probabilities."""
    window_a, window_b = (
        Window.partitionBy("_topic", word_col) for word_col in ("a", "b")
    )
    p_marginal = F.max(F.when(F.col("a") == F.col("b"), F.col("p_both")))
    p_joint = F.col("p_both") + _EPSILON
    npmi = F.when(F.col("p_both") == 1, 1.0).otherwise(
        F.log(p_joint / F.col("p_chance")) / -F.log(p_joint)
    )

    word_npmi = F.col("npmi")
    topic_npmi = F.col("total")
    cosine = safe_divide(
        F.sum(word_npmi * topic_npmi),
        F.sqrt(F.sum(word_npmi * word_npmi) * F.sum(topic_npmi * topic_npmi)),
    )
    return (
        cooccurrence_df.repartition("_topic")
        .withColumn("p_chance", p_marginal.over(window_a) * p_marginal.over(window_b))
        .filter(F.col("p_chance") > 0)
        .withColumn("npmi", npmi)
        .withColumn("total", F.sum("npmi").over(window_b))
        .groupBy("_topic", "a")
        .agg(cosine.alias("cosine"))
        .groupBy("_topic")
        .agg(F.avg("cosine").alias("coherence"))
    )
