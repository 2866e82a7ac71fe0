"""Convergence analysis for the ten-topic model."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from corpuslens.operators.frames import create_small_dataframe
from corpuslens.operators.splits import TEST, TRAIN, filter_split, train_test_split
from corpuslens.operators.topic_updates import held_out_perplexity, to_sparse_documents
from corpuslens.operators.topics import (
    NUM_ITERATIONS,
    NUM_TOPICS,
    TopicCorpus,
    iter_training_steps,
)
from corpuslens.plans.features import build_weighted_corpus
from corpuslens.reporting import log_metrics
from corpuslens.sources.tables import Tables

# Stop early once the last PATIENCE iterations fail to improve on the previous best by TOLERANCE.
# Perplexity can rise for about ten iterations early in training, while the topics separate.
PATIENCE = 15
TOLERANCE = 0.002
MAX_ITERATIONS = 200
# A model is acceptable when its perplexity is within this fraction of the best perplexity.
ACCEPTABLE_EXCESS = 0.01

_SCHEMA = """
    iteration int, perplexity double, improvement double, excess double,
    converged boolean, ten_is_enough boolean
"""


def train_until_converged(
    train_df: DataFrame,
    held_out_df: DataFrame,
    k: int = NUM_TOPICS,
    max_iterations: int = MAX_ITERATIONS,
) -> list[float]:
    """Train as ``fit_topics`` does, and return the held-out perplexity after each iteration.

    The list is empty if no held-out document can be scored.
    """
    held_out_docs = to_sparse_documents(TopicCorpus.of(held_out_df).rows)
    perplexities = []
    for model in islice(
        iter_training_steps(TopicCorpus.of(train_df), k), max_iterations
    ):
        if (perplexity := held_out_perplexity(held_out_docs, model.topics)) is None:
            break
        perplexities.append(perplexity)
        if has_converged(perplexities):
            break
    return perplexities


def has_converged(perplexities: Sequence[float]) -> bool:
    """Return whether recent perplexities have stopped improving on the previous best."""
    earlier = perplexities[:-PATIENCE]
    recent = perplexities[-PATIENCE:]
    return bool(earlier) and min(recent) > (1 - TOLERANCE) * min(earlier)


def is_tenth_iteration_near_best(perplexities: Sequence[float]) -> bool | None:
    """Return whether iteration 10 is near the best, or None if more training could change that."""
    if len(perplexities) >= NUM_ITERATIONS and perplexities[NUM_ITERATIONS - 1] >= (
        1 + ACCEPTABLE_EXCESS
    ) * min(perplexities):
        return False
    return True if has_converged(perplexities) else None


def topic_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the held-out perplexity after each training iteration, until convergence.

    ``improvement`` is the relative decrease from the previous iteration, and ``excess`` is the
    relative gap to the best perplexity. ``ten_is_enough`` indicates whether stopping at iteration
    10 leaves a gap of under one percent.
    """
    corpus = build_weighted_corpus(Tables(spark, folder), ["tweet_id"])
    posts = train_test_split(corpus.rows, "tweet_id")
    perplexities = train_until_converged(
        filter_split(posts, TRAIN), filter_split(posts, TEST)
    )
    log_metrics(
        "topic training",
        {"iterations": len(perplexities), "converged": has_converged(perplexities)},
    )

    rows = [
        (
            n,
            curr,
            prev and 1 - curr / prev,
            curr / min(perplexities) - 1,
            has_converged(perplexities[:n]),
        )
        for n, (prev, curr) in enumerate(
            zip([None, *perplexities], perplexities), start=1
        )
    ]
    output_rows = [(*row, is_tenth_iteration_near_best(perplexities)) for row in rows]
    return create_small_dataframe(spark, output_rows, _SCHEMA).select("*", corpus.size)
