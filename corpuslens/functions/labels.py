"""Sentiment encodings: three-way class, merged class and binary training label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.functions.columns import ColumnOrName, as_column

# Sentiment class codes.
NEUTRAL = 0
POSITIVE = 1
NEGATIVE = 2
SENTIMENTS = (NEUTRAL, POSITIVE, NEGATIVE)


def sentiment_class(polarity: ColumnOrName) -> Column:
    """Map polarity to a sentiment class by sign. Only exactly 0 is neutral; null stays null."""
    polarity = as_column(polarity)
    return (
        F.when(polarity > 0, POSITIVE)
        .when(polarity == 0, NEUTRAL)
        .when(polarity < 0, NEGATIVE)
    )


def merge_neutral(sentiment: ColumnOrName, target_class: int = NEGATIVE) -> Column:
    """Merge the neutral class into ``target_class``, leaving two classes."""
    sentiment = as_column(sentiment)
    return F.when(sentiment == NEUTRAL, target_class).otherwise(sentiment)


def binary_label(merged_class: ColumnOrName) -> Column:
    """Convert a merged class to a training label: 1.0 for ``NEGATIVE`` ("not positive"), else 0.0."""
    return as_column(merged_class).eqNullSafe(NEGATIVE).cast("double")


def class_counts(sentiment: ColumnOrName) -> list[Column]:
    """Return the ``n_positive``, ``n_neutral`` and ``n_negative`` aggregates of a three-way class."""
    class_codes = {"n_positive": POSITIVE, "n_neutral": NEUTRAL, "n_negative": NEGATIVE}
    return [
        F.count_if(as_column(sentiment) == code).alias(name)
        for name, code in class_codes.items()
    ]
