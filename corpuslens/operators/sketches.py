"""Estimates from fixed-size sketches, for when exact counts would shuffle the whole vocabulary."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.columns import ColumnOrName

# 2**14 HyperLogLog registers give a standard error of 0.8% in 16 kB or less.
_DISTINCT_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Partial sketches are merged in this many groups first, so no single task merges them all.
_MERGE_GROUPS = 256


def frequent_terms(
    df: DataFrame, terms: ColumnOrName = "terms", support: float = 0.001
) -> DataFrame:
    """Return ``(term, estimate, total)`` for terms with relative frequency at least ``support``.

    There are no false negatives, no term below half the support is reported, and every estimate is
    within ``support * total / 4`` of the true count.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters = F.lit(math.ceil(16 / support))
    n_candidates = F.lit(math.ceil(2 / support))
    merged = (
        df.select(F.explode(terms).alias("term"))
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("term"), n_counters).alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Group by a constant so empty input yields no rows; combining zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), n_candidates)
    return merged.select(F.inline(estimates).alias("term", "estimate"), "total").filter(
        F.col("estimate") >= 0.75 * support * F.col("total")
    )


def vocabulary_growth(
    df: DataFrame, day: str = "day", terms: ColumnOrName = "terms"
) -> DataFrame:
    """Return exact ``n_occurrences`` and approximate distinct term counts for each day.

    ``day_terms`` covers that day only, and ``terms_so_far`` is cumulative.
    """
    daily = (
        df.select(day, F.explode(terms).alias("term"))
        .groupBy(day)
        .agg(
            F.count("*").alias("n_occurrences"),
            F.hll_sketch_agg("term", _DISTINCT_PRECISION).alias("sketch"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    running_window = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        day,
        "n_occurrences",
        F.hll_sketch_estimate("sketch").alias("day_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running_window)).alias(
            "terms_so_far"
        ),
    )


def quantiles(
    df: DataFrame, value_col: str, percentiles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return approximate percentiles per group as ``(pct, n_rows, value_col)``.

    Each result is an observed value, not an interpolated one.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summary = df.groupBy(*by).agg(
        F.count(value_col).alias("n_rows"),
        F.percentile_approx(value_col, fractions, _QUANTILE_ACCURACY).alias("values"),
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), "values")).alias(
        "pct", value_col
    )
    return summary.select(*by, pairs, "n_rows").select(*by, "pct", "n_rows", value_col)
