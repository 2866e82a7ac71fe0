"""Ranking and running aggregates that avoid moving a whole table or group into one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import ColumnOrName
from corpuslens.operators.joins import skew_aware_join


def top_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group in the given order, ranked from 1.

    Each task limits its rows to ``n`` per group before the shuffle. For grouped input, Spark only
    does this for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    candidates = df if by else df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn(rank, row_number).filter(F.col(rank) <= n)


def preview(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Select and sort by ``columns``, and return the first ``n`` rows with their ``position``."""
    return top_rows(df.select(*columns), columns, n, rank="position").select(
        "position", *columns
    )


def running_sums(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in ``values``.

    ``order_by`` must be unique within each group; aggregate ties beforehand.
    """

    def null_safe_add(local_sum: Column, offset: Column) -> Column:
        return F.coalesce(local_sum + offset, local_sum, offset)

    return _running_aggregate(df, values, order_by, by, F.sum, null_safe_add)


def running_max(
    df: DataFrame,
    value_col: str,
    order_by: str,
    by: Sequence[str] = (),
    name: str = "running_max",
) -> DataFrame:
    """Add the running maximum of ``value_col`` and an ``is_record`` flag for rows that equal it.

    Rows that tie on ``order_by`` share one maximum, and nulls in ``order_by`` sort first.
    """
    keyed = df.withColumn("_step", F.struct(*by, order_by))
    max_by_step = (
        df.groupBy(*by, order_by)
        .agg(F.max(value_col).alias("_peak"), F.count("*").alias("_rows"))
        .transform(
            _running_aggregate, {name: "_peak"}, [order_by], by, F.max, F.greatest
        )
        .select(F.struct(*by, order_by).alias("_step"), "_rows", name)
    )
    return (
        skew_aware_join(keyed, materialize(max_by_step), "_step", "_rows")
        .withColumn(
            "is_record", F.coalesce(F.col(value_col) == F.col(name), F.lit(False))
        )
        .drop("_step", "_rows")
    )


def _running_aggregate(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str],
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per range partition and combine them with earlier partitions."""
    # Range bounds are sampled. Materializing keeps them stable across both reads and any retries.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.struct(F.spark_partition_id().alias("_partition"), *by)
        )
    )

    # This window has only one row for each partition that a group spans.
    preceding_window = (
        Window.partitionBy(*(F.col("_range")[key] for key in by))
        .orderBy("_range._partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            "_range",
            F.struct(
                *(aggregate(name).over(preceding_window).alias(name) for name in values)
            ).alias("_in"),
            F.count("*").over(preceding_window).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
        .drop("_earlier")
    )

    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: combine(aggregate(value).over(running_window), F.col("_in")[name])
        for name, value in values.items()
    }
    joined = partitioned.join(F.broadcast(offsets), "_range", "left")
    return joined.withColumns(totals).drop("_range", "_in")
