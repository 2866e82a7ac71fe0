"""Missing-value profiling and row counts by stage and by class."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from corpuslens.functions.columns import ColumnOrName


def _is_missing(field: StructField) -> Column:
    column = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def is_complete(df: DataFrame) -> Column:
    """Return a predicate matching rows with no null or NaN, as kept by ``drop_incomplete``."""
    return reduce(and_, (~_is_missing(field) for field in df.schema))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, or in any column of ``subset`` if given.

    Blank strings and strings such as ``"NaN"`` do not count as missing.
    """
    return df.dropna(how="any", subset=subset)


def missing_profile(df: DataFrame) -> DataFrame:
    """Return ``(column_name, n_missing, pct_missing)`` for every column in a single scan."""
    missing_conditions = {field.name: _is_missing(field) for field in df.schema}
    return _count_where(df, missing_conditions).select(
        F.col("name").alias("column_name"),
        F.col("n").alias("n_missing"),
        F.try_divide(100 * F.col("n"), "total").alias("pct_missing"),
    )


def stage_counts(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Return ``(stage, n_rows, share)`` for each stage, applying the filters cumulatively."""
    cumulative_filters = dict(zip(stages, accumulate(stages.values(), and_)))
    return _count_where(df, cumulative_filters).select(
        F.col("name").alias("stage"),
        F.col("n").alias("n_rows"),
        F.try_divide("n", "total").alias("share"),
    )


def class_distribution(
    df: DataFrame, column: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, ``n_rows``, of each class within each group."""
    return df.groupBy(*by, column).agg(F.count("*").alias("n_rows"))


def _count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    counts = [
        F.struct(F.lit(name).alias("name"), F.count_if(condition).alias("n"))
        for name, condition in conditions.items()
    ]
    totals = df.agg(F.array(*counts).alias("counts"), F.count("*").alias("total"))
    return totals.select(F.inline("counts"), "total")
