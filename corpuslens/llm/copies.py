"""Apply copy counts computed on a narrow projection to full documents, which may lack unique ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.llm.columns import unique_column_name, named
from corpuslens.operators.joins import MAX_HOT_KEYS

MAX_BROADCAST_DECISIONS = 500_000
MAX_SHUFFLED_REPEATS = 10_000
_COPIES_PER_ARRAY = 10_000


def row_key(docs: DataFrame, key: str) -> Column:
    """Build a join key from the id and a hash of all columns, shared only by duplicate rows."""
    parts = (
        part
        for c in map(named, docs.columns)
        for part in (c.cast("string"), c.isNull())
    )
    return F.struct(named(key).alias("id"), F.xxhash64(*parts).alias("digest"))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Emit each row ``times`` times, without building an array of that length."""
    offset_col = unique_column_name(df, "_run")
    copy_col = unique_column_name(df, "_copy")
    chunk_offsets = F.when(
        times > 0, F.sequence(F.lit(0), times - 1, F.lit(_COPIES_PER_ARRAY))
    )
    chunk_size = F.least(times - F.col(offset_col), F.lit(_COPIES_PER_ARRAY)).cast(
        "int"
    )
    return (
        df.withColumn(offset_col, F.explode(chunk_offsets))
        .withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), chunk_size)))
        .drop(offset_col, copy_col)
    )


def replicate_rows(
    docs: DataFrame, key: str, plan: DataFrame, copies: Column
) -> DataFrame:
    """Replicate or drop rows of ``docs`` to match the copy counts in ``plan``.

    ``plan`` has one row per row of ``docs``, with its ``row_key`` in the ``row`` column.
    ``copies`` is an aggregate giving the total output count for a row and its duplicates. Only
    decisions that affect the result are joined. A small decision table is broadcast to avoid
    shuffling text. Otherwise a shuffle join is used for all but the most duplicated rows.
    """
    row_col, count_col, target_col = (
        unique_column_name(docs, name) for name in ("_row", "_seen", "_wanted")
    )
    decisions = materialize(
        plan.groupBy(F.col("row").alias(row_col))
        .agg(F.count("*").alias(count_col), copies.alias(target_col))
        .filter(
            (F.col(count_col) != F.col(target_col))
            | (F.col(count_col) > MAX_SHUFFLED_REPEATS)
        )
    )
    copies_per_row = F.expr(f"{target_col} div {count_col}")
    remainder = F.col(target_col) % F.col(count_col)
    n_decisions, n_with_remainder = decisions.agg(
        F.count("*"), F.count_if(remainder > 0)
    ).first()

    keyed_df = docs.withColumn(row_col, row_key(docs, key))
    if n_decisions <= MAX_BROADCAST_DECISIONS:
        joined_df = keyed_df.join(F.broadcast(decisions), row_col, "left")
    else:
        joined_df = _skew_aware_left_join(keyed_df, decisions, row_col, count_col)
    replicated_df = repeat_rows(joined_df, F.coalesce(copies_per_row, F.lit(1)))
    if n_with_remainder:
        deduplicated_df = joined_df.filter(remainder > 0).dropDuplicates([row_col])
        replicated_df = replicated_df.union(repeat_rows(deduplicated_df, remainder))
    return replicated_df.drop(row_col, count_col, target_col)


def _skew_aware_left_join(
    rows: DataFrame, decisions: DataFrame, row: str, count_col: str
) -> DataFrame:
    """Left join using a broadcast for up to ``MAX_HOT_KEYS`` hot keys and a shuffle for the rest."""
    skewed_df = decisions.filter(F.col(count_col) > MAX_SHUFFLED_REPEATS)
    if skewed_df.isEmpty():
        return rows.join(decisions, row, "left")
    hot_df = F.broadcast(
        materialize(skewed_df.orderBy(F.desc(count_col), row).limit(MAX_HOT_KEYS))
    )
    non_hot_df = rows.join(hot_df, row, "left_anti").join(decisions, row, "left")
    return rows.join(hot_df, row).union(non_hot_df)
