"""Token lookups against word lists.

Exploding tokens, joining and regrouping would shuffle the whole corpus and require a row key.
Lists within the size limits are instead inlined as literals, so the lookup is a plain projection.
Larger lists fall back to an equivalent join. Streaming jobs run either inside ``foreachBatch``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import evaluate_once, materialize
from corpuslens.functions.columns import bind, nested_literal
from corpuslens.operators.joins import skew_aware_join

MAX_INLINE_ENTRIES = 100_000
MAX_INLINE_BYTES = 4 << 20

LookupFunction = Callable[[Column], Column]


def with_lookup(
    df: DataFrame,
    name: str,
    tokens: Column,
    word_lists: Sequence[DataFrame],
    compute: Callable[..., Column],
) -> DataFrame:
    """Add the column ``compute(tokens, *lookup_fns)``, with one lookup function per word list.

    Each word list has two columns: a word and a value. Its lookup function maps a token from the
    current row to a sorted array of its distinct values, or to null if there is no match.
    """
    lookup_fns, temp_cols = [], []
    for word_list in word_lists:
        entries_df = word_list.toDF("word", "value").dropna()
        lookup_fn = _build_literal_lookup(entries_df)
        if lookup_fn is None:
            temp_cols.append(f"_listed_{len(temp_cols)}")
            df = _join_lookup_map(df, temp_cols[-1], tokens, entries_df)
            lookup_fn = _build_map_lookup(temp_cols[-1])
        lookup_fns.append(lookup_fn)
    result = bind(tokens, lambda bound_tokens: compute(bound_tokens, *lookup_fns))
    return evaluate_once(df, name, result).drop(*temp_cols)


def _build_literal_lookup(entries_df: DataFrame) -> LookupFunction | None:
    """Return a lookup function backed by a literal, or None if the list is too large to inline."""
    entries_table = (
        entries_df.withColumn("hash", F.hash("word"))
        .limit(MAX_INLINE_ENTRIES + 1)
        .toArrow()
    )
    if (
        entries_table.num_rows > MAX_INLINE_ENTRIES
        or entries_table.nbytes > MAX_INLINE_BYTES
    ):
        return None

    # Spark map lookups are linear scans, so hash the words into many small buckets.
    buckets = [{} for _ in range(max(entries_table.num_rows, 1))]
    for entry in entries_table.sort_by("value").to_pylist():
        values = buckets[entry["hash"] % len(buckets)].setdefault(entry["word"], [])
        if entry["value"] not in values:
            values.append(entry["value"])
    value_type = entries_df.schema["value"].dataType.simpleString()
    hash_table = nested_literal(buckets, f"array<map<string, array<{value_type}>>>")
    return lambda token: F.get(hash_table, F.pmod(F.hash(token), F.lit(len(buckets))))[
        token
    ]


def _build_map_lookup(map_col: str) -> LookupFunction:
    return lambda token: F.col(map_col)[token]


def _join_lookup_map(
    df: DataFrame, name: str, tokens: Column, entries_df: DataFrame
) -> DataFrame:
    """Add a map of the entries matching each row's tokens. Duplicate texts are looked up once."""
    if df.isStreaming:
        raise ValueError(
            "this word list is too large to apply to a stream outside foreachBatch"
        )
    hashed_df = materialize(df.withColumn("_text", F.sha2(F.to_json(tokens), 256)))
    distinct_texts_df = materialize(
        hashed_df.groupBy("_text").agg(
            F.count("*").alias("_copies"),
            F.first(F.array_distinct(tokens)).alias("words"),
        )
    )
    text_words_df = distinct_texts_df.select(
        "_text", "_copies", F.explode_outer("words").alias("word")
    )
    word_values_df = entries_df.groupBy("word").agg(
        F.sort_array(F.collect_set("value")).alias("values")
    )
    lookup_df = materialize(
        text_words_df.groupBy("word").count().join(word_values_df, "word", "left")
    )
    entry = F.when(F.col("values").isNotNull(), F.struct("word", "values"))
    text_maps_df = (
        skew_aware_join(text_words_df, lookup_df, "word", "count")
        .groupBy("_text", "_copies")
        .agg(F.map_from_entries(F.collect_list(entry)).alias(name))
    )
    return skew_aware_join(
        hashed_df, materialize(text_maps_df), "_text", "_copies"
    ).drop("_text", "_copies")
