"""Language detection using stop-word voting or trained character n-gram profiles.

Stop-word voting needs no training and suits full sentences. Profiles are a naive Bayes model
(Dunning, 1994) that also handles texts without stop words. Both methods break ties by lowest
language code and return a null language when nothing matches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.execution import evaluate_once, materialize
from corpuslens.functions.columns import ColumnOrName, bind
from corpuslens.functions.text import (
    MAX_NGRAM_LENGTH,
    character_grams,
    extract_letter_sequences,
    raw_tokens,
)
from corpuslens.operators.batches import bounded_slices
from corpuslens.operators.joins import skew_aware_join
from corpuslens.operators.lookup import LookupFunction, with_lookup
from corpuslens.operators.ordering import top_rows

ENGLISH = "en"
UNDETERMINED = "und"

GRAMS_PER_LANGUAGE = 1000
MAX_BROADCAST_WEIGHTS = 2_000_000

_WEIGHT_SCALE = 1_000_000
_BITS_PER_CHARACTER = 21
_CHARACTERS_PER_SLICE = 1 << 20


def detect_by_stop_words(
    df: DataFrame, text: ColumnOrName, stop_words: DataFrame
) -> DataFrame:
    """Add ``lang``, the language with the most stop-word matches, and ``votes``, its match count.

    ``stop_words`` has the columns ``word`` and ``lang``. A token can match multiple languages.
    """

    def select_top_language(matched_langs: Column) -> Column:
        def build_sort_key(lang: Column) -> Column:
            votes = F.size(matched_langs) - F.size(F.array_remove(matched_langs, lang))
            return F.struct((-votes).alias("deficit"), lang.alias("lang"))

        return F.array_min(F.transform(F.array_distinct(matched_langs), build_sort_key))

    def detect_language(tokens: Column, lookup_languages: LookupFunction) -> Column:
        return bind(
            F.flatten(F.array_compact(F.transform(tokens, lookup_languages))),
            select_top_language,
        )

    votes = F.coalesce(-F.col("_winner.deficit"), F.lit(0))
    return (
        with_lookup(
            df,
            "_winner",
            raw_tokens(text),
            [stop_words.select("word", "lang")],
            detect_language,
        )
        .withColumns({"lang": F.col("_winner.lang"), "votes": votes})
        .drop("_winner")
    )


def filter_by_language(detected_df: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Return the rows detected as ``lang``. Rows with no detected language are dropped."""
    return detected_df.filter(F.col("lang") == lang)


def language_profiles(
    samples_df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    top_n: int = GRAMS_PER_LANGUAGE,
) -> DataFrame:
    """Train ``(lang, gram, n, weight)`` profiles from texts labelled with their language.

    Every language gets a row for each n-gram in the ``top_n`` of any language. ``weight`` is the
    n-gram's log probability within the language, with add-one smoothing.
    """
    # Aggregate first so that n-grams are extracted once per distinct word in each language.
    counts_df = materialize(
        samples_df.filter(F.col(lang).isNotNull())
        .select(
            F.col(lang).alias("lang"),
            F.explode(extract_letter_sequences(text)).alias("word"),
        )
        .groupBy("lang", "word")
        .count()
        .select("lang", F.explode(character_grams("word")).alias("gram"), "count")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("n"))
    )
    top_ngrams_df = (
        top_rows(counts_df, [F.desc("n"), "gram"], top_n, by=["lang"])
        .select("gram")
        .distinct()
    )
    languages = counts_df.agg(F.collect_set("lang")).scalar()
    smoothed_count = F.col("n") + 1
    return (
        top_ngrams_df.select(F.explode(languages).alias("lang"), "gram")
        .join(counts_df, ["lang", "gram"], "left")
        .fillna(0, ["n"])
        .withColumn(
            "weight",
            F.log(
                smoothed_count / F.sum(smoothed_count).over(Window.partitionBy("lang"))
            ),
        )
    )


def detect_by_profiles(
    df: DataFrame, text: ColumnOrName, profiles_df: DataFrame
) -> DataFrame:
    """Add the most likely ``lang``, its ``score`` and ``n_grams``, the number of matched n-grams.

    The score is a fixed-point log-likelihood in millionths, so it is independent of summation
    order. Profiles with up to ``MAX_BROADCAST_WEIGHTS`` rows are broadcast; larger ones are joined.
    """
    scaled_weight = F.round(F.col("weight") * _WEIGHT_SCALE).cast("bigint")
    weights_df = profiles_df.select("lang", "gram", scaled_weight.alias("weight"))
    weights_table = weights_df.limit(MAX_BROADCAST_WEIGHTS + 1).toArrow()
    words = F.array_join(extract_letter_sequences(text), " ")
    if weights_table.num_rows > MAX_BROADCAST_WEIGHTS:
        detected_df = _detect_by_join(df, words, weights_df)
    else:
        detected_df = _detect_by_broadcast(
            df, words, _GramWeights.from_table(weights_table)
        )
    fields = {name: F.col("_best")[name] for name in ("lang", "score", "n_grams")}
    return detected_df.withColumns(fields).drop("_best")


class _GramWeights(NamedTuple):
    """Language-by-n-gram weight matrix, keyed by each n-gram's bit-packed code points."""

    languages: list[str]
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "_GramWeights":
        def pack_ngram(ngram: str) -> int:
            return sum(
                ord(c) << _BITS_PER_CHARACTER * i for i, c in enumerate(reversed(ngram))
            )

        languages, row_indices = np.unique(
            table["lang"].to_numpy(), return_inverse=True
        )
        packed = np.array(
            [pack_ngram(ngram) for ngram in table["gram"].to_pylist()], dtype=np.int64
        )
        keys, column_indices = np.unique(packed, return_inverse=True)
        # The last row counts known n-grams. Unknown n-grams map to the last, all-zero column.
        weights = np.zeros((len(languages) + 1, len(keys) + 1), dtype=np.int64)
        weights[row_indices, column_indices] = table["weight"].to_numpy()
        weights[-1, :-1] = 1
        return cls(languages.tolist(), keys, weights)

    def sum_over(self, texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Sum each row of the weight matrix over the n-grams of each space-padded text."""
        joined_text = "".join(texts.to_pylist()) + " " * (MAX_NGRAM_LENGTH - 1)
        code_points = np.frombuffer(
            joined_text.encode("utf-32-le"), dtype="<u4"
        ).astype(np.int64)
        packed = np.zeros(lengths.sum(), dtype=np.int64)
        for offset in range(MAX_NGRAM_LENGTH):
            packed = (
                packed << _BITS_PER_CHARACTER
                | code_points[offset : offset + len(packed)]
            )

        # All n-grams starting at a position are prefixes of the longest one. Those that cross a
        # word or text boundary match no profile and contribute 0.
        longest_ngrams = pc.dictionary_encode(pa.array(packed))
        ngram_weights = 0
        for n_dropped in range(MAX_NGRAM_LENGTH):
            prefixes = (
                longest_ngrams.dictionary.to_numpy() >> _BITS_PER_CHARACTER * n_dropped
            )
            column_indices = pc.index_in(prefixes, pa.array(self.keys)).fill_null(
                len(self.keys)
            )
            ngram_weights = ngram_weights + self.weights[:, column_indices.to_numpy()]
        ngram_ids = longest_ngrams.indices.to_numpy()
        text_offsets = np.cumsum(lengths) - lengths
        return np.array(
            [
                np.add.reduceat(row.take(ngram_ids), text_offsets)
                for row in ngram_weights
            ]
        )

    def best(self, texts: pa.Array) -> pa.StructArray:
        lengths = pc.utf8_length(texts).to_numpy()
        sums = np.zeros((len(self.weights), len(texts)), dtype=np.int64)
        for row_slice in bounded_slices(lengths, _CHARACTERS_PER_SLICE):
            sums[:, row_slice] = self.sum_over(texts[row_slice], lengths[row_slice])
        scores = sums[: max(len(self.languages), 1)]
        n_grams = sums[-1]
        is_unknown = n_grams == 0
        lang = pa.array(self.languages, pa.string()).take(
            pa.array(scores.argmax(0), mask=is_unknown)
        )
        columns = [lang, pa.array(scores.max(0), mask=is_unknown), pa.array(n_grams)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "n_grams"])


def _detect_by_broadcast(
    df: DataFrame, words: Column, weights: _GramWeights
) -> DataFrame:
    broadcast_weights = df.sparkSession.sparkContext.broadcast(tuple(weights))

    @F.arrow_udf("lang string, score bigint, n_grams bigint")
    def detect_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_GramWeights(*broadcast_weights.value).best, batches)

    return evaluate_once(
        df, "_best", detect_language(F.concat(F.lit(" "), words, F.lit(" ")))
    )


def _detect_by_join(df: DataFrame, words: Column, weights: DataFrame) -> DataFrame:
    """Score each distinct text once by joining its n-grams to the profiles."""
    hashed_df = materialize(df.withColumn("_text", F.sha2(words, 256)))
    ngrams = F.flatten(
        F.transform(F.array_remove(F.split("words", " "), ""), character_grams)
    )
    text_ngrams_df = materialize(
        hashed_df.groupBy("_text")
        .agg(F.count("*").alias("_copies"), F.first(words).alias("words"))
        .select("_text", "_copies", F.explode_outer(ngrams).alias("gram"))
        .groupBy("_text", "_copies", "gram")
        .agg(F.count("*").alias("n"))
    )
    ngram_weights_df = weights.groupBy("gram").agg(
        F.collect_list(F.struct("lang", "weight")).alias("all")
    )
    lookup_df = materialize(
        text_ngrams_df.groupBy("gram").count().join(ngram_weights_df, "gram", "left")
    )
    sort_key = F.struct(F.col("lang").isNull(), -F.col("score"), "lang")
    top_language_df = (
        skew_aware_join(text_ngrams_df, lookup_df, "gram", "count")
        .select("_text", "_copies", "n", F.inline_outer("all"))
        .groupBy("_text", "_copies", "lang")
        .agg(
            F.sum(F.col("n") * F.col("weight")).alias("score"),
            F.sum(F.when(F.col("weight").isNotNull(), F.col("n")).otherwise(0)).alias(
                "n_grams"
            ),
        )
        .groupBy("_text", "_copies")
        .agg(F.min_by(F.struct("lang", "score", "n_grams"), sort_key).alias("_best"))
    )
    return skew_aware_join(
        hashed_df, materialize(top_language_df), "_text", "_copies"
    ).drop("_text", "_copies")
