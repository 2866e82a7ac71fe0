"""Stop-word removal and exact term statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.execution import cached, materialize
from corpuslens.functions.columns import ColumnOrName, as_column
from corpuslens.functions.text import count_terms
from corpuslens.operators.joins import skew_aware_join
from corpuslens.operators.language import ENGLISH
from corpuslens.operators.lookup import LookupFunction, with_lookup
from corpuslens.operators.ordering import running_sums, top_rows

# Default number of terms in a vocabulary, a word cloud and a document's keyword list.
VOCABULARY_SIZE = 262_144
WORD_CLOUD_TERMS = 500
KEYWORDS_PER_DOCUMENT = 10
# Log-likelihood ratio above which a bigram is a collocation (p is about 1 in 20 million).
PHRASE_THRESHOLD = 30.0
# Size limits for the frequent terms used in the per-document lookup and in the broadcast join.
MAX_LISTED_BYTES = 384 << 10
MAX_BROADCAST_BYTES = 8 << 20
# Overhead of storing a term and its count, excluding the term's text.
_BYTES_PER_TERM = 32


def remove_stopwords(
    df: DataFrame, tokens: ColumnOrName, stop_words: DataFrame, lang: str = ENGLISH
) -> DataFrame:
    """Add ``terms``: the tokens that are not stop words of ``lang``, keeping order and duplicates.

    Tokens must be lowercase, as all tokenizers here produce them; stop words may be in any case.
    """

    def filter_tokens(words: Column, lookup: LookupFunction) -> Column:
        return F.filter(words, lambda word: lookup(word).isNull())

    return with_lookup(
        df,
        "terms",
        as_column(tokens),
        [_select_stop_words(stop_words, lang)],
        filter_tokens,
    )


def extract_bigrams(
    df: DataFrame, tokens: ColumnOrName, stop_words: DataFrame, lang: str = ENGLISH
) -> DataFrame:
    """Add ``pairs``: a ``(first, second)`` struct for each adjacent token pair with no stop word."""

    def build_bigrams(words: Column, lookup: LookupFunction) -> Column:
        def to_bigram(word: Column, index: Column) -> Column:
            previous = F.get(words, index - 1)
            is_valid = (
                previous.isNotNull() & lookup(previous).isNull() & lookup(word).isNull()
            )
            return F.when(
                is_valid, F.struct(previous.alias("first"), word.alias("second"))
            )

        return F.array_compact(F.transform(words, to_bigram))

    return with_lookup(
        df,
        "pairs",
        as_column(tokens),
        [_select_stop_words(stop_words, lang)],
        build_bigrams,
    )


def term_counts(
    df: DataFrame, terms: ColumnOrName = "terms", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(term, n)``: the number of occurrences of each term within each group."""
    occurrences = df.select(*by, F.explode(terms).alias("term"))
    return occurrences.groupBy(*by, "term").agg(F.count("*").alias("n"))


def top_terms(
    counts: DataFrame, n: int = WORD_CLOUD_TERMS, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the top ``n`` of ``term_counts`` for a word cloud, with ``size`` relative to rank 1."""
    ranked = top_rows(counts, [F.desc("n"), "term"], n, by)
    size = F.col("n") / F.max("n").over(Window.partitionBy(*by))
    return ranked.select(*by, "rank", "term", "n", size.alias("size"))


def find_collocations(
    df: DataFrame, bigrams: ColumnOrName, threshold: float = PHRASE_THRESHOLD
) -> DataFrame:
    """Return ``(phrase, n, score)`` for bigrams that occur more often than expected by chance.

    ``bigrams`` is an array of ``(first, second)`` structs. ``score`` is Dunning's log-likelihood
    ratio over the 2x2 contingency table of the first and second terms.
    """
    counts = materialize(
        df.select(F.inline(bigrams))
        .groupBy("first", "second")
        .agg(F.count("*").alias("n"))
    )
    scored = counts.withColumn("total", counts.agg(F.sum("n").cast("double")).scalar())
    # Frequent terms appear in many distinct bigrams, so both joins must handle skewed keys.
    for join_key in ("first", "second"):
        marginals = counts.groupBy(join_key).agg(
            F.sum("n").alias(f"n_{join_key}"), F.count("*").alias("rows")
        )
        scored = skew_aware_join(scored, materialize(marginals), join_key, "rows").drop(
            "rows"
        )

    n, n_first, n_second, total = map(F.col, ("n", "n_first", "n_second", "total"))
    cells = [
        (n, n_first, n_second),
        (n_first - n, n_first, total - n_second),
        (n_second - n, total - n_first, n_second),
        (total - n_first - n_second + n, total - n_first, total - n_second),
    ]
    score = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / row_total * total / col_total)
        ).otherwise(0.0)
        for observed, row_total, col_total in cells
    )
    return (
        scored.filter(n / n_first > n_second / total)
        .select(
            F.concat_ws(" ", "first", "second").alias("phrase"),
            "n",
            score.alias("score"),
        )
        .filter(F.col("score") > threshold)
    )


def vocabulary(
    df: DataFrame, terms: str = "terms", size: int = VOCABULARY_SIZE, min_df: int = 1
) -> DataFrame:
    """Return ``(term_id, term, n, df)`` for the ``size`` most frequent terms.

    IDs are deterministic: assigned from 0 by descending count, with ties broken alphabetically.
    """
    # Append each row's distinct terms so one aggregation gives both term and document frequency.
    exploded_terms = F.posexplode(F.concat(terms, F.array_distinct(terms))).alias(
        "index", "term"
    )
    is_occurrence = F.col("index") < F.col("length")
    counts = (
        df.withColumn("length", F.size(terms))
        .select("length", exploded_terms)
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("n"), F.count_if(~is_occurrence).alias("df")
        )
        .filter(F.col("df") >= min_df)
    )
    with cached(counts):
        candidates = counts.filter(F.col("n") >= _find_count_threshold(counts, size))
        ranked = running_sums(candidates, {"place": F.lit(1)}, [F.desc("n"), "term"])
    term_id = (F.col("place") - 1).cast("int").alias("term_id")
    return ranked.filter(F.col("place") <= size).select(term_id, "term", "n", "df")


def inverse_document_frequency(df: ColumnOrName, n_docs: ColumnOrName) -> Column:
    """Return the smoothed IDF, ``ln((n_docs + 1) / (df + 1))``; 0 for a term in every document."""
    return F.log((as_column(n_docs) + 1) / (as_column(df) + 1))


def extract_keywords(
    df: DataFrame,
    key: str,
    terms: ColumnOrName = "terms",
    n: int = KEYWORDS_PER_DOCUMENT,
) -> DataFrame:
    """Return each document's top ``n`` terms by TF-IDF as ``(key, rank, term, tf, df, weight)``.

    Terms that cannot reach the top ``n`` are pruned map-side. Of the rest, frequent terms get their
    ``df`` from a size-limited broadcast join, and only rare terms need a shuffle join.
    """
    documents = materialize(df.select(key, count_terms(terms).alias("counts")))
    document_terms = documents.select(key, F.inline("counts"))
    doc_freqs = materialize(
        document_terms.groupBy("term").agg(F.count("*").alias("df"))
    )
    n_docs = F.lit(documents.count())

    def meets_lower_bound(doc_freq: ColumnOrName) -> Column:
        return F.col("tf") * inverse_document_frequency(doc_freq, n_docs) >= F.col(
            "_bar"
        )

    lookup_table = doc_freqs.filter(_is_frequent_term(doc_freqs, MAX_LISTED_BYTES))
    is_frequent = _is_frequent_term(doc_freqs, MAX_BROADCAST_BYTES)
    candidates = materialize(
        _with_weight_lower_bound(documents, lookup_table, n_docs, n)
        .select(key, "_bar", F.inline("counts"))
        # A document frequency of 1 gives an upper bound on the term's weight.
        .filter(meets_lower_bound(F.lit(1)))
        .join(F.broadcast(doc_freqs.filter(is_frequent)), "term", "left")
        .filter(F.col("df").isNull() | meets_lower_bound("df"))
        .drop("_bar")
    )
    rare_terms = candidates.filter("df IS NULL").drop("df")
    return (
        skew_aware_join(rare_terms, doc_freqs.filter(~is_frequent), "term", "df")
        .unionByName(candidates.filter("df IS NOT NULL"))
        .withColumn("weight", F.col("tf") * inverse_document_frequency("df", n_docs))
        .transform(top_rows, [F.desc("weight"), "term"], n, by=[key])
        .select(key, "rank", "term", "tf", "df", "weight")
    )


def _with_weight_lower_bound(
    documents: DataFrame, lookup_table: DataFrame, n_docs: Column, n: int
) -> DataFrame:
    """Add ``_bar``: the document's ``n``-th highest weight among terms in ``lookup_table``.

    It is 0 if fewer than ``n`` terms match. For any choice of lookup terms, it is a lower bound on
    the weights of the document's keywords.
    """

    def compute_lower_bound(terms: Column, lookup: LookupFunction) -> Column:
        def tf_idf(term: Column, tf: Column) -> Column:
            return tf * inverse_document_frequency(lookup(term)[0], n_docs)

        weights = F.sort_array(F.zip_with(terms, "counts.tf", tf_idf), asc=False)
        return F.coalesce(F.get(weights, n - 1), F.lit(0.0))

    return with_lookup(
        documents, "_bar", F.col("counts.term"), [lookup_table], compute_lower_bound
    )


def _is_frequent_term(doc_freqs: DataFrame, max_bytes: int) -> Column:
    """Return a predicate for the highest-``df`` non-null terms that fit in ``max_bytes``.

    The cutoff comes from a histogram of document frequencies.
    """
    is_not_null = F.col("term").isNotNull()
    histogram = (
        doc_freqs.filter(is_not_null)
        .groupBy(F.floor(8 * F.log2("df")))
        .agg(F.max("df"), F.sum(F.octet_length("term") + _BYTES_PER_TERM))
    )
    for _, max_doc_freq, n_bytes in sorted(histogram.collect(), reverse=True):
        max_bytes -= n_bytes
        if max_bytes < 0:
            return is_not_null & (F.col("df") > max_doc_freq)
    return is_not_null


def _find_count_threshold(counts: DataFrame, size: int) -> int:
    """Return a lower bound on the top ``size`` term counts, to avoid sorting the long tail."""
    histogram = counts.groupBy(F.floor(8 * F.log2("n"))).agg(F.min("n"), F.count("*"))
    for _, min_count, n_terms in sorted(histogram.collect(), reverse=True):
        size -= n_terms
        if size <= 0:
            return min_count
    return 0


def _select_stop_words(stop_words: DataFrame, lang: str) -> DataFrame:
    return stop_words.filter(F.col("lang") == lang).select(F.lower("word"), "lang")
