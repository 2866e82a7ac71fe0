"""Score document toxicity with a finite-state grammar, and fit the grammar to labelled data.

The built-in grammar has a small English lexicon. ``fit_grammar`` learns two things from labels:
additional insults and epithets, in any language with word delimiters, and the grammar's weights.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from corpuslens.execution import evaluate_once, materialize
from corpuslens.llm.columns import (
    unique_column_name,
    named,
    sliced_udf,
    text_or_empty,
    with_struct_fields,
)
from corpuslens.llm.sampling import bounded_sample
from corpuslens.llm.toxicity_grammar import (
    DEFAULT_WEIGHTS,
    ENGLISH_WORDS,
    WORD,
    Grammar,
    Reading,
    normalize_texts,
)
from corpuslens.operators.joins import broadcast_if_small
from corpuslens.reporting import log_metrics

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 50_000
MAX_BROADCAST_CANDIDATES = 50_000
_TEXT_BYTES_PER_TASK = 16 << 20
_WORDS_PER_TASK = 40_000
_SHORTEST_STEM = 4
_LONGEST_STEM = 10
_LONGEST_WORD = 64
# Minimum fraction of a word's occurrences in toxic documents to qualify as an epithet or an insult.
_EPITHET_PRECISION, _INSULT_PRECISION = 0.7, 0.97
# A toxic document is covered by one insult or two epithets.
_COVERAGE_WEIGHTS = {"insult": 1.0, "epithet": 0.5}
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_PRIOR_VARIANCE = 4.0
_NEWTON_ITERATIONS = 25

_SCORE_SCHEMA = """struct<
    score: double, clauses: array<struct<start: int, end: int, pattern: string, weight: double>>
>"""
_ARROW_CLAUSE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "pattern": pa.string(),
        "weight": pa.float64(),
    }
)
_ARROW_SCORE = pa.struct({"score": pa.float64(), "clauses": pa.list_(_ARROW_CLAUSE)})
_FEATURES_SCHEMA = "struct<patterns: array<array<string>>, n_direct: int, length: int>"
_ARROW_FEATURES = pa.struct(
    {
        "patterns": pa.list_(pa.list_(pa.string())),
        "n_direct": pa.int32(),
        "length": pa.int32(),
    }
)


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the matched ``clauses`` that explain it.

    Each clause has ``start`` and ``end`` offsets in code points, and the ``pattern`` and ``weight``
    of its highest-weighted match. Scoring uses the full text and no other column. Null or empty
    text gets the same score as any other text with no matches.
    """
    score_udf = sliced_udf(partial(_score_texts, grammar), _SCORE_SCHEMA)
    return with_struct_fields(docs, score_udf(text_or_empty(text)))


def drop_toxic(
    docs: DataFrame,
    grammar: Grammar,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_udf = sliced_udf(partial(_score_texts, grammar), _SCORE_SCHEMA)
    score_col = unique_column_name(docs, "_score")
    scored_df = evaluate_once(docs, score_col, score_udf(text_or_empty(text))["score"])
    return scored_df.filter(F.col(score_col) < threshold).drop(score_col)


def fit_grammar(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> Grammar:
    """Learn insults and weights from a hash sample of at most ``max_rows`` labelled documents.

    ``labels`` has a ``key`` column and a ``label`` column of 1 or 0. Null keys and labels are
    ignored, and duplicate labels count once. Identical texts with the same label are deduplicated
    before counting words. Returns the built-in grammar unless both classes are present.
    """
    valid_labels = labels.select(
        named(key).alias("id"), named(label).cast("int").alias("toxic")
    ).dropna()
    sampled_labels = bounded_sample(
        valid_labels.distinct(), valid_labels.count(), max_rows
    )
    texts = docs.select(named(key).alias("id"), text_or_empty(text).alias("text"))
    labelled_df = texts.join(F.broadcast(sampled_labels), "id")
    examples = materialize(
        labelled_df.withColumn("row", F.monotonically_increasing_id())
    )
    if examples.select("toxic").distinct().count() < 2:
        return Grammar()

    deduplicated_df = _deduplicate_texts(examples).coalesce(
        _estimate_partition_count(examples)
    )
    learned_terms = _select_covering_terms(
        deduplicated_df, _find_candidate_terms(deduplicated_df)
    )
    features_udf = sliced_udf(
        partial(_extract_features, Grammar(learned_terms)), _FEATURES_SCHEMA
    )
    feature_counts = (
        examples.withColumn("reading", features_udf("text"))
        .groupBy("toxic", "reading")
        .agg(F.count_distinct("id").alias("n"))
    )
    grammar = Grammar(learned_terms, _fit_weights(sorted(feature_counts.collect())))
    log_metrics(
        "toxicity grammar", {"learned_words": len(learned_terms)} | grammar.weights
    )
    return grammar


def _score_texts(grammar: Grammar, texts: pa.Array) -> pa.Array:
    results = []
    for clauses, length in zip(
        grammar.clauses(texts), pc.utf8_length(texts).to_pylist()
    ):
        top_matches = (
            (start, end, max(matches, key=grammar.weight))
            for start, end, matches in clauses
        )
        spans = [
            (start, end, "+".join(m), grammar.weight(m))
            for start, end, m in top_matches
        ]
        results.append((grammar.score(Reading.of(clauses, length)), spans))
    return pa.array(results, _ARROW_SCORE)


def _extract_features(grammar: Grammar, texts: pa.Array) -> pa.Array:
    features = map(
        Reading.of, grammar.clauses(texts), pc.utf8_length(texts).to_pylist()
    )
    return pa.array(list(features), _ARROW_FEATURES)


def _extract_distinct_words(texts: pa.Array) -> pa.Array:
    words = [
        list(set(WORD.findall(text))) for text in normalize_texts(texts).to_pylist()
    ]
    return pa.array(words, pa.list_(pa.string()))


def _deduplicate_texts(examples: DataFrame) -> DataFrame:
    """Deduplicate on ``(toxic, text)``, comparing SHA-256 hashes to avoid shuffling the text."""
    duplicate_groups = examples.groupBy("toxic", F.unhex(F.sha2("text", 256)))
    first_row_ids = materialize(
        duplicate_groups.agg(F.min("row").alias("row")).select("row")
    )
    return examples.join(broadcast_if_small(first_row_ids), "row", "left_semi").select(
        "toxic", "text"
    )


def _estimate_partition_count(examples: DataFrame) -> int:
    """Estimate how many partitions to coalesce the examples into, based on the largest partition.

    A larger corpus leaves fewer sampled rows in each input split, which makes map-side aggregation
    of word counts less effective unless the partitions are coalesced.
    """
    sizes = examples.groupBy(F.spark_partition_id()).agg(
        F.sum(F.octet_length("text")).alias("n")
    )
    max_bytes = sizes.agg(F.max("n")).first()[0] or 1
    return math.ceil(
        examples.rdd.getNumPartitions() / max(_TEXT_BYTES_PER_TASK // max_bytes, 1)
    )


def _explode_words() -> Column:
    """Explode ``text`` into one row per distinct ``word``."""
    return F.explode(
        sliced_udf(_extract_distinct_words, "array<string>")("text")
    ).alias("word")


def _explode_terms() -> Column:
    """Explode ``word`` into one row per matching ``term``: the word itself and its stems."""
    word = F.col("word")
    stems = (
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), F.lit("*")))
        for n in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    return F.explode(F.array_compact(F.array(word, *stems))).alias("term")


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Find terms that are significantly overrepresented in toxic documents.

    Returns each ``term`` with its ``symbol`` and log-likelihood ratio (``evidence``).
    """
    word_counts = materialize(
        examples.select("toxic", _explode_words())
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("uses"))
        .filter(F.length("word") <= _LONGEST_WORD)
    )
    n_toxic = F.col("toxic")
    n_clean = F.col("uses") - F.col("toxic")
    base_rate = word_counts.agg(F.try_divide(F.sum("toxic"), F.sum("uses"))).scalar()
    precision = n_toxic / F.col("uses")
    log_likelihood_ratio = n_toxic * F.ln(
        F.try_divide(precision, base_rate)
    ) + F.coalesce(
        n_clean * F.ln(F.try_divide(1 - precision, 1 - base_rate)), F.lit(0.0)
    )
    symbol = F.when(precision >= _INSULT_PRECISION, "insult").otherwise("epithet")
    return (
        _aggregate_term_counts(word_counts)
        .withColumn("evidence", log_likelihood_ratio)
        .filter((precision >= _EPITHET_PRECISION) & (precision > base_rate))
        .filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .select("term", symbol.alias("symbol"), "evidence")
    )


def _aggregate_term_counts(word_counts: DataFrame) -> DataFrame:
    """Sum ``toxic`` and ``uses`` for each ``term`` over the words it matches.

    All words matching a term share a prefix, so repartitioning the words by prefix avoids shuffling
    the far more numerous terms. Terms are shuffled only for skewed prefixes, which on their own
    would exceed half of an average partition.
    """
    prefix = F.substring("word", 1, _SHORTEST_STEM)

    def sum_by_term(df: DataFrame) -> DataFrame:
        return (
            df.select("*", _explode_terms())
            .groupBy(prefix.alias("prefix"), "term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
            .drop("prefix")
        )

    n_words = word_counts.count()
    shuffle_partitions = int(
        word_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(shuffle_partitions, math.ceil(n_words / _WORDS_PER_TASK))
    skewed_prefixes = (
        word_counts.groupBy(prefix)
        .count()
        .filter(F.col("count") > n_words / n_tasks / 2)
    )
    is_skewed = prefix.isin([row[0] for row in skewed_prefixes.collect()])
    unskewed_df = word_counts.filter(~is_skewed).repartition(n_tasks, prefix)
    return sum_by_term(unskewed_df).unionByName(
        sum_by_term(word_counts.filter(is_skewed))
    )


def _select_covering_terms(
    examples: DataFrame, candidates: DataFrame
) -> dict[str, str]:
    """Greedily select candidates that occur in uncovered toxic documents, strongest evidence first.

    When a toxic document has many near-duplicates, all of its rare words become candidates. Real
    insults also occur in other documents, so they rank higher and cover the duplicates first.
    A built-in epithet that qualifies as a candidate does not need to add coverage.

    The number of candidates is unbounded, so they are broadcast only when there are few, and are
    fetched to the driver one partition at a time.
    """
    candidates = materialize(candidates)
    if candidates.count() <= MAX_BROADCAST_CANDIDATES:
        candidates = F.broadcast(candidates)
    ranked_terms = (
        examples.filter("toxic = 1")
        .withColumn("document", F.xxhash64("text"))
        .select("document", _explode_words())
        .select("document", _explode_terms())
        .join(candidates, "term")
        .groupBy("term", "symbol", "evidence")
        # A document appears in a stem's list once for each of its words with that stem.
        .agg(F.collect_list("document"))
        .orderBy(
            F.desc("evidence"),
            F.col("term").endswith("*"),
            F.length("term").desc(),
            "term",
        )
    )
    builtin_epithets = set(ENGLISH_WORDS["epithet"].split())
    selected_terms = {}
    symbols_by_stem = defaultdict(set)
    coverage = defaultdict(float)
    for term, symbol, _, doc_hashes in ranked_terms.toLocalIterator(
        prefetchPartitions=True
    ):
        stems = _get_covering_stems(term)
        overlapping_symbols = {
            *map(selected_terms.get, stems),
            *symbols_by_stem.get(term, ()),
        }
        if overlapping_symbols & {symbol, "insult"}:
            continue
        if term in builtin_epithets or any(
            coverage[doc_hash] < 1 for doc_hash in doc_hashes
        ):
            selected_terms[term] = symbol
            for stem in stems:
                symbols_by_stem[stem].add(symbol)
            for doc_hash in doc_hashes:
                coverage[doc_hash] += _COVERAGE_WEIGHTS[symbol]
    return selected_terms


def _get_covering_stems(term: str) -> list[str]:
    """Return the stems that match every word matched by ``term``, itself a word or a stem."""
    prefix = term.removesuffix("*")[:_LONGEST_STEM]
    return [prefix[:n] + "*" for n in range(_SHORTEST_STEM, len(prefix) + 1)]


def _fit_weights(feature_counts: Sequence[Row]) -> dict[str, float]:
    """Fit MAP weights with damped Newton steps, using a Gaussian prior centred on the defaults.

    Labels that never occur in the examples (negation, for instance) keep their default weight.
    """
    names = list(DEFAULT_WEIGHTS)
    prior = np.array(list(DEFAULT_WEIGHTS.values()))
    feature_matrices = [
        np.array(
            [
                [f.get(name, 0) for name in names]
                for f in Reading(*row.reading).features()
            ]
        )
        for row in feature_counts
    ]
    y, counts = np.array([(row.toxic, row.n) for row in feature_counts], float).T
    weights = prior.copy()
    for _ in range(_NEWTON_ITERATIONS):
        x = np.array(
            [matrix[np.argmax(matrix @ weights)] for matrix in feature_matrices]
        )
        p = (1 + np.tanh(x @ weights / 2)) / 2
        gradient = x.T @ (counts * (p - y)) + (weights - prior) / _PRIOR_VARIANCE
        hessian = (x.T * (counts * p * (1 - p))) @ x + np.eye(
            len(names)
        ) / _PRIOR_VARIANCE
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return dict(zip(names, weights.round(6).tolist()))
