"""Lexicon-based polarity with negators and intensifiers.

A lexicon ``(term, milli)`` scores words in thousandths. Modifiers ``(term, pct)`` scale the next
word, and two consecutive modifiers both apply: "not very good" is 700 * 130% * -50%. Scores are
summed as integers, because the neutral class requires an exact comparison with zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.functions.columns import ColumnOrName, as_column, safe_divide
from corpuslens.functions.text import raw_tokens
from corpuslens.operators.lookup import LookupFunction, with_lookup

NEUTRAL_MODIFIER_PCT = 100
SCORE_SCALE = 1000 * NEUTRAL_MODIFIER_PCT * NEUTRAL_MODIFIER_PCT

# Minimum number of scored texts and minimum absolute strength for adding a word to the lexicon.
MIN_TEXTS = 20
MIN_STRENGTH = 500


def sentiment_polarity(
    df: DataFrame,
    text: ColumnOrName,
    lexicon: DataFrame,
    modifiers: DataFrame | None = None,
) -> DataFrame:
    """Add ``hits``, the number of lexicon words in the text, and ``polarity``, their mean score.

    Polarity lies between -1 and 1 and is 0 without hits. Both columns are null for null text.
    """

    def aggregate_scores(tokens: Column, *lookups: LookupFunction) -> Column:
        return F.aggregate(
            _match_lexicon_terms(tokens, *lookups),
            F.struct(F.lit(0).alias("hits"), F.lit(0).cast("bigint").alias("total")),
            lambda acc, hit: F.struct(
                (acc["hits"] + 1).alias("hits"),
                (acc["total"] + hit["score"]).alias("total"),
            ),
        )

    has_text = as_column(text).isNotNull()
    hits = F.col("_tally.hits")
    polarity = safe_divide("_tally.total", hits.cast("bigint") * SCORE_SCALE)
    return (
        with_lookup(
            df,
            "_tally",
            raw_tokens(text),
            _build_lookup_tables(lexicon, modifiers),
            aggregate_scores,
        )
        .withColumns(
            {"hits": F.when(has_text, hits), "polarity": F.when(has_text, polarity)}
        )
        .drop("_tally")
    )


def lexicon_usage(
    df: DataFrame,
    text: ColumnOrName,
    lexicon: DataFrame,
    modifiers: DataFrame | None = None,
) -> DataFrame:
    """Return ``(term, hits, n_rows, n_negated, score_sum)`` per lexicon term, even if unused."""
    scored = with_lookup(
        df,
        "_hits",
        raw_tokens(text),
        _build_lookup_tables(lexicon, modifiers),
        _match_lexicon_terms,
    )

    # Add a null-score marker for each distinct term so the same pass can also count rows.
    row_markers = F.transform(
        F.array_distinct("_hits.term"),
        lambda term: F.struct(
            term.alias("term"),
            F.lit(False).alias("negated"),
            F.lit(None).alias("score"),
        ),
    )
    usage = (
        scored.select(F.inline(F.concat("_hits", row_markers)))
        .groupBy("term")
        .agg(
            F.count("score").alias("hits"),
            F.count_if(F.col("score").isNull()).alias("n_rows"),
            F.count_if("negated").alias("n_negated"),
            F.sum("score").alias("score_sum"),
        )
    )
    return lexicon.select("term").join(usage, "term", "left").fillna(0)


def expand_lexicon(
    df: DataFrame,
    text: str,
    lexicon: DataFrame,
    modifiers: DataFrame,
    blocklist: DataFrame,
    min_texts: int = MIN_TEXTS,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Return ``(term, milli, is_new, n_positive, n_negative)`` for existing and learned terms.

    Texts are deduplicated before counting. A word's strength is the difference between its relative
    document frequencies in positive and negative texts, in thousandths of their sum. Modifiers and
    words in the single-column ``blocklist`` are never added.
    """
    scored = sentiment_polarity(df.select(text), text, lexicon, modifiers)
    polar_texts = (
        scored.filter(F.col("polarity") != 0).select(text, "polarity").distinct()
    )

    # Tokens are never empty, so an empty-string sentinel per text gives the totals in the same pass.
    words = F.explode(F.array_union(raw_tokens(text), F.array(F.lit("")))).alias("term")
    counts = materialize(
        polar_texts.select(words, "polarity")
        .groupBy("term")
        .agg(
            F.count_if(F.col("polarity") > 0).alias("n_positive"),
            F.count_if(F.col("polarity") < 0).alias("n_negative"),
        )
    )

    def cross_multiply(count_col: str, opposite_col: str) -> Column:
        total = counts.filter(F.col("term") == "").select(opposite_col).scalar()
        return F.col(count_col).cast("decimal(16, 0)") * total.cast("decimal(16, 0)")

    positive = cross_multiply("n_positive", "n_negative")
    negative = cross_multiply("n_negative", "n_positive")
    strength = F.expr("1000 * (positive - negative) div nullif(positive + negative, 0)")
    excluded_terms = (
        lexicon.select("term").union(modifiers.select("term")).union(blocklist)
    )
    word_counts = counts.filter(F.col("term") != "")
    new_terms = (
        word_counts.filter(F.col("n_positive") + F.col("n_negative") >= min_texts)
        .join(excluded_terms, "term", "left_anti")
        .withColumns(
            {"positive": positive, "negative": negative, "is_new": F.lit(True)}
        )
        .withColumn("milli", strength.cast("int"))
        .filter(F.abs("milli") >= min_strength)
    )
    existing_terms = lexicon.select("term", "milli", F.lit(False).alias("is_new"))
    existing_terms = existing_terms.join(word_counts, "term", "left").fillna(0)
    return existing_terms.union(new_terms.select(existing_terms.columns))


def _build_lookup_tables(
    lexicon: DataFrame, modifiers: DataFrame | None
) -> list[DataFrame]:
    scores = lexicon.select("term", "milli")
    return [scores] if modifiers is None else [scores, modifiers.select("term", "pct")]


def _match_lexicon_terms(
    tokens: Column,
    lookup_score: LookupFunction,
    lookup_modifier: LookupFunction | None = None,
) -> Column:
    """Return an array with a ``(term, negated, score)`` struct for each token in the lexicon."""

    def modifier_factor(index: Column) -> Column:
        neutral_factor = F.lit(float(NEUTRAL_MODIFIER_PCT * NEUTRAL_MODIFIER_PCT))
        if lookup_modifier is None:
            return neutral_factor
        lag1_pct, lag2_pct = (
            lookup_modifier(F.get(tokens, index - lag))[0] for lag in (1, 2)
        )
        return F.coalesce(
            lag1_pct.cast("double") * F.coalesce(lag2_pct, F.lit(NEUTRAL_MODIFIER_PCT)),
            neutral_factor,
        )

    def score_token(token: Column, index: Column) -> Column:
        base_score = lookup_score(token)[0]
        factor = modifier_factor(index)
        score = F.greatest(
            F.lit(-SCORE_SCALE), F.least(F.lit(SCORE_SCALE), base_score * factor)
        )
        hit = F.struct(
            token.alias("term"),
            (factor < 0).alias("negated"),
            score.cast("bigint").alias("score"),
        )
        return F.when(base_score.isNotNull(), hit)

    return F.array_compact(F.transform(tokens, score_token))
