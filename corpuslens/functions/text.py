"""Text cleaning and tokenization.

Features and topics are built from *cleaned* text, which has only ASCII letters. Language detection
and sentiment scoring use the *raw* text, where accents and apostrophes are significant.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.functions.columns import ColumnOrName, as_column, bind

MAX_NGRAM_LENGTH = 3

# Characters removed by cleaning, equivalent to [^a-zA-Z\s]. Listing the letters explicitly lets
# Java use a bit set; the version with ranges ran 30x slower with multiple task threads.
_NOT_LETTER_OR_SPACE = rf"[^{string.ascii_letters} \t\n\x0B\f\r]+"


def _extract_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def _normalize_ascii_letters(text: ColumnOrName) -> Column:
    return F.lower(F.regexp_replace(text, _NOT_LETTER_OR_SPACE, ""))


def clean_text(text: ColumnOrName) -> Column:
    """Normalize text to lowercase ASCII letters and single spaces.

    Other characters are removed, so ``well-made`` becomes ``wellmade``. The result is not trimmed.
    """
    return F.regexp_replace(_normalize_ascii_letters(text), r"\s+", " ")


def tokenize(text: ColumnOrName, keep_empty: bool = False) -> Column:
    """Lowercase text and split it on whitespace; null text returns an empty array.

    With ``keep_empty``, the result matches MLlib's ``Tokenizer``, which keeps all empty tokens
    except trailing ones.
    """
    if not keep_empty:
        return _extract_matches(F.lower(text), r"\S+")
    trimmed = F.regexp_replace(F.lower(text), r"(?<!\s)\s+\z", "")
    has_tokens = (trimmed != "") | (as_column(text) == "")
    return F.when(has_tokens, F.split(trimmed, r"\s")).otherwise(F.array())


def clean_tokens(text: ColumnOrName) -> Column:
    """Return cleaned tokens in order; equivalent to ``tokenize(clean_text(text))`` in fewer steps."""
    return _extract_matches(_normalize_ascii_letters(text), r"\S+")


def word_tokens(
    text: ColumnOrName, min_length: int = 2, max_length: int = 15
) -> Column:
    """Return cleaned tokens filtered by length. The defaults drop single letters and most URLs."""
    return _extract_matches(
        _normalize_ascii_letters(text),
        rf"(?<!\S)\S{{{min_length},{max_length}}}+(?!\S)",
    )


def raw_tokens(text: ColumnOrName) -> Column:
    """Extract lowercase words in any script, allowing one inner apostrophe (straight or curly)."""
    normalized = F.replace(F.lower(text), F.lit("\u2019"), F.lit("'"))
    return _extract_matches(normalized, r"\p{L}+(?:'\p{L}+)?")


def extract_letter_sequences(text: ColumnOrName) -> Column:
    """Extract lowercase letter sequences in any script."""
    return _extract_matches(F.lower(text), r"\p{L}+")


def character_grams(word: ColumnOrName) -> Column:
    """Return character n-grams (n = 1 to 3) of a space-padded word, excluding padding unigrams."""
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    ngrams = [
        _extract_matches(padded, rf"(?=(.{{{n}}})).", 1)
        for n in range(2, MAX_NGRAM_LENGTH + 1)
    ]
    return F.concat(_extract_matches(word, "."), *ngrams)


def extract_hashtags(text: ColumnOrName) -> Column:
    """Extract distinct lowercase hashtags, without the leading ``#``."""
    return F.array_distinct(
        _extract_matches(F.lower(text), r"#([\p{L}0123456789_]+)", 1)
    )


def count_terms(terms: ColumnOrName) -> Column:
    """Return a ``(term, tf)`` struct per distinct term by run-length encoding the sorted array."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def get_run_end(term: Column, index: Column) -> Column:
            return F.when(~term.eqNullSafe(F.get(sorted_terms, index + 1)), index + 1)

        def build_term_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, index: F.struct(
                    F.get(sorted_terms, end - 1).alias("term"),
                    (end - F.coalesce(F.get(run_ends, index - 1), F.lit(0))).alias(
                        "tf"
                    ),
                ),
            )

        return bind(
            F.array_compact(F.transform(sorted_terms, get_run_end)), build_term_counts
        )

    return bind(F.sort_array(terms), run_length_encode)
