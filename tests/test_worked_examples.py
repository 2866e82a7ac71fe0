"""Check jobs against hand-computed results on small datasets with ties, nulls and duplicates."""

import math
from datetime import date, timedelta
from math import log

import pytest

from corpuslens.catalog import JOBS
from tests import builders, plain
from tests.builders import START_TIME

NEXT_DAY = START_TIME + timedelta(hours=2)


def make_example_post(
    tweet_id, text, user=0, place="AX", created_at=START_TIME, **overrides
):
    fields = {
        "user_id": user,
        "country": place[0],
        "province": place[1],
        "collected_at": START_TIME,
    }
    return builders.make_post(
        tweet_id, text, created_at=created_at, **fields, **overrides
    )


def expected_relevance_row(sentiment, rank, term, term_count, in_class, in_corpus):
    probability = term_count / in_class
    corpus_share = in_corpus / 11
    return (
        sentiment,
        rank,
        term,
        term_count,
        probability,
        corpus_share,
        log(probability) - 0.4 * log(corpus_share),
    )


SENTIMENT_TABLES = {
    "tweets": [
        *[make_example_post(1, "the good #vote #Vote", user=1)] * 2,
        make_example_post(2, "the bad #vote", user=1, place="BX"),
        make_example_post(3, "not good", user=2, created_at=NEXT_DAY),
        make_example_post(4, "the meh hmm", user=2, created_at=NEXT_DAY),
        make_example_post(5, "der good", place="BY"),
        make_example_post(6, "123", place="BY"),
        make_example_post(7, "the superb", lat=math.nan),
        make_example_post(1, None),
    ],
    "rated_tweets": [
        (1, "not good", 2),
        (2, "not good", 2),
        (3, "don't good", 0),
        (4, "good", 1),
        (5, "go-od", 1),
        (6, None, 1),
        (7, "good", None),
    ],
}
SENTIMENT_EXPECTED = {
    "sentiment_by_day": [
        (date(2024, 4, 8), 3, 2, 0, 1, 2 / 3, 0.7 / 3),
        (date(2024, 4, 9), 2, 0, 1, 1, 0.0, -0.175),
    ],
    "sentiment_by_place": [
        ("A", "X", 4, 4, 2, 0.5),
        ("B", "X", 1, 1, 0, 0.0),
        ("B", "Y", 2, 0, 0, None),
    ],
    "sentiment_by_author": [(1, 3, 2, 2, 2 / 3, 0.6), (2, 2, 2, 0, 0.0, 0.4)],
    "sentiment_by_hashtag": [("vote", 3, 2, 0, 1, 1)],
    "sentiment_term_relevance": [
        expected_relevance_row(0, 1, "hmm", 1, in_class=2, in_corpus=1),
        expected_relevance_row(0, 2, "meh", 1, in_class=2, in_corpus=1),
        expected_relevance_row(1, 1, "vote", 4, in_class=6, in_corpus=5),
        expected_relevance_row(1, 2, "good", 2, in_class=6, in_corpus=3),
        expected_relevance_row(2, 1, "bad", 1, in_class=3, in_corpus=1),
        expected_relevance_row(2, 2, "good", 1, in_class=3, in_corpus=3),
        expected_relevance_row(2, 3, "vote", 1, in_class=3, in_corpus=5),
    ],
    "lexicon_usage": [
        ("good", 4, 4, 1, 17_500_000),
        ("bad", 1, 1, 0, -7_000_000),
        ("meh", 1, 1, 0, 0),
        ("superb", 1, 1, 0, 10_000_000),
        ("pretty", 0, 0, 0, 0),
        ("naïve", 0, 0, 0, 0),
    ],
    "lexicon_coverage": [
        ("en", 5, 0, 1, 2, 2, 1.0, 0.0),
        ("de", 1, 0, 0, 1, 0, 1.0, None),
        ("und", 1, 1, 0, 0, 0, 0.0, 1.0),
    ],
    "compare_scorers": [
        ("modified", 5, 0.8, 6 / 7, 82 / 105, 60.0, 6 / 7),
        ("plain", 5, 0.2, 0.0, 2 / 15, None, None),
        ("modified_cleaned", 5, 0.8, 0.8, 0.8, 40.0, 0.8),
        ("plain_cleaned", 5, 0.4, 0.0, 8 / 35, None, None),
    ],
    "missing_profile": [
        (name, 1, 100 / 9) if name in ("tweet", "lat") else (name, 0, 0.0)
        for name in builders.schema("tweets").names
    ],
    "class_distribution": [
        ("loaded", None, 9),
        *(("complete", sentiment, n) for sentiment, n in [(0, 2), (1, 3), (2, 2)]),
        ("english", 1, 2),
        ("english", 2, 3),
        ("train", 2, 2),
        ("test", 2, 1),
        ("test", 1, 2),
    ],
    "preview_rows": [
        (1, 1, START_TIME, None),
        (2, 1, START_TIME, "the good #vote #Vote"),
        (3, 1, START_TIME, "the good #vote #Vote"),
        (4, 2, START_TIME, "the bad #vote"),
        (5, 3, START_TIME, "not good"),
    ],
}

LANGUAGE_TABLES = {
    "language_samples": [
        (1, "en", "a"),
        (2, "en", "a"),
        (3, "de", "B"),
        (4, "es", "b"),
        (5, None, "c"),
        (6, "de", None),
    ],
    "tweets": [
        *[make_example_post(1, "a")] * 2,
        make_example_post(2, "b"),
        make_example_post(3, "a b"),
        make_example_post(4, "c"),
        make_example_post(5, None),
        make_example_post(6, "A", likes=None),
    ],
    "documents": [
        (1, "the cat cat dog", "en"),
        (2, "the cat cat dog", "en"),
        (3, "in fox dog", "en"),
        (4, None, None),
        (5, "el owl bat", "es"),
    ],
}
# Each language has eight n-grams. In millionths, ln(3/16) is -1,673,976, ln(2/12) is -1,791,759
# and ln(1/12) is -2,484,907.
LANGUAGE_EXPECTED = {
    "language_profiles": [
        (lang, ngram, n, log(probability))
        for lang, letter, n, probability in [
            ("en", "a", 2, 3 / 16),
            ("en", "b", 0, 1 / 16),
            ("de", "a", 0, 1 / 12),
            ("de", "b", 1, 2 / 12),
            ("es", "a", 0, 1 / 12),
            ("es", "b", 1, 2 / 12),
        ]
        for ngram in (letter, f" {letter}", f"{letter} ", f" {letter} ")
    ],
    "detect_language_ngrams": [
        *((tweet_id, START_TIME, "en", -6_695_904, 4) for tweet_id in (1, 1, 6)),
        (2, START_TIME, "de", -7_167_036, 4),
        (3, START_TIME, "de", -17_106_664, 8),
        (4, START_TIME, None, None, 0),
        (5, START_TIME, None, None, 0),
    ],
    "filter_language": [tuple(make_example_post(1, "a").values())] * 2,
    "language_agreement": [
        ("en", "en", 3, 0.75),
        ("en", "de", 1, 0.25),
        ("und", "de", 1, 1 / 3),
        ("und", "und", 2, 2 / 3),
    ],
    "language_confusion": [
        ("en", "en", 2, 2 / 3),
        ("en", "de", 1, 1 / 3),
        ("es", "es", 1, 1.0),
        ("und", "und", 1, 1.0),
    ],
    "document_keywords": [
        *((doc_id, 1, "cat", 2, 2, 2 * log(2)) for doc_id in (1, 2)),
        *((doc_id, 2, "dog", 1, 3, log(1.5)) for doc_id in (1, 2, 3)),
        (3, 1, "fox", 1, 1, log(3)),
        (5, 1, "bat", 1, 1, log(3)),
        (5, 2, "el", 1, 1, log(3)),
        (5, 3, "owl", 1, 1, log(3)),
    ],
}

# 30 positive and 10 negative texts, plus a duplicated slogan counted once. Rounded towards zero,
# "sun" has strength 1000 * (22 * 10 - 2 * 31) / (22 * 10 + 2 * 31) = 560. "day" is neutral.
WEATHER_TABLES = {
    "tweets": [
        *(
            make_example_post(n, f"the good day {'sun sun' * (n < 22)} {n}")
            for n in range(30)
        ),
        *(
            make_example_post(n, f"the bad day {'Sun' * (n < 2)} {n}")
            for n in range(10)
        ),
        *[make_example_post(0, "the superb slogan")] * 25,
        make_example_post(0, None),
    ]
}
WEATHER_EXPECTED = {
    "lexicon_expansion": [
        ("sun", 560, True, 22, 2),
        ("good", 700, False, 30, 0),
        ("bad", -700, False, 0, 10),
        ("superb", 1000, False, 1, 0),
        *(
            (term, builders.LEXICON[term], False, 0, 0)
            for term in ("pretty", "meh", "naïve")
        ),
    ]
}

EXAMPLES = [
    (SENTIMENT_TABLES, SENTIMENT_EXPECTED),
    (LANGUAGE_TABLES, LANGUAGE_EXPECTED),
    (WEATHER_TABLES, WEATHER_EXPECTED),
]


@pytest.mark.parametrize(
    "tables, name, expected",
    [
        pytest.param(tables, *job, id=job[0])
        for tables, jobs in EXAMPLES
        for job in jobs.items()
    ],
)
def test_job_output_matches_hand_computed_rows(spark, tmp_path, tables, name, expected):
    result_df = JOBS[name](spark, builders.write(tmp_path, **tables))
    expected_rows = [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    plain.assert_same_rows(plain.rows(result_df), expected_rows)
