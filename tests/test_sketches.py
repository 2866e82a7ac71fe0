"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from corpuslens.catalog import JOBS
from tests import builders, plain


@pytest.fixture(scope="module")
def long_tailed(tmp_path_factory):
    """Write a collection with far more distinct terms than a sketch has counters."""
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklm")
    posts = []
    for i in range(2000):
        term_ids = [i % 5, 100 + i % 17, *range(1000 + i * 60, 1060 + i * 60)]
        posts.append(
            builders.make_post(
                i, "the " + " ".join(map(str, term_ids)).translate(digits_to_letters)
            )
        )
    return builders.write(tmp_path_factory.mktemp("long_tailed"), tweets=posts)


@pytest.fixture(params=["medium", "odd", "empty", "long_tailed"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_top_terms_includes_all_frequent_and_no_rare_terms(spark, folder):
    counts = Counter(
        term for post in plain.analysed_posts(folder) for term in post["terms"]
    )
    total = counts.total()
    top_terms = JOBS["approx_top_terms"](spark, folder).collect()

    assert {row.term for row in top_terms} >= {
        t for t, n in counts.items() if n >= 0.001 * total
    }
    for row in top_terms:
        assert row.total == total
        assert counts[row.term] >= 0.0005 * total
        assert abs(row.estimate - counts[row.term]) <= 0.00025 * total


def test_estimates_daily_and_cumulative_distinct_terms(spark, folder):
    terms_by_day = defaultdict(list)
    for post in plain.analysed_posts(folder):
        if post["created_at"] and post["terms"]:
            terms_by_day[post["created_at"].date()] += post["terms"]
    estimates = sorted(JOBS["approx_vocabulary_size"](spark, folder).collect())
    seen = set()

    assert [row.day for row in estimates] == sorted(terms_by_day)
    for row in estimates:
        seen.update(terms_by_day[row.day])
        assert row.n_occurrences == len(terms_by_day[row.day])
        assert row.day_terms == pytest.approx(len(set(terms_by_day[row.day])), rel=0.04)
        assert row.terms_so_far == pytest.approx(len(seen), rel=0.04)


def test_polarity_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    polarities_by_country = defaultdict(list)
    for post in sorted(plain.corpus(folder), key=lambda post: post["polarity"]):
        polarities_by_country[post["country"]].append(post["polarity"])
    quantiles = JOBS["approx_polarity_quantiles"](spark, folder).collect()

    assert len(quantiles) == 5 * len(polarities_by_country)
    for row in quantiles:
        values = polarities_by_country[row.country]
        min_rank = bisect_left(values, row.polarity) + 1
        max_rank = bisect_right(values, row.polarity)
        tolerance = 0.001 * len(values) + 1
        assert row.n_rows == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )
