"""Test token-based URL rule lookup against brute-force matching. All URLs are synthetic."""

import re
from collections import Counter
from fnmatch import fnmatchcase
from random import Random

import pytest

from corpuslens.llm import jobs
from corpuslens.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm import corpus


def expected_verdict(url: str | None, rules, default: str = "allow") -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(rule_host + rule_path), action, rule_host + rule_path)
        for action, rule_host, rule_path in rules
        if fnmatchcase(host, rule_host) or fnmatchcase(host, "*." + rule_host)
        if fnmatchcase(path, rule_path + "*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, default, None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force_reference(spark, folder):
    pages = corpus.read(folder, "pages", "page_id", "url")
    result_df = jobs.url_verdicts(spark, folder)
    assert result_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    expected = Counter(
        (page_id, *expected_verdict(url, jobs.URL_RULES)) for page_id, url in pages
    )
    assert Counter(result_df.collect()) == expected


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_resolves_wildcards_and_ties_with_and_without_broadcast(
    spark, many_partitions, odd_corpus, max_broadcast_bytes
):
    rules = [
        *jobs.URL_RULES,
        ("block", "example.net", "/en/"),
        ("allow", "*example*", "/d"),
        ("allow", "*", "/*.net/"),
        ("block", "*", "*/EN/"),
        ("allow", "planet", ""),
        ("allow", "example.com:80", "/e"),
        ("allow", "a+.(org)", "/"),
    ]
    duplicate_and_null_rules = [rules[0], (None, "io", "/"), ("block", None, "/")]
    rules_df = spark.createDataFrame(rules + duplicate_and_null_rules, RULE_SCHEMA)
    pages_df = jobs.read_table(spark, odd_corpus, "pages")
    result_df = apply_url_rules(
        pages_df, rules_df, default="block", max_broadcast_bytes=max_broadcast_bytes
    )
    assert set(result_df.columns) == {*pages_df.columns, "host", "path", "verdict"}
    verdicts_df = result_df.select("page_id", "host", "path", "rule", "verdict")
    assert Counter(verdicts_df.collect()) == Counter(
        (page_id, *expected_verdict(url, rules, "block"))
        for page_id, url in corpus.make_edge_case_pages()
    )


def test_applies_default_verdict_when_rules_are_empty(spark, odd_corpus):
    pages_df = jobs.read_table(spark, odd_corpus, "pages")
    result_df = apply_url_rules(pages_df, spark.createDataFrame([], RULE_SCHEMA))
    assert result_df.groupBy("rule", "verdict").count().collect() == [
        (None, "allow", pages_df.count())
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_multi_wildcard_matching_is_correct_and_terminates_on_long_urls(
    spark, max_broadcast_bytes
):
    rng = Random(0)

    def make_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    rules = [
        ("block", make_string("ab.*", 2, 5), "/" + make_string("ab/*", 1, 5))
        for _ in range(150)
    ]
    urls = [
        f"http://{make_string('ab.', 1, 7)}/{make_string('ab/', 0, 8)}"
        for _ in range(1500)
    ]
    rules += [
        ("block", "deep.example", "/*/*/*/*/*/x"),
        ("block", "c*c*c*c*c*d.example", ""),
    ]
    urls += [f"http://deep.example{'/c' * 5000}{suffix}" for suffix in ("", "/x")]
    urls += [f"http://{'c.' * 5000}{suffix}example/" for suffix in ("", "d.")]

    result_df = apply_url_rules(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        spark.createDataFrame(rules, RULE_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [(url, *expected_verdict(url, rules)) for url in urls]
    assert len({rule for *_, rule, _ in expected}) > 20
    assert Counter(result_df.collect()) == Counter(expected)
