"""Allow or block URLs by pattern rules, using an inverted index to avoid testing every rule.

Each rule is compiled to a regex and indexed by its literal token that occurs in the fewest URLs.
A URL's tokens are used to look up candidate rules, and only those regexes are evaluated.

An index within the size limit is broadcast, which avoids shuffling the pages. A larger one, such as
a blocklist of millions of hosts, is joined to the distinct addresses instead.
"""

import re
from collections import defaultdict
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.llm.columns import (
    unique_column_name,
    sliced_udf,
    text_or_empty,
    with_struct_fields,
)
from corpuslens.llm.skew import salted_join

RULE_SCHEMA = "action string, host string, path string"
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_RULE = 400

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN = re.compile("[A-Za-z0-9]+")
# A token next to a wildcard may be only part of the URL's token, so it cannot be a lookup key.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    default: str = "allow",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has an ``action`` (allow or block), a ``host`` and a ``path``, in which ``*`` matches
    any characters. A rule matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence, and block overrides allow on ties. If no rule
    matches, ``rule`` is null and the verdict is ``default``. Rules with a null action or host are
    ignored.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _URL_PATTERN, group) for group in (1, 2)
    )
    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    address = F.concat("host", "path")

    compiled_rules = materialize(_compile_rules(rules))
    n_bytes = (
        compiled_rules.agg(
            F.sum(2 * F.octet_length("pattern") + _BYTES_PER_RULE)
        ).first()[0]
        or 0
    )
    can_broadcast = n_bytes <= max_broadcast_bytes
    index = _build_rule_index(
        compiled_rules, parsed_df.select(address.alias("address")), can_broadcast
    )
    result_df = (_match_by_broadcast if can_broadcast else _match_by_join)(
        parsed_df, address, index
    )
    return result_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _explode_tokens(address: str) -> Column:
    tokens = F.regexp_extract_all(address, F.lit(_TOKEN.pattern), 0)
    return F.explode(F.array_union(tokens, F.array(F.lit(_CATCH_ALL_TOKEN)))).alias(
        "token"
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's text, verdict, literal tokens and a regex portable across Java and Python.

    Only the earliest match of the text between two wildcards is needed, so each such segment is an
    atomic group. Backtracking would cost O(n^w) for a URL of length n and a rule with w wildcards.
    """

    def glob_to_regex(glob: Column, wildcard_class: str) -> Column:
        escaped = F.regexp_replace(glob, r"[\\.^$|?+()\[\]{}]", r"\\$0")
        return F.regexp_replace(escaped, r"\*+", f")(?>{wildcard_class}*?")

    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    pattern = F.concat(
        F.lit(r"(?s)^(?>(?:[^/]*?\.)??"),
        glob_to_regex(host, "[^/]"),
        F.lit("(?![^/]))(?>"),
        glob_to_regex(path, "."),
        F.lit(")"),
    )
    prefix_glob = F.concat(host, F.lit("/"), path, F.lit("*"))
    return rules.dropna(subset=["action", "host"]).select(
        F.concat(host, path).alias("rule"),
        F.col("action").alias("verdict"),
        pattern.alias("pattern"),
        F.regexp_extract_all(prefix_glob, F.lit(_WHOLE_TOKEN), 0).alias("tokens"),
    )


def _build_rule_index(
    compiled_rules: DataFrame, addresses: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Index each rule by its rarest token. A rule with no tokens is a candidate for every URL."""
    rule_tokens = compiled_rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _CATCH_ALL_TOKEN}
    )
    url_tokens = addresses.select(_explode_tokens("address"))
    if can_broadcast:
        url_tokens = url_tokens.join(
            F.broadcast(rule_tokens.select("token")), "token", "left_semi"
        )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(
            materialize(url_tokens.groupBy("token").count()), "token", "left"
        )
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _match_by_broadcast(
    pages: DataFrame, address: Column, index: DataFrame
) -> DataFrame:
    rules_by_token = defaultdict(list)
    for rule, verdict, pattern, token in index.collect():
        rules_by_token[token].append((len(rule), verdict, rule, pattern))
    broadcast_index = pages.sparkSession.sparkContext.broadcast(dict(rules_by_token))
    match_udf = sliced_udf(
        partial(_find_best_rules, broadcast_index, {}),
        "struct<rule: string, verdict: string>",
    )
    return with_struct_fields(pages, match_udf(address))


def _find_best_rules(
    index: Broadcast, regex_cache: dict[str, re.Pattern], addresses: pa.Array
) -> pa.Array:
    """Return the best matching rule and its verdict for each address.

    Each task keeps its compiled patterns in ``regex_cache``, as ``re`` caches only a few hundred.
    """

    def is_match(pattern: str, address: str) -> bool:
        if pattern not in regex_cache:
            regex_cache[pattern] = re.compile(pattern)
        return regex_cache[pattern].match(address) is not None

    best_rules = []
    for address in addresses.to_pylist():
        tokens = {_CATCH_ALL_TOKEN, *_TOKEN.findall(address)}
        candidates = sorted(
            (c for t in tokens for c in index.value.get(t, ())), reverse=True
        )
        matches = (
            (rule, verdict)
            for _, verdict, rule, p in candidates
            if is_match(p, address)
        )
        best_rules.append(next(matches, (None, None)))
    return pa.array(
        best_rules, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )


def _match_by_join(pages: DataFrame, address: Column, index: DataFrame) -> DataFrame:
    """Match rules using salted joins, since both the token and address keys may be highly skewed."""
    address_col = unique_column_name(pages, "_address")
    addresses = materialize(pages.select(address.alias(address_col)).distinct())
    best_rules = (
        salted_join(
            addresses.select(address_col, _explode_tokens(address_col)),
            materialize(index),
            "token",
        )
        .filter(F.regexp_like(address_col, F.col("pattern")))
        .groupBy(address_col)
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
        .select(address_col, "best.rule", "best.verdict")
    )
    keyed_pages = pages.drop("rule", "verdict").withColumn(address_col, address)
    return salted_join(keyed_pages, materialize(best_rules), address_col, "left").drop(
        address_col
    )
