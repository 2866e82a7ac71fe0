"""Naive single-machine reference implementations used to verify the library's results."""

import math
import re
from collections import Counter
from datetime import datetime

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from corpuslens.sources.tables import SCHEMAS


def rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal ignoring order, with a relative tolerance for floats."""

    def sort_key(row):
        non_float_keys = [repr(v) for v in row.values() if not isinstance(v, float)]
        return non_float_keys, [
            f"{v:.6e}" for v in row.values() if isinstance(v, float)
        ]

    def normalize_rows(records):
        normalized = [
            {
                k: int(v.timestamp() * 1e6) if isinstance(v, datetime) else v
                for k, v in row.items()
            }
            for row in records
        ]
        return sorted(normalized, key=sort_key)

    def approx_if_float(value):
        return (
            pytest.approx(value, tolerance, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: approx_if_float(value) for name, value in expected_row.items()
            }


def run_sql(sql: str, folder: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection.sql(sql).to_arrow_table()


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def clean_tokens(text: str | None) -> list[str]:
    return (
        re.sub(r"[^a-z\s]", "", text or "", flags=re.ASCII | re.IGNORECASE)
        .lower()
        .split()
    )


def raw_tokens(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+(?:'\p{L}+)?", (text or "").lower().replace("’", "'"))


def polarity(text: str, lexicon: dict, modifiers: dict) -> float:
    tokens = [None, None, *raw_tokens(text)]
    scores = []
    for prev2_token, prev_token, token in zip(tokens, tokens[1:], tokens[2:]):
        if token in lexicon:
            prev2_pct = (
                modifiers.get(prev2_token, 100) if prev_token in modifiers else 100
            )
            scores.append(
                max(
                    -1e7,
                    min(
                        1e7, lexicon[token] * modifiers.get(prev_token, 100) * prev2_pct
                    ),
                )
            )
    return sum(scores) / (len(scores) * 1e7) if scores else 0.0


def analysed_posts(folder: str) -> list[dict]:
    """Return all posts with ``terms``, ``words``, ``polarity``, ``label`` and ``in_corpus``."""
    stop_words = {(row["word"], row["lang"]) for row in read(folder, "stop_words")}
    languages = sorted({lang for _, lang in stop_words})
    lexicon = {row["term"]: row["milli"] for row in read(folder, "sentiment_lexicon")}
    modifiers = {row["term"]: row["pct"] for row in read(folder, "sentiment_modifiers")}
    posts = read(folder, "tweets")
    for post in posts:
        tokens, raw = clean_tokens(post["tweet"]), raw_tokens(post["tweet"])
        lang_counts = Counter(
            lang for lang in languages for token in raw if (token, lang) in stop_words
        )
        is_complete = all(
            value is not None and value == value for value in post.values()
        )
        post["in_corpus"] = (
            is_complete and max(lang_counts, key=lang_counts.get, default=None) == "en"
        )
        post["terms"] = [token for token in tokens if (token, "en") not in stop_words]
        post["words"] = [token for token in tokens if 2 <= len(token) <= 15]
        post["polarity"] = polarity(post["tweet"], lexicon, modifiers)
        post["label"] = float(post["polarity"] <= 0)
    return posts


def corpus(folder: str) -> list[dict]:
    return [post for post in analysed_posts(folder) if post["in_corpus"]]


def auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing all positive-negative pairs; ties count as half."""
    labels = np.array(labels)
    scores = np.array(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def coherence(
    documents: list[list[str]], words: list[str], window_size: int = 110
) -> float:
    """Compute C_v topic coherence by materializing every sliding window."""
    windows = [
        set(tokens[start : start + window_size])
        for tokens in filter(None, documents)
        for start in range(max(len(tokens) - window_size + 1, 1))
    ]
    postings = [
        {i for i, window in enumerate(windows) if word in window} for word in words
    ]
    postings = [window_ids for window_ids in postings if window_ids]

    def npmi(a: set, b: set) -> float:
        if len(a & b) == len(windows):
            return 1.0
        p = len(a & b) / len(windows) + 1e-12
        return math.log(p / (len(a) * len(b) / len(windows) ** 2)) / -math.log(p)

    if not postings:
        return 0.0
    vectors = np.array([[npmi(a, b) for b in postings] for a in postings])
    topic_vector = vectors.sum(axis=0)
    return float(
        np.mean(
            vectors
            @ topic_vector
            / np.linalg.norm(vectors, axis=1)
            / np.linalg.norm(topic_vector)
        )
    )


def csv_records(content: str) -> list[list[str | None]]:
    """Parse CSV content character by character and return the fields of each record."""
    records, fields, value = [], [], ""
    at_field_start = True
    in_quotes = False
    is_blank_line = True
    position = 0
    while position < len(content):
        character = content[position]
        pair = content[position : position + 2]
        position += 1
        if in_quotes and pair == '""':
            value, position = value + '"', position + 1
        elif in_quotes:
            in_quotes = character != '"'
            value += character if in_quotes else ""
        elif character == "\n" or pair == "\r\n":
            position += pair == "\r\n"
            if not is_blank_line:
                records.append([*fields, value or None])
            fields = []
            value = ""
            at_field_start = True
            is_blank_line = True
        elif character == ",":
            fields = [*fields, value or None]
            value = ""
            at_field_start = True
            is_blank_line = False
        else:
            in_quotes = at_field_start and character == '"'
            value = value + ("" if in_quotes else character)
            at_field_start = False
            is_blank_line = False
    return records if is_blank_line else [*records, [*fields, value or None]]
