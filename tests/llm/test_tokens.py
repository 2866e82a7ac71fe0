"""Test token counting, encoding and decoding against the reference tokenizers library."""

import hashlib
import json
import random
import struct
import subprocess
import sys
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from corpuslens.llm import jobs
from corpuslens.llm.bpe import Vocabulary, decode_ids, encode_texts
from corpuslens.llm.pretokens import tokenizer_path
from corpuslens.llm.token_counts import count_tokens
from tests.llm import corpus

TOKENIZER_FILES = [jobs.COUNTING_TOKENIZER, jobs.ENCODING_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "the",
    "ing",
    "É",
    "7",
    "!",
    "<|endoftext|>",
    "</w>",
    "aaa",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    ids = vocabulary(name).encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text) for text in texts]
    assert ids.to_pylist() == expected
    decoded = [
        library(name).decode(token_ids, skip_special_tokens=False)
        for token_ids in expected
    ]
    assert vocabulary(name).decode(ids).to_pylist() == decoded


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=100)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        )
    )
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_unicode_and_long_pretokens(name):
    rng = random.Random(1)
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x110000, 97),
    ]
    texts = [
        "".join(f"a{chr(c)} " for c in chunk)
        for chunk in np.array_split(code_points, 60)
    ]
    texts += [f"A{chr(c)}b {chr(c)}{chr(c)}" for c in range(0x400)]
    texts += ["".join(rng.choices("aeinrst", k=n)) for n in (31, 32, 33, 34, 20_000)]
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_repeated_overlapping_pairs(name):
    repeated_texts = [
        unit * n for unit in ("a", "ab", "=", "ha", "é") for n in (33, 64, 65, 1001)
    ]
    assert_matches_reference_tokenizer(name, repeated_texts)


def test_encoding_matches_reference_for_shuffled_merges(tmp_path):
    rng = random.Random(2)
    path = tmp_path / "shuffled.json"
    config = json.loads(library(jobs.COUNTING_TOKENIZER).to_str())
    rng.shuffle(config["model"]["merges"])
    path.write_text(json.dumps(config))
    texts = ["".join(rng.choices("aeinrst", k=n)) for n in (*range(1, 80), 20_000)]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert Vocabulary(str(path)).encode(pa.array(texts)).to_pylist() == [
        e.ids for e in expected
    ]


def test_token_counts_match_reference(spark, folder):
    expected = Counter(
        (doc_id, len((text or "").encode()), n, n > 1024)
        for doc_id, text in corpus.read(folder, "documents", "doc_id", "text")
        for n in [len(reference_token_ids(jobs.COUNTING_TOKENIZER, text))]
    )
    assert Counter(jobs.token_counts(spark, folder).collect()) == expected


@pytest.mark.parametrize("max_broadcast_bytes", [0, 3000])
def test_token_counts_are_independent_of_broadcast_threshold(
    spark, many_partitions, odd_corpus, max_broadcast_bytes
):
    docs_df = jobs.read_table(spark, odd_corpus, "documents").repartition(3)
    path = tokenizer_path(jobs.ENCODING_TOKENIZER)
    counts_df = count_tokens(docs_df, path, max_broadcast_bytes=max_broadcast_bytes)
    assert Counter(counts_df.select("doc_id", "n_tokens").collect()) == Counter(
        (row[0], len(reference_token_ids(jobs.ENCODING_TOKENIZER, row[1])))
        for row in corpus.make_edge_case_documents()
    )


def test_frequent_long_pretoken_is_broadcast(spark, monkeypatch):
    context_cls = type(spark.sparkContext)
    broadcast_counts = {}
    original_broadcast = context_cls.broadcast

    def spy_broadcast(self, value):
        broadcast_counts.update(value if isinstance(value, dict) else {})
        return original_broadcast(self, value)

    monkeypatch.setattr(context_cls, "broadcast", spy_broadcast)
    long_pretoken = "=" * 5000
    docs_df = spark.createDataFrame(
        [(i, long_pretoken) for i in range(50)], "doc_id long, text string"
    )
    counts = count_tokens(docs_df, tokenizer_path(jobs.COUNTING_TOKENIZER)).collect()
    assert broadcast_counts == {
        long_pretoken: len(reference_token_ids(jobs.COUNTING_TOKENIZER, long_pretoken))
    }
    assert [row.n_tokens for row in counts] == [broadcast_counts[long_pretoken]] * 50


def test_token_digests_match_reference(spark, folder):
    def compute_digests(text):
        ids = reference_token_ids(jobs.ENCODING_TOKENIZER, text)
        decoded = library(jobs.ENCODING_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        payloads = (struct.pack(f"<{len(ids)}I", *ids), decoded.encode())
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    docs = corpus.read(folder, "documents", "doc_id", "text")
    expected = Counter((doc_id, *compute_digests(text)) for doc_id, text in docs)
    assert Counter(jobs.token_digests(spark, folder).collect()) == expected


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_encoding_round_trips(spark, odd_corpus, packed):
    docs_df = jobs.read_table(spark, odd_corpus, "documents")
    path = tokenizer_path(jobs.COUNTING_TOKENIZER)
    result_df = decode_ids(encode_texts(docs_df, path, packed=packed), path)
    assert result_df.columns == [*docs_df.columns, "ids", "decoded"]
    rows = result_df.select("text", "decoded").collect()
    assert [row.decoded for row in rows] == [
        row[1] or "" for row in corpus.make_edge_case_documents()
    ]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_emoji_ids = reference_token_ids(jobs.COUNTING_TOKENIZER, "🙂")[:1]
    rows = [([],), (None,), ([64, None, 99_999, -1, 65],), (partial_emoji_ids,)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = decode_ids(ids_df, tokenizer_path(jobs.COUNTING_TOKENIZER)).collect()
    assert [row.decoded for row in decoded] == ["", "", "ab", "\ufffd"]


def test_rejects_unsupported_pretokenizer_config(tmp_path):
    config = json.loads(library(jobs.COUNTING_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported pre-tokenizer"):
        Vocabulary(str(tmp_path / "other.json"))


def test_pickled_vocabulary_works_on_worker_without_corpuslens():
    script = (
        "import pickle, sys; sys.modules['corpuslens'] = None;"
        "print(pickle.load(sys.stdin.buffer).pretokenizer.split('Two words'))"
    )
    pickled = cloudpickle.dumps(vocabulary(jobs.ENCODING_TOKENIZER))
    worker = subprocess.run(
        [sys.executable, "-c", script], input=pickled, capture_output=True
    )
    assert worker.stdout == b"['two', 'words']\n", worker.stderr
