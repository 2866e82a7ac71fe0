"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import base64
import hashlib
import json
import random
import re
import textwrap
from collections import Counter

import pytest

from corpuslens.llm import jobs
from corpuslens.llm.key_formats import is_private_key
from corpuslens.llm.secret_scan import find_secrets, redact_secrets
from tests.llm import corpus

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
# (secret kind, regex, capture group, minimum length of that group)
PATTERNS = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def random_bytes(n: int) -> bytes:
    return random.Random(n).randbytes(n)


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = (
        bytes([len(body)])
        if len(body) < 128
        else b"\x82" + len(body).to_bytes(2, "big")
    )
    return bytes([tag]) + length + body


def encode_der_integers(*values: int) -> list[bytes]:
    return [
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))
        for value in values
    ]


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, label: str = "PRIVATE KEY") -> str:
    return f"-----BEGIN {label}-----\n{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**255 + 95, 2**256 + 297
ALGORITHM = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
CIPHER = encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")))
RSA = encode_der(
    0x30, *encode_der_integers(0, P * Q, 65537, 3**200, P, Q, 5**90, 7**80, 11**70)
)
# Key body: version 4, creation time and algorithm. Then new-format user ID and signature packets.
OPENPGP_BODY = b"\4\0\0\0\0\x16" + random_bytes(82)
OPENPGP_USER = b"\xcd\6nobody" + b"\xc2\xc0\x08" + random_bytes(200)
KEYS = {
    "openpgp": b"\x94\x58" + OPENPGP_BODY,
    "openpgp_long_header": b"\xc5\xff\0\0\0\x58" + OPENPGP_BODY,
    "rsa": RSA,
    "pkcs8": encode_der(
        0x30,
        *encode_der_integers(0),
        ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "elliptic": encode_der(
        0x30, *encode_der_integers(1), encode_der(4, random_bytes(48))
    ),
    "encrypted": encode_der(0x30, CIPHER, encode_der(4, random_bytes(64))),
    "openssh": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_ssh_strings(b"none", b"none", b""),
        encode_ssh_strings(random_bytes(51), random_bytes(136)),
    ),
}
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(65)))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def expected_report(docs: list[tuple]) -> Counter:
    def build_report_row(text):
        spans = base_spans(text or "")
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS)
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    return Counter((doc_id, *build_report_row(text)) for doc_id, text in docs)


def find_confirmed_secrets(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    docs = spark.createDataFrame(
        [(f"🙂 before {text}\nafter",) for text in texts], "text string"
    )
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets if "_" in kind]
        for row in find_secrets(docs).collect()
    ]


def test_report_matches_reference_regexes(spark, folder):
    docs = corpus.read(folder, "documents", "doc_id", "text")
    assert Counter(jobs.secret_report(spark, folder).collect()) == expected_report(docs)


def test_report_handles_overlapping_and_partial_matches(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "𝒜",
    ]
    parts += ["AKIA", "ABCD1234", "0123456789ab", "x"]
    docs = [(i, "".join(rng.choices(parts, k=30))) for i in range(2000)]
    docs.append((2000, "é " * 1_000_000 + "secret=made-up"))
    data_dir = corpus.write(tmp_path, documents=docs)
    assert Counter(jobs.secret_report(spark, data_dir).collect()) == expected_report(
        docs
    )


@pytest.mark.parametrize("name", KEYS)
def test_is_private_key_rejects_truncated_or_padded_keys(name):
    key = KEYS[name]
    assert is_private_key(key)
    assert not is_private_key(key + b"\0")
    assert not any(is_private_key(key[:n]) for n in range(len(key)))


def test_detects_keys_and_tokens_in_every_encoding(spark):
    keys = [
        encode(key) for key in KEYS.values() for encode in (armoured, b64, bytes.hex)
    ]
    keys += [
        RSA.hex().upper(),
        textwrap.fill(b64(RSA), 76),
        b64(armoured(RSA).encode()),
    ]
    keys += [armoured(RSA).replace("\n", "\\n"), armoured(RSA).replace("\n", "\r\n")]
    tokens = [
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32),
        make_jwt({"kid": "1", "alg": "RS256"}, 256),
    ]
    assert find_confirmed_secrets(spark, keys + tokens) == [
        *([("private_key", key)] for key in keys),
        *([("signed_token", token)] for token in tokens),
    ]


def test_detects_armoured_keys_with_headers_and_checksum(spark):
    def armour_with_headers(
        data: bytes, label: str, headers: str, checksum: str = ""
    ) -> str:
        begin, *lines, end = armoured(data, label).split("\n")
        return "\n".join([begin, headers, "", *lines, *checksum.split(), end])

    def make_pgp_block(data: bytes) -> str:
        return armour_with_headers(
            data, "PGP PRIVATE KEY BLOCK", "Comment: made-up", "=AbC1"
        )

    def make_encrypted_pem(
        n_bytes: int, iv: str, label: str = "RSA PRIVATE KEY"
    ) -> str:
        headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{iv}"
        return armour_with_headers(random_bytes(n_bytes), label, headers)

    keys = [
        make_pgp_block(KEYS["openpgp"] + OPENPGP_USER),
        make_encrypted_pem(640, "A1" * 16),
    ]
    keys += [key.replace("\n", "\\n") for key in keys]
    public_key = b"\x98\x58" + OPENPGP_BODY
    negatives = [
        make_pgp_block(public_key + OPENPGP_USER),
        make_pgp_block(KEYS["openpgp"] + OPENPGP_USER[:-1]),
    ]
    negatives += [make_encrypted_pem(641, "A1" * 16), make_encrypted_pem(640, "A1" * 9)]
    negatives += [make_encrypted_pem(64, "A1" * 16, "MAIL")]
    negatives += ["-----BEGIN PRIVATE KEY-----" + "never-closed " * 50_000]
    expected = [[("private_key", key)] for key in keys] + [[]] * len(negatives)
    assert find_confirmed_secrets(spark, keys + negatives) == expected


def test_ignores_public_keys_and_malformed_secrets(spark):
    invalid_rsa_key = encode_der(
        0x30, *encode_der_integers(0, P * Q, 65537, 3, P, Q + 2, 5, 7, 11)
    )
    texts = [
        b64(random_bytes(3000)),
        armoured(random_bytes(300)),
        armoured(PUBLIC_KEY, "PUBLIC KEY"),
    ]
    texts += [
        armoured(RSA[:-3]),
        b64(invalid_rsa_key),
        "A" * 100_001,
        "-----BEGIN A-----" * 5000,
    ]
    texts += [
        make_jwt({"alg": "HS256"}, 33),
        make_jwt({"typ": "JWT"}, 32),
        make_jwt({"alg": []}, 32),
    ]
    assert find_confirmed_secrets(spark, texts) == [[]] * len(texts)


def test_redacts_all_secrets_and_preserves_other_content(spark):
    cases = {
        None: None,
        "": "",
        "nothing to hide, token = short": "nothing to hide, token = short",
        f"🙂 Token = '{'ab' * 20}' and AKIA{'X' * 16}.": "🙂 [REDACTED]' and [REDACTED].",
        f"key:\n{armoured(RSA)}\nend": "key:\n[REDACTED]\nend",
    }
    rows = [(text, -1, "x") for text in cases]
    docs = spark.createDataFrame(rows, "text string, n long, _redacted string")
    redacted_df = redact_secrets(docs, length="n")
    assert redacted_df.dtypes == docs.dtypes
    assert redacted_df.collect() == [
        (b, -1 if a == b else len(b), "x") for a, b in cases.items()
    ]
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()
