"""Detect and redact secrets in a single pass with no shuffle.

Three kinds are detected by regex alone: ``assign`` (a value assigned to a name such as password),
``access`` (a cloud access key ID) and ``hex`` (a long lowercase hex string).

Two more are reported only after structural validation. Base64 and hex strings are decoded and must
parse as a ``private_key``, with all nested lengths valid. Dot-separated strings must have the
header and signature of a ``signed_token``. Images, certificates and public keys are therefore not
reported.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import evaluate_once
from corpuslens.llm.columns import unique_column_name, named, sliced_udf, text_or_empty
from corpuslens.llm.key_formats import (
    decode_base64,
    is_encrypted_pem,
    is_private_key,
    is_signed_token,
)

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "private_key", "signed_token")
PLACEHOLDER = "[REDACTED]"

_SECRET_NAME = "password|passwd|secret|token|api_?key"
_SECRET_ASSIGNMENT = re.compile(
    rf"""({_SECRET_NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_SECRET_LENGTH = 6
_AWS_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_SECRET = re.compile("[0-9a-f]{24,}")

# These also match line breaks escaped inside a JSON string.
_WHITESPACE = r"\s|\\[nr]"
_LINE_END = re.compile(r"[\r\n]|\\[nr]")
_ARMOURED_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----([^-]*(?:-(?!----)[^-]*)*)-----END \1-----"
)
_ARMOUR_CHECKSUM = re.compile("=[A-Za-z0-9+/]{4}$")
_BASE64_LINES = re.compile(
    r"([\w+/-]{60,}(?:\r?\n[\w+/-]{60,})*=*)(\r?\n[\w+/-]+=*)?", re.ASCII
)
_HEX_BYTES = re.compile("[0-9A-Fa-f]{64,}")
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{10,}\.[\w-]*\.[\w-]{40,}", re.ASCII)

# Every secret kind matches this prefilter. Arrow runs it in linear time, far faster than ``re``.
_PREFILTER_PATTERN = (
    f"(?i:{_SECRET_NAME})|AKIA|-----BEGIN|[0-9a-f]{{24}}|[A-Za-z0-9+/_-]{{40}}"
)

Span = tuple[str, int, int]
_ARROW_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each match.

    The full text is scanned. Offsets are zero-based code point positions, end-exclusive. Matches
    are sorted by start, then by ``SECRET_KINDS`` order, and different kinds may overlap. Null or
    empty text has no matches.
    """
    scan_udf = sliced_udf(
        lambda texts: pa.array(_scan_texts(texts), pa.list_(_ARROW_SPAN)),
        "array<struct<kind: string, start: int, end: int>>",
    )
    return evaluate_once(docs, "secrets", scan_udf(text_or_empty(text)))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    length: str | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping matches. No rows are dropped.

    Texts with no matches, including nulls, are unchanged. ``length`` names a character count
    column to update for redacted rows.
    """
    temp_col = unique_column_name(docs, "_redacted")
    redact_udf = sliced_udf(partial(_redact_texts, placeholder), "string")
    updates = {text: F.coalesce(temp_col, named(text))}
    if length is not None:
        updates[length] = F.coalesce(F.length(temp_col), named(length))
    return (
        evaluate_once(docs, temp_col, redact_udf(text_or_empty(text)))
        .withColumns(updates)
        .drop(temp_col)
    )


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    def find_sorted_spans(text: str) -> list[Span]:
        spans = [*_find_pattern_secrets(text), *_find_structured_secrets(text)]
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_sorted_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, mask)
    ]


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    for match in _SECRET_ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_SECRET_LENGTH:
            yield "assign", *match.span()
    yield from (("access", *match.span()) for match in _AWS_ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX_SECRET.finditer(text))


def _find_structured_secrets(text: str) -> Iterator[Span]:
    last_end = 0
    for start, end in sorted(_find_private_key_spans(text)):
        if start >= last_end:
            last_end = end
            yield "private_key", start, end
    for match in _JWT.finditer(text):
        if is_signed_token(match[0]):
            yield "signed_token", *match.span()


def _find_private_key_spans(text: str) -> Iterator[tuple[int, int]]:
    yield from _find_armoured_key_spans(text)
    for match in _HEX_BYTES.finditer(text):
        if len(match[0]) % 2 == 0 and _contains_private_key(bytes.fromhex(match[0])):
            yield match.span()
    for match in _BASE64_LINES.finditer(text):
        # A short last line may be the end of the key or the first word after it, so try both.
        for group in (0, 1) if match[2] else (0,):
            if _contains_private_key(
                decode_base64(re.sub(_WHITESPACE, "", match[group]))
            ):
                yield match.span(group)


def _find_armoured_key_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _ARMOURED_BLOCK.finditer(text):
        lines = _LINE_END.split(match[2])
        headers = "\n".join(line for line in lines if ":" in line)
        payload = re.sub(
            _WHITESPACE, "", "".join(line for line in lines if ":" not in line)
        )
        data = decode_base64(_ARMOUR_CHECKSUM.sub("", payload))
        if is_private_key(data) or (
            "PRIVATE KEY" in match[1] and is_encrypted_pem(headers, data)
        ):
            yield match.span()


def _contains_private_key(data: bytes) -> bool:
    """Check whether decoded bytes are a private key or a full key file, as embedded in configs."""
    return is_private_key(data) or any(_find_armoured_key_spans(data.decode("latin-1")))


def _redact_texts(placeholder: str, texts: pa.Array) -> pa.Array:
    """Return redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""

    def redact(text: str, spans: list[Span]) -> str:
        parts, last_end = [], 0
        for _, start, end in spans:
            if start >= last_end:
                parts += [text[last_end:start], placeholder]
            last_end = max(last_end, end)
        return "".join([*parts, text[last_end:]])

    redacted = [
        redact(t.as_py(), spans) if spans else None
        for t, spans in zip(texts, _scan_texts(texts))
    ]
    return pa.array(redacted, pa.string())
