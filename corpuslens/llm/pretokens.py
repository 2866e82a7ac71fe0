"""Split text into pre-tokens: the words and punctuation sequences that BPE never merges across."""

import os
import re
from itertools import chain
from typing import NamedTuple

from tokenizers import Regex, pre_tokenizers
from tokenizers.normalizers import Normalizer

# Default byte-level split pattern, used unless the tokenizer file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The standard normalizer config in word-level tokenizer files.
CASE_AND_SPACE_FOLDING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_LAST_BASIC, _LAST_LETTER = 0xFFFF, 0x3FFFF
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")
_NON_LATIN_CHAR = re.compile("[^\x00-\u02ff]")
_CHAR_CLASS = re.compile(r"\\p\{[LN]\w?\}|\\s")
_CHAR_CLASS_OR_SET = re.compile(rf"{_CHAR_CLASS.pattern}|\[(?:\\.|[^\]\\])*\]|\\.")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class PreTokenizer(NamedTuple):
    """Splits text as configured in a tokenizer file. Each special token is a separate pre-token."""

    special: re.Pattern
    normalizer: Normalizer | None
    # Matches whitespace other than a single space. Only set for the standard normalizer.
    odd_spaces: re.Pattern | None
    pattern: re.Pattern
    # Equivalent pattern for BMP-only text, where character sets are bitmaps and match much faster.
    basic_pattern: re.Pattern

    def split(self, text: str) -> list[str]:
        first, *rest = self.special.split(text)
        pretokens = self._split_plain(first)
        for special_token, plain_text in zip(rest[::2], rest[1::2]):
            pretokens += [special_token, *self._split_plain(plain_text)]
        return pretokens

    def _split_plain(self, text: str) -> list[str]:
        # Fast path: Latin text without combining marks is already NFC, so normalize it in Python.
        if self.odd_spaces and (text.isascii() or not _NON_LATIN_CHAR.search(text)):
            text = self.odd_spaces.sub(" ", text).lower()
        elif self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        is_bmp = text.isascii() or not _NON_BMP_CHAR.search(text)
        return (self.basic_pattern if is_bmp else self.pattern).findall(text)


def load_pretokenizer(config: dict, normalizer: Normalizer | None) -> PreTokenizer:
    """Build a pre-tokenizer from a parsed tokenizer file, rejecting unsupported options."""
    raw_pattern = _get_split_pattern(config["pre_tokenizer"])
    classes = {
        name: _get_code_point_ranges(name)
        for name in {r"\s", *_CHAR_CLASS.findall(raw_pattern)}
    }
    pattern, bmp_pattern = (
        _expand_char_classes(raw_pattern, classes, end)
        for end in (_LAST_LETTER, _LAST_BASIC)
    )
    for token in config["added_tokens"]:
        options = (
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if any(options) or pattern.fullmatch(token["content"]):
            raise ValueError(f"unsupported added token: {token}")
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )
    is_standard = (config["normalizer"] or {}).get(
        "normalizers"
    ) == CASE_AND_SPACE_FOLDING
    whitespace_pattern = (
        _expand_char_classes(r"\s(?:\s+|(?<! ))", classes, _LAST_BASIC)
        if is_standard
        else None
    )
    return PreTokenizer(
        special_pattern, normalizer, whitespace_pattern, pattern, bmp_pattern
    )


def _get_split_pattern(config: dict | None) -> str:
    match config:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {config}")


def _expand_char_classes(
    pattern: str, classes: dict[str, list], max_code_point: int
) -> re.Pattern:
    """Expand letter, number and whitespace classes into ranges up to ``max_code_point``."""

    def format_ranges(name: str) -> str:
        ranges = (
            (low, min(high, max_code_point))
            for low, high in classes[name]
            if low <= max_code_point
        )
        return "".join(f"{chr(low)}-{chr(high)}" for low, high in ranges)

    def expand_match(match: re.Match) -> str:
        if _CHAR_CLASS.fullmatch(match[0]):
            return f"[{format_ranges(match[0])}]"
        if match[0] == r"\S":
            return "[^" + format_ranges(r"\s") + "]"
        return _CHAR_CLASS.sub(lambda inner: format_ranges(inner[0]), match[0])

    return re.compile(_CHAR_CLASS_OR_SET.sub(expand_match, pattern))


def _get_code_point_ranges(char_class: str) -> list[tuple[int, int]]:
    """Get a character class's ranges from ``tokenizers``, as regex engines differ in Unicode version."""
    characters = "".join(
        map(chr, chain(range(0xD800), range(0xE000, _LAST_LETTER + 1)))
    )
    splitter = pre_tokenizers.Split(Regex(char_class + "+"), "removed", invert=True)
    return [
        (ord(run[0]), ord(run[-1])) for run, _ in splitter.pre_tokenize_str(characters)
    ]
