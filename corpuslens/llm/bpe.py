"""Byte-level BPE encoding and decoding that splits the input at guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can cross the position between
them. Pre-tokens are split at these positions, each fragment is merged independently, and the
resulting ids are concatenated. The output matches the ``tokenizers`` library without added special
tokens, truncation or padding. No shuffle is required.
"""

import heapq
import json
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from corpuslens.execution import evaluate_once
from corpuslens.llm.columns import named, sliced_udf, text_or_empty, with_struct_fields
from corpuslens.llm.pretokens import load_pretokenizer

PACKED_ID_DTYPE = np.dtype("<u4")
_LONG_FRAGMENT_THRESHOLD = 32
_MERGED_SENTINEL = -1


def encode_texts(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text. Null text yields no tokens.

    ``ids`` is an integer array or, if ``packed`` is set, a binary value of little-endian uint32s
    that data loaders can memory-map. Special token strings in the text are encoded as those
    tokens. Rows are encoded independently, so duplicate rows get the same ids.
    """
    vocabulary = Vocabulary(tokenizer_file)
    if packed:
        encode_udf = sliced_udf(
            lambda texts: _pack_ids(vocabulary.encode(texts)), "binary"
        )
    else:
        encode_udf = sliced_udf(vocabulary.encode, "array<int>")
    return evaluate_once(docs, "ids", encode_udf(text_or_empty(text_col)))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode id arrays or packed ids into a ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped, empty input decodes to an empty string, and invalid UTF-8
    becomes replacement characters. If the tokenizer has no decoder, tokens are joined by spaces.
    """
    vocabulary = Vocabulary(tokenizer_file)

    def decode_packed(rows: pa.Array) -> pa.Array:
        unpacked = [np.frombuffer(row, PACKED_ID_DTYPE) for row in rows.to_pylist()]
        return vocabulary.decode(pa.array(unpacked, pa.list_(pa.uint32())))

    if docs.schema[ids_col].dataType == BinaryType():
        decoded = sliced_udf(decode_packed, "string")(
            F.coalesce(named(ids_col), F.lit(b""))
        )
    else:
        decoded = sliced_udf(vocabulary.decode, "string")(
            F.coalesce(named(ids_col), F.array())
        )
    return docs.withColumn("decoded", decoded)


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add packed ``ids`` and ``decoded`` text in one UDF, so each task needs one Python worker."""
    vocabulary = Vocabulary(tokenizer_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pc.make_struct(
            _pack_ids(ids), vocabulary.decode(ids), field_names=["ids", "decoded"]
        )

    round_trip_udf = sliced_udf(round_trip, "struct<ids: binary, decoded: string>")
    return with_struct_fields(docs, round_trip_udf(text_or_empty(text_col)))


class Vocabulary:
    """Lookup tables built from a byte-level BPE tokenizer file and serialized with each task."""

    def __init__(self, tokenizer_file: str):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        decoder = config["decoder"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{tokenizer_file} is not a plain BPE model")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"unsupported decoder: {decoder}")
        self.pretokenizer = load_pretokenizer(config, tokenizer.normalizer)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        ids = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _build_byte_alphabet()
        # Symbols 0-255 are plain bytes; 256-511 are the same bytes at the end of a pre-token.
        self._symbol_ids = np.array(
            [ids[c + end] for end in ("", suffix) for c in alphabet]
        )
        self._pairs = pa.array(
            [ids[a] << 32 | ids[b] for a, b in model["merges"]], pa.int64()
        )
        self._merged = np.array([ids[a + b] for a, b in model["merges"]], np.int64)

        byte_map = str.maketrans(alphabet, "".join(map(chr, range(256))))
        raw = {
            t: t.translate(byte_map).encode("latin-1")
            for t in ids
            if t not in self._special
        }
        self._joinable = _find_mergeable_pairs(list(raw.values()), suffix.encode())

        tokens = {i: token for token, i in (ids | self._special).items()}
        token_bytes = [
            raw[t] if decoder and t in raw else t.encode() for t in tokens.values()
        ]
        self._token_ids = pa.array(tokens, pa.int64())
        self._token_bytes = pa.array(token_bytes, pa.binary())
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct pre-token only once."""
        split_texts = [self.pretokenizer.split(text) for text in texts.to_pylist()]
        pretokens = pa.array(split_texts, pa.list_(pa.string()))
        dict_encoded = pretokens.flatten().dictionary_encode()
        id_lists = self.encode_pretokens(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(pretokens.offsets), id_lists.values
        )

    def encode_pretokens(self, pretokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token by splitting at guaranteed boundaries and merging each fragment."""
        byte_offsets = np.r_[0, np.cumsum(pc.binary_length(pretokens).to_numpy())]
        data = np.frombuffer("".join(pretokens.to_pylist()).encode(), np.uint8)
        symbols = data.astype(np.int64)
        symbols[byte_offsets[1:] - 1] += 256
        ids = self._symbol_ids[symbols]

        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self._joinable[data[:-1], symbols[1:]]
        is_start[byte_offsets[:-1]] = True
        for token, token_id in self._special.items():
            for i in pc.indices_nonzero(pc.equal(pretokens, token)).to_pylist():
                is_start[byte_offsets[i] : byte_offsets[i + 1]] = True
                ids[byte_offsets[i] : byte_offsets[i + 1]] = _MERGED_SENTINEL
                ids[byte_offsets[i]] = token_id

        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(data))
        is_long = lengths > _LONG_FRAGMENT_THRESHOLD
        short_positions = np.flatnonzero(np.repeat((lengths > 1) & ~is_long, lengths))
        self._merge_together(ids, short_positions, np.cumsum(is_start)[short_positions])
        if is_long.any():
            ranks = {
                pair: rank for rank, pair in enumerate(self._pairs.to_numpy().tolist())
            }
            for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
                self._merge_by_rank(ids[start:end], ranks)

        is_token = ids != _MERGED_SENTINEL
        offsets = np.r_[0, np.cumsum(is_token)][byte_offsets]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[is_token].astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().cast(pa.int64())
        tokens = self._token_bytes.take(pc.index_in(flat_ids, self._token_ids))
        n_valid = np.r_[0, np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))]
        offsets = n_valid[np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]].astype(
            np.int32
        )
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _merge_together(
        self, ids: np.ndarray, positions: np.ndarray, fragment_ids: np.ndarray
    ) -> None:
        """Merge the short fragments at ``positions`` in place, one best-ranked pair each per pass."""
        no_merge_rank = len(self._merged)
        while len(positions):
            is_last = np.r_[fragment_ids[1:] != fragment_ids[:-1], True]
            current_ids = ids[positions]
            pairs = np.where(is_last, -1, current_ids << 32 | np.roll(current_ids, -1))
            ranks = (
                pc.index_in(pairs, self._pairs)
                .fill_null(no_merge_rank)
                .to_numpy()
                .astype(np.int64)
            )
            starts = np.flatnonzero(np.roll(is_last, 1))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(positions)), starts)
            can_merge = best >> 32 < no_merge_rank
            rank, left = np.divmod(best[can_merge], 1 << 32)
            ids[positions[left]], ids[positions[left + 1]] = (
                self._merged[rank],
                _MERGED_SENTINEL,
            )
            is_active = np.repeat(can_merge, np.diff(starts, append=len(positions)))
            is_active[left + 1] = False
            positions = positions[is_active]
            fragment_ids = fragment_ids[is_active]

    def _merge_by_rank(self, fragment: np.ndarray, ranks: dict[int, int]) -> None:
        """Merge one long fragment in place using a heap, since one pass per merge is quadratic.

        Pending pairs are stored in one flat array per rank, which limits memory use to a few
        dozen bytes per input byte.
        """
        ids = memoryview(fragment)
        merged_ids = memoryview(self._merged)
        end = len(fragment)
        prev_pos = array("i", range(-1, end))
        next_pos = array("i", range(1, end + 1))
        pending: dict[int, array] = {}
        heap: list[int] = []

        def rank_at(i: int) -> int | None:
            return (
                ranks.get(ids[i] << 32 | ids[next_pos[i]])
                if i >= 0 and next_pos[i] < end
                else None
            )

        def enqueue(positions: Iterable[int]) -> None:
            for i in positions:
                if (rank := rank_at(i)) in pending:
                    pending[rank].append(i)
                elif rank is not None:
                    pending[rank] = array("i", [i])
                    heapq.heappush(heap, rank)

        def merge_below(rank_limit: int) -> None:
            while heap and heap[0] < rank_limit:
                rank = heapq.heappop(heap)
                for left in memoryview(np.sort(pending.pop(rank))):
                    if rank_at(left) == rank:
                        right = next_pos[left]
                        ids[left], ids[right] = merged_ids[rank], _MERGED_SENTINEL
                        next_pos[left], prev_pos[next_pos[right]] = (
                            next_pos[right],
                            left,
                        )
                        enqueue((prev_pos[left], left))
                        # A tokenizer may rank a merge ahead of the one that produces its input.
                        merge_below(rank)

        enqueue(range(end))
        merge_below(len(merged_ids))


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [row.values.to_numpy().astype(PACKED_ID_DTYPE).tobytes() for row in ids],
        pa.binary(),
    )


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


def _find_mergeable_pairs(tokens: list[bytes], suffix: bytes) -> np.ndarray:
    """Return a boolean matrix of the (byte, next symbol) pairs that occur in any token."""
    is_mergeable = np.zeros((256, 512), bool)
    inner_pairs = {pair for token in tokens for pair in zip(token, token[1:])}
    word_ends = (
        token.removesuffix(suffix) for token in tokens if token.endswith(suffix)
    )
    final_pairs = {(word[-2], word[-1] + 256) for word in word_ends if len(word) > 1}
    for pair in inner_pairs | final_pairs:
        is_mergeable[pair] = True
    return is_mergeable
