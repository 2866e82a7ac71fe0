"""Count the tokens in each document without materializing its token IDs.

BPE operates within pre-tokens, which repeat heavily across a corpus, so the subword pieces of each
distinct pre-token are counted only once. That lookup table is joined to the per-document pre-token
frequencies, and the products are summed.

The join has two paths. The most frequent pre-tokens, up to a fixed byte budget, are broadcast and
joined map-side, which covers all hot keys. Only a document's rare pre-tokens are shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.llm.bpe import Vocabulary
from corpuslens.llm.columns import (
    named,
    sliced_udf,
    iter_arrow_slices,
    text_or_empty,
    with_struct_fields,
)
from corpuslens.llm.copies import repeat_rows
from corpuslens.llm.pretokens import PreTokenizer

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 100
_PRETOKENS_PER_FLUSH = 500_000
_TEXT_BYTES_PER_FLUSH = 64 << 20
_TOKEN_COUNTS_SCHEMA = "struct<known: long, rare: map<string, int>>"
_ARROW_TOKEN_COUNTS = pa.struct(
    {"known": pa.int64(), "rare": pa.map_(pa.string(), pa.int32())}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    key: str = "doc_id",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``key`` with the ``n_bytes`` and ``n_tokens`` of its full text.

    Null text is treated as empty, and a special token counts as one token. Duplicate rows and rows
    with null or duplicate keys are preserved, each with its own counts.
    """
    vocabulary = Vocabulary(tokenizer_file)
    texts = docs.select(named(key).alias("id"), text_or_empty(text).alias("text"))
    piece_counts = materialize(count_pretoken_pieces(texts, vocabulary))
    lookup = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_pretokens(piece_counts, max_broadcast_bytes)
    )
    count_udf = sliced_udf(
        partial(_count_batch_tokens, vocabulary.pretokenizer, lookup),
        _TOKEN_COUNTS_SCHEMA,
    )

    # Attach a document's totals to its first exploded row only. Documents with no rare pre-tokens
    # still need that row, so they get a hash-based join key to avoid null-key skew.
    is_first = F.coalesce("position", F.lit(0)) == 0
    frequencies = (
        with_struct_fields(texts, count_udf("text"))
        .withColumns({"digest": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
        .select("*", F.posexplode_outer("rare").alias("position", "pretoken", "times"))
        .select(
            "id",
            "digest",
            F.when(is_first, F.struct("n_bytes", "known")).alias("totals"),
            F.coalesce("pretoken", F.hex(F.xxhash64("id", "digest"))).alias("pretoken"),
            "times",
        )
    )
    return (
        frequencies.join(piece_counts.select("pretoken", "pieces"), "pretoken", "left")
        .groupBy("id", "digest")
        .agg(
            F.count("totals").alias("copies"),
            F.max("totals.n_bytes").cast("long").alias("n_bytes"),
            F.max("totals.known").alias("known"),
            F.sum(F.col("times").cast("long") * F.col("pieces")).alias("rare"),
        )
        .withColumn("n_tokens", F.expr("known + coalesce(rare, 0) div copies"))
        .transform(repeat_rows, F.col("copies"))
        .select(F.col("id").alias(key), "n_bytes", "n_tokens")
    )


def count_pretoken_pieces(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Return each distinct ``pretoken`` with its corpus ``frequency`` and number of ``pieces``."""
    count_pieces = sliced_udf(
        lambda x: vocabulary.encode_pretokens(x).value_lengths(), "int"
    )
    count_partition = partial(_count_partition_pretokens, vocabulary.pretokenizer)
    return (
        docs.select(text_or_empty(text).alias("text"))
        .mapInArrow(count_partition, "pretoken string, frequency long")
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn("pieces", count_pieces("pretoken"))
    )


def _count_partition_pretokens(
    pretokenizer: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the pre-tokens in a partition, flushing partial counts to bound memory use."""
    counts, n_bytes = Counter(), 0

    def flush() -> pa.RecordBatch:
        rows = pa.record_batch(
            {"pretoken": list(counts), "frequency": list(counts.values())}
        )
        counts.clear()
        return rows

    for batch in batches:
        for texts in iter_arrow_slices(batch["text"]):
            for text in texts.to_pylist():
                counts.update(pretokenizer.split(text))
            n_bytes += texts.nbytes
            if counts and (
                len(counts) > _PRETOKENS_PER_FLUSH or n_bytes > _TEXT_BYTES_PER_FLUSH
            ):
                n_bytes = 0
                yield flush()
    if counts:
        yield flush()


def _collect_frequent_pretokens(
    piece_counts: DataFrame, max_bytes: int
) -> dict[str, int]:
    """Collect piece counts for the pre-tokens with the highest frequency per byte.

    A histogram selects the entries that fit in ``max_bytes``. A long pre-token therefore qualifies
    once it is frequent enough to be a hot key.
    """
    entry_bytes = F.octet_length("pretoken").cast("long") + _BYTES_PER_ENTRY
    binned = piece_counts.filter(
        (F.col("frequency") > 1) & (entry_bytes <= max_bytes)
    ).withColumn("band", F.floor(8 * F.log2(F.col("frequency") / entry_bytes)))
    histogram = binned.groupBy("band").agg(F.sum(entry_bytes)).collect()
    histogram.sort(reverse=True)
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in histogram)
    selected_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, cumulative_bytes)
        if total <= max_bytes
    ]
    table = (
        binned.filter(F.col("band").isin(selected_bins))
        .select("pretoken", "pieces")
        .toArrow()
    )
    return dict(zip(table["pretoken"].to_pylist(), table["pieces"].to_pylist()))


def _count_batch_tokens(
    pretokenizer: PreTokenizer, lookup: Broadcast, texts: pa.Array
) -> pa.Array:
    """Return each text's token count for pre-tokens in ``lookup``, and frequencies for the rest."""
    get_piece_count = lookup.value.get
    results = []
    for text in texts.to_pylist():
        n_known_tokens, rare_counts = 0, []
        for pretoken, frequency in Counter(pretokenizer.split(text)).items():
            if n_pieces := get_piece_count(pretoken):
                n_known_tokens += n_pieces * frequency
            else:
                rare_counts.append((pretoken, frequency))
        results.append((n_known_tokens, rare_counts))
    return pa.array(results, _ARROW_TOKEN_COUNTS)
