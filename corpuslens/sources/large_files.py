"""Parallel reads of large CSV files with multiline records.

A line break ends a record only outside quotes, and whether a line starts inside quotes depends on
all preceding text. Each task therefore groups its lines into *chunks* and computes each chunk's
final quote state for both possible starting states. A cumulative window then resolves the actual
starting states. The file is scanned again, and only records that span chunks are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.execution import evaluate_once, materialize
from corpuslens.operators.joins import broadcast_if_small
from corpuslens.sources import csv_syntax

LINES_PER_PIECE = 4096
MAX_RECORD_BYTES = 32 << 20
MAX_BROADCAST_CHUNKS = 200_000

_CHUNK_SCHEMA = "file_id string, size bigint, block bigint, part bigint, text string"


def pieces_from_lines(lines: DataFrame, file_id: Column) -> DataFrame:
    """Build record-aligned CSV pieces from a text scan that splits files on line feeds."""
    scanned = lines.select(
        file_id,
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.make_valid_utf8("value"),
    )
    chunks = scanned.mapInArrow(
        partial(_gather_chunks, LINES_PER_PIECE), _CHUNK_SCHEMA
    ).select("file_id", "size", F.struct("block", "part").alias("chunk"), "text")
    chunk_states = materialize(_resolve_chunk_states(_compute_quote_flags(chunks)))
    if chunk_states.count() <= MAX_BROADCAST_CHUNKS:
        chunks_with_state = chunks.join(
            F.broadcast(chunk_states), ["file_id", "chunk"], "left"
        )
    else:
        chunks_with_state = materialize(
            chunks.join(chunk_states, ["file_id", "chunk"], "left")
        )

    split_chunks = _split_at_record_boundaries(chunks_with_state.fillna(False))
    complete_records = split_chunks.select(
        "file_id", "has_header", F.lit(False).alias("is_too_long"), "content"
    )
    return complete_records.unionByName(_merge_cross_chunk_records(split_chunks))


def _gather_chunks(
    n_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines of each input split into chunks that are stable across scans."""
    column_names = ["file_id", "size", "block", "part", "text"]
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(False) for c in batch.columns))
    )
    for split, split_rows in groupby(rows, key=lambda row: row[:3]):
        part = 0
        while lines := [row[3] for row in islice(split_rows, n_lines)]:
            yield pa.record_batch(
                [[v] for v in (*split, part, "\n".join(lines) + "\n")], column_names
            )
            part += 1


def _with_opening_quote(text: str) -> Column:
    """Prepend a quote so that the chunk is parsed as starting inside a quoted field."""
    return F.concat(F.lit('"'), text)


def _compute_quote_flags(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's flags for both starting states: outside and inside quotes."""
    text = F.col("text")
    quoted_text = _with_opening_quote("text")
    return chunks.select(
        "file_id",
        "chunk",
        "size",
        F.octet_length(text).alias("bytes"),
        (csv_syntax.trim_to_complete_records(text) != text).alias("opens"),
        (csv_syntax.trim_to_complete_records(quoted_text) != quoted_text).alias(
            "stays_open"
        ),
        (csv_syntax.trim_to_complete_records(quoted_text, first_only=True) != "").alias(
            "ends_record"
        ),
        csv_syntax.extract_first_record(text).isNotNull().alias("has_text"),
    )


def _resolve_chunk_states(flags: DataFrame) -> DataFrame:
    """Find chunks that start inside quotes, hold a file's first text or lack the final newline."""
    file_window = Window.partitionBy("file_id").orderBy("chunk")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    # A chunk preserves the quote state, flips it, or resets it regardless of the starting state.
    # The state after a chunk is that of the last reset, toggled by each subsequent flip.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flip_count = F.count_if(opens & ~stays_open).over(running_window)
    reset_offset = F.when(opens == stays_open, opens.cast("int") + F.col("flips"))
    last_reset_offset = F.coalesce(
        F.last(reset_offset, ignorenulls=True).over(running_window), F.lit(0)
    )
    starts_record = ~F.col("starts_open") | F.col("ends_record")

    # A line feed was appended to every line. Use the file size to check whether the last line
    # originally had one, allowing for a three-byte byte order mark, which the line reader drops.
    is_last = F.lead("chunk").over(file_window).isNull()
    extra_bytes = F.sum("bytes").over(running_window) - F.col("size")
    return (
        flags.withColumn("flips", flip_count)
        .withColumn("ends_open", (last_reset_offset + F.col("flips")) % 2 == 1)
        .withColumn("starts_open", F.lag("ends_open", 1, False).over(file_window))
        .select(
            "file_id",
            "chunk",
            "starts_open",
            "ends_record",
            F.max(F.when(starts_record, F.col("chunk")))
            .over(preceding_window)
            .alias("continues"),
            (
                F.col("has_text") & (F.count_if("has_text").over(running_window) == 1)
            ).alias("is_first"),
            (is_last & extra_bytes.isin(1, -2)).alias("gained_line_end"),
        )
        .filter("starts_open OR is_first OR gained_line_end")
    )


def _split_at_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Split chunks into a ``head`` fragment, complete ``content`` and a ``tail`` fragment."""
    record_end = csv_syntax.trim_to_complete_records(
        _with_opening_quote("text"), first_only=True
    )
    head_length = F.when(~F.col("starts_open"), 0).when(
        F.col("ends_record"), F.length(record_end) - 1
    )
    text = F.left("text", F.length("text") - F.col("gained_line_end").cast("int"))
    remainder = F.substr(text, F.col("owed") + 1)
    return (
        chunks.transform(evaluate_once, "owed", head_length.otherwise(F.length("text")))
        .transform(
            evaluate_once, "content", csv_syntax.trim_to_complete_records(remainder)
        )
        .withColumns(
            {
                "head": F.left(text, "owed"),
                "tail": F.substr(remainder, F.length("content") + 1),
                "has_header": F.col("is_first")
                & csv_syntax.extract_first_record("content").isNotNull(),
            }
        )
    )


def _merge_cross_chunk_records(split_chunks: DataFrame) -> DataFrame:
    """Reassemble records that span chunks by concatenating each tail with its following heads.

    An unclosed quote extends a record to the end of the file, so records larger than
    ``MAX_RECORD_BYTES`` are left as fragments and flagged as too long.
    """

    def build_fragment(start_chunk_col: str, has_header: Column, text: str) -> Column:
        fields = {
            "began": F.col(start_chunk_col),
            "has_header": has_header,
            "content": F.col(text),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    head_and_tail = F.array(
        build_fragment("continues", F.lit(False), "head"),
        build_fragment("chunk", F.col("is_first") & ~F.col("has_header"), "tail"),
    )
    fragments = materialize(
        split_chunks.select("file_id", "chunk", F.inline(head_and_tail)).filter(
            "content != ''"
        )
    )

    record_key = ["file_id", "began"]
    is_too_long = (F.sum(F.octet_length("content")) > MAX_RECORD_BYTES).alias(
        "is_too_long"
    )
    oversized = materialize(
        fragments.groupBy(*record_key).agg(is_too_long).filter("is_too_long")
    )
    sorted_content = F.sort_array(F.collect_list(F.struct("chunk", "content")))[
        "content"
    ]
    return materialize(
        fragments.join(broadcast_if_small(oversized), record_key, "left")
        .fillna(False)
        .groupBy(
            *record_key, "is_too_long", F.when(F.col("is_too_long"), F.col("chunk"))
        )
        .agg(
            F.max("has_header").alias("has_header"),
            F.array_join(sorted_content, "").alias("content"),
        )
        .select("file_id", "has_header", "is_too_long", "content")
    )
