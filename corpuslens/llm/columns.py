"""Helpers for referencing arbitrarily named columns and applying Arrow UDFs to them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.execution import evaluate_once
from corpuslens.operators.batches import bounded_slices

SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def text_or_empty(name: str) -> Column:
    """Read a text column, mapping null to "" and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(named(name), F.lit("")))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row."""
    tmp_col = unique_column_name(df, "_fields")
    struct_df = evaluate_once(df, tmp_col, struct)
    fields = struct_df.schema[tmp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(tmp_col)[field] for field in fields}
    ).drop(tmp_col)


def iter_arrow_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield non-null strings, bytes or lists in slices of a few MB, never splitting a value."""
    is_list = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    for row_slice in bounded_slices(sizes.to_numpy(), SLICE_BYTES):
        yield values[row_slice]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that processes each batch in small slices to bound its memory use.

    Also sets the session's Arrow batch size limit to the slice size, unless already configured.
    A task holds several off-heap copies of a batch, which at Spark's default of 64 MB can exceed
    the executor memory overhead.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_arrow_slices(batch))
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_to_slices, return_type)
