"""Small DataFrames built from literals, such as a tuning grid or a list of model names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpuslens.functions.columns import nested_literal


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a literal DataFrame that, unlike ``createDataFrame``, needs no Python workers."""
    field_names = StructType.fromDDL(schema).names
    records = nested_literal(
        [dict(zip(field_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
