"""Column expressions for reading MLlib vectors without densifying large sparse vectors."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.functions.columns import ColumnOrName, as_column


def vector_values(vector: ColumnOrName) -> Column:
    """Return a vector's stored values."""
    return F.unwrap_udt(vector)["values"]


def vector_indices(vector: ColumnOrName) -> Column:
    """Return the indices of a vector's stored values."""
    dense_indices = F.transform(vector_values(vector), lambda _, index: index)
    return F.coalesce(F.unwrap_udt(vector)["indices"], dense_indices)


def vector_entries(vector: ColumnOrName) -> Column:
    """Return an ``(index, value)`` struct for each stored value in a vector."""
    entries = F.arrays_zip(vector_indices(vector), vector_values(vector))
    return entries.cast("array<struct<index: int, value: double>>")


def vector_sum(vector: ColumnOrName) -> Column:
    """Return the sum of a vector's values."""
    return F.aggregate(
        vector_values(vector), F.lit(0.0), lambda total, value: total + value
    )


def class_score(scores: ColumnOrName, label: int = 1) -> Column:
    """Return the score for ``label`` from a classifier's margin or probability vector."""
    return vector_to_array(as_column(scores))[label]


def alias_with_vector_size(vector: ColumnOrName, name: str, size: int) -> Column:
    """Alias a vector column with size metadata so MLlib need not read a row to infer the size."""
    return as_column(vector).alias(name, metadata={"ml_attr": {"num_attrs": size}})
