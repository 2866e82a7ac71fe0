"""Connected components: in-memory union-find for small graphs, distributed for the full graph."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize

NUM_SALTS = 256


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest where ``roots[node]`` is its component's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_group_min(
    df: DataFrame, group_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add a column with the minimum ``value`` per group. The group key must not be null.

    Unlike a window function, this never moves a whole group into one partition: rows are salted,
    and the minimum is replicated to each salt the group uses. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS)))
    group_min_df = (
        salted_df.groupBy(group_col)
        .agg(F.min(value).alias(output_col), F.collect_set("_salt").alias("_salt"))
        .withColumn("_salt", F.explode("_salt"))
    )
    return salted_df.join(group_min_df, [group_col, "_salt"]).drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's smallest node. Roots are omitted.

    ``edges`` has columns ``node`` and ``other``, where ``other`` is the smaller endpoint.
    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    2014). The number of iterations is logarithmic in the component size.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
        .filter((F.col("degree") > 1) & (F.col("least") < F.col("node")))
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_min(
            _symmetrize_edges(edges), "node", F.least("node", "other"), "least"
        )
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return with_group_min(edges, "node", F.col("other"), "least").select(
        source.alias("node"), F.col("least").alias("other")
    )
