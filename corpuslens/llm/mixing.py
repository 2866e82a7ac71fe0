"""Mix sources to target weights with systematic sampling, using only Spark SQL.

Each document's expected copy count is ``target / source_size``. A cumulative sum of these counts
is computed per source and shifted by a single random offset. A document is emitted once for each
integer in its interval of that sum, so its copy count is its expected count rounded up or down.

The cumulative sum is ordered by size. Rounding errors then cancel between similarly sized
documents, and a source's sampled size differs from its target by at most its largest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.execution import materialize
from corpuslens.llm.columns import named
from corpuslens.llm.copies import row_key, replicate_rows
from corpuslens.operators.frames import create_small_dataframe
from corpuslens.operators.joins import skew_aware_join
from corpuslens.operators.ordering import running_sums

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums are exact, so they do not depend on partition boundaries.
_EXPECTED_COPIES_TYPE = "decimal(16, 10)"
_OFFSET_STEPS = 10**9


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    total: float = 1.0,
    max_epochs: float = 1.0,
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Build a per-row sampling plan with ``key``, ``row``, ``source``, ``size`` and ``copies``.

    A budget of ``total`` times the sum of all sizes is allocated to the sources by weight. Each
    ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight.

    ``weights`` is either a mapping, where missing sources have weight 0, or a sequence assigned
    cyclically to the sources in code point order, nulls last. Null is treated as a regular source,
    null sizes count as 0, and sources of size 0 are not sampled. Duplicate rows are sampled
    separately. The plan is deterministic for the same rows and ``seed``, regardless of data layout.
    """
    if total < 0 or not 0 <= max_epochs < 10**6:
        raise ValueError(
            "total must not be negative, and max_epochs between 0 and a million"
        )
    rows = materialize(
        docs.select(
            row_key(docs, key).alias("row"),
            named(source).cast("string").alias("source"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.monotonically_increasing_id().alias("repeat"),
        )
    )
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = materialize(
        compute_source_targets(_with_weights(sources, weights), total, max_epochs)
    )

    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _EXPECTED_COPIES_TYPE
    )
    cumulative = running_sums(
        skew_aware_join(rows, targets, "source", "documents").withColumn(
            "expected", expected
        ),
        {"so_far": "expected"},
        ["size", F.xxhash64("row.id", F.lit(seed)), "row", "repeat"],
        by=["source"],
    )
    offset = (
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    )
    fractional_part = (F.col("so_far") % 1 + offset.cast(_EXPECTED_COPIES_TYPE)) % 1
    copies = F.ceil(F.col("expected") - fractional_part).cast("long")
    return cumulative.select(
        F.col("row.id").alias(key),
        "row",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replicate the rows of ``docs`` according to the copy counts from ``plan_mix``."""
    return replicate_rows(docs, key, plan, F.sum("copies"))


def compute_source_targets(
    sources: DataFrame, total: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a DataFrame with ``source``, ``source_size`` and ``weight`` columns.

    Uses water-filling: each target is ``level * weight``, clipped to the source's cap. Sources
    reach their caps in order of size-to-weight ratio. Each candidate number of capped sources gives
    a lower bound on the level, which is exact for the correct number. The level is therefore the
    maximum over all candidates, and no iteration is needed.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    sources = materialize(sources)
    total_size = sources.agg(F.sum(size)).scalar()
    eligible_size = sources.filter(weight > 0).agg(F.sum(size)).scalar()
    uncapped = running_sums(
        sources.filter(weight > 0),
        {"open_size": size, "open_weight": weight},
        [(size / weight).desc(), "source"],
    )
    remaining_budget = total * total_size - max_epochs * (
        eligible_size - F.col("open_size")
    )
    candidate_levels = uncapped.select(
        (remaining_budget / F.col("open_weight")).alias("level")
    )
    level = F.coalesce(candidate_levels.agg(F.max("level")).scalar(), F.lit(0.0))
    return sources.withColumn(
        "target", F.least(level * weight, float(max_epochs) * size)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        pairs = ((name, float(weight)) for name, weight in weights.items())
        weights_df = create_small_dataframe(
            sources.sparkSession, pairs, "name string, weight double"
        )
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})
    ranked = running_sums(
        sources, {"place": F.lit(1)}, [F.col("source").asc_nulls_last()]
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(F.col("place") - 1) % len(weights)]
    ).drop("place")
