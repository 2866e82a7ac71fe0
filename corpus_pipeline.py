"""Build a tokenized training mix from raw documents.

Each stage takes the session, the previous stage's output, and the collection directory. All
stages except the last preserve the input columns, including any extra ones. Every stage processes
text without truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from corpuslens.cli import get_spark_session
from corpuslens.execution import new_scratch_path, ensure_min_partitions
from corpuslens.llm import jobs
from corpuslens.llm.mixing import mix_sources
from corpuslens.llm.secret_scan import redact_secrets
from corpuslens.llm.simhash import drop_near_duplicates
from corpuslens.llm.toxicity import drop_toxic
from corpuslens.reporting import log_metrics, configure_logging
from corpuslens.sources.snapshots import Snapshots


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a grammar trained on the collection's labels.

    Null or empty text is treated as containing no abuse. Duplicate rows are all kept or all dropped.
    """
    docs = ensure_min_partitions(docs)
    return drop_toxic(docs, jobs.train_toxicity_grammar(docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each group.

    Null and blank texts form one group. Null IDs sort last, ties are broken by row hash, and
    identical rows are deduplicated.
    """
    return drop_near_duplicates(
        ensure_min_partitions(docs),
        shingle_words=jobs.SHINGLE_WORDS,
        max_distance=jobs.MAX_DIFFERING_BITS,
    )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, if present, for the redacted texts.

    Rows without secrets are unchanged, so null text stays null. All rows are kept, even duplicates.
    """
    return redact_secrets(
        ensure_min_partitions(docs),
        length="n_chars" if "n_chars" in docs.columns else None,
    )


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights.

    A null source is treated as a separate source, null text has zero words, and duplicate rows are
    sampled independently. Upsampled copies keep the original ``doc_id``.
    """
    return mix_sources(docs, jobs.plan_training_mix(docs))


def bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, and decode it to compute round-trip checksums.

    Null text is treated as empty and has no tokens. ``doc_id`` is the only input column retained.
    """
    return jobs.tokenized(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("mixing", mixing),
    ("bpe", bpe),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the collection's documents and return the final stage's output.

    Each stage writes a Parquet snapshot under ``output/<stage>``, which the next stage reads.
    All snapshots from one run share a version. ``output`` defaults to a new directory under
    ``spark.checkpoint.dir``. With ``resume``, continue the latest run after its last completed stage.
    """
    output = output or new_scratch_path(spark, "pipeline")
    stores = [Snapshots(spark, f"{output}/{name}") for name, _ in STAGES]
    version = 0
    if latest_snapshot := stores[0].latest():
        version = latest_snapshot.version if resume else latest_snapshot.version + 1

    docs = jobs.read_table(spark, sf_dir, "documents")
    for (name, stage), store in zip(STAGES, stores):
        if store.get(version) is None:
            store.publish(version, rows=stage(spark, docs, sf_dir))
        docs = store.read()
        log_metrics(name, {"rows": docs.count()})
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's result"
    )
    parser.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )
    args = parser.parse_args()
    configure_logging()
    run(get_spark_session(), args.tables, args.output, args.resume)


if __name__ == "__main__":
    main()
