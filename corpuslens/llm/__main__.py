"""Run one training-data job on a collection and write its result as a snapshot."""

import argparse
from collections.abc import Sequence

from corpuslens.cli import get_spark_session
from corpuslens.llm import jobs
from corpuslens.reporting import configure_logging
from corpuslens.sources.snapshots import Snapshots

JOBS = {
    job.__name__: job
    for job in (
        jobs.toxicity_scores,
        jobs.url_verdicts,
        jobs.secret_report,
        jobs.near_duplicates,
        jobs.source_mix,
        jobs.byte_shards,
        jobs.token_counts,
        jobs.token_digests,
        jobs.best_matches,
        jobs.approximate_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "corpuslens.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of those listed below"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder with the collection's tables"
    )
    parser.add_argument("--output", required=True, help="the folder to keep results in")
    args = parser.parse_args(argv)
    configure_logging()
    spark = get_spark_session()
    Snapshots(spark, args.output).publish(rows=JOBS[args.job](spark, args.tables))


if __name__ == "__main__":
    main()
