"""Sentiment, language and topic analysis of large collections of posts."""

import argparse
from collections.abc import Callable, Sequence

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from corpuslens.catalog import JOBS
from corpuslens.plans import (
    analysis,
    corpus,
    incremental,
    ingest,
    lexicon,
    scoring,
    study,
)
from corpuslens.plans.language import with_trained_language
from corpuslens.reporting import configure_logging
from corpuslens.sources.csv_records import infer_columns, read_csv
from corpuslens.sources.exports import read_exports
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import POST_SCHEMA, Tables
from corpuslens.sources.word_lists import WordLists
from corpuslens.streaming import counts, exports, topics
from corpuslens.streaming.runner import export_stream, post_stream

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

MAX_DISPLAY_ROWS = 100

# Applied unless overridden by spark-submit or spark-defaults.conf.
SESSION_DEFAULTS = {
    "spark.app.name": "corpuslens",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_OPTIONS = {
    "job": {
        "choices": JOBS,
        "metavar": "NAME",
        "help": "one of those listed by the jobs command",
    },
    "csv": {"help": "a CSV file, folder or glob, or a Parquet archive of CSV files"},
    "posts": {"help": "a folder into which Parquet files of posts arrive"},
    "tables": {"help": "the folder with the collection's tables and word lists"},
    "model": {"help": "the folder of a saved sentiment model"},
    "output": {"help": "the folder to keep results in"},
    "interval": {"help": "keep watching at this interval, such as '1 minute'"},
    "infer-schema": {
        "action": "store_true",
        "help": "accept any CSV with a tweet column",
    },
    "text": {"default": "tweet", "help": "the name of the column that holds the texts"},
    "trained-language": {
        "action": "store_true",
        "help": "tell English by profiles learned from language_samples, not by stop words",
    },
    "tune-by": {
        "choices": ["accuracy", "auc"],
        "default": "accuracy",
        "help": "the tuning score",
    },
    "penalty": {
        "type": float,
        "default": scoring.DEFAULT_SETTING.penalty,
        "help": "the strength of the elastic net; more posts need less",
    },
}
_COMMANDS: dict[str, tuple[Handler, list[str], list[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(JOBS.items()):
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    configure_logging()
    args.handler(get_spark_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("corpuslens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the jobs that the run command knows.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def get_spark_session() -> SparkSession:
    """Return the active session, or create one with ``SESSION_DEFAULTS``."""
    conf = SparkConf()
    for key, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(conf=conf).getOrCreate()
    )


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


def _load_word_lists(spark: SparkSession, args: Arguments) -> WordLists:
    use_trained_language = getattr(args, "trained_language", False)
    if not args.tables:
        if use_trained_language:
            raise SystemExit(
                "--trained-language needs --tables, for its language_samples"
            )
        return WordLists(spark)
    tables = Tables(spark, args.tables)
    return with_trained_language(tables) if use_trained_language else tables


def _resolve_schema(args: Arguments) -> str | None:
    return None if args.infer_schema else POST_SCHEMA


def _write_or_show_results(
    spark: SparkSession, args: Arguments, **results: DataFrame
) -> None:
    """Write the results as a snapshot if ``--output`` is set; otherwise show their first rows."""
    if args.output:
        Snapshots(spark, args.output).publish(**results)
        return
    for result_df in results.values():
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)


@_register_command("run", "job tables", "output")
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run one job on a collection's tables."""
    _write_or_show_results(spark, args, rows=JOBS[args.job](spark, args.tables))


@_register_command("report", "csv", "tables infer-schema trained-language output")
def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Count the posts in CSV exports by sentiment."""
    report_df = study.report_sentiment(
        args.csv, _load_word_lists(spark, args), _resolve_schema(args)
    )
    _write_or_show_results(spark, args, rows=report_df.orderBy("stage", "sentiment"))


@_register_command(
    "study", "csv", "tables infer-schema trained-language tune-by output"
)
def _run_study(spark: SparkSession, args: Arguments) -> None:
    """Run the full analysis on CSV exports: label posts, fit topics and compare four classifiers."""
    word_lists = _load_word_lists(spark, args)
    study_result = study.run_study(
        args.csv, word_lists, _resolve_schema(args), args.tune_by
    )
    _write_or_show_results(
        spark,
        args,
        classes=study_result.classes.orderBy("stage", "sentiment"),
        topics=study_result.topics.orderBy("topic", "rank"),
        models=study_result.models.orderBy("model"),
    )


@_register_command("analyse", "csv output", "text tables trained-language")
def _run_analyse(spark: SparkSession, args: Arguments) -> None:
    """Write a tuned classifier's metrics and ROC curve, a word cloud and topics for any CSV."""
    analysis.analyse_csv(
        args.csv, args.text, _load_word_lists(spark, args), args.output
    )


@_register_command("init", "csv output", "tables infer-schema")
def _run_init(spark: SparkSession, args: Arguments) -> None:
    """Create a collection from CSV exports to use as job input."""
    word_lists = _load_word_lists(spark, args)
    ingest.create_collection(args.csv, word_lists, args.output, _resolve_schema(args))


@_register_command("ingest", "csv output", "infer-schema")
def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Load CSV exports into a typed table and quarantine invalid records."""
    ingest.ingest_exports(spark, args.csv, args.output, _resolve_schema(args))


@_register_command("audit", "csv", "output")
def _run_audit(spark: SparkSession, args: Arguments) -> None:
    """Count the valid, invalid and complete records in each CSV file."""
    _write_or_show_results(spark, args, rows=ingest.audit_exports(spark, args.csv))


@_register_command("columns", "csv", "output")
def _run_columns(spark: SparkSession, args: Arguments) -> None:
    """Infer the column names and types of CSV files."""
    columns_df = infer_columns(read_exports(spark, args.csv))
    _write_or_show_results(spark, args, rows=columns_df.orderBy("position"))


@_register_command("corpus", "tables output", "trained-language")
def _run_corpus(spark: SparkSession, args: Arguments) -> None:
    """Write a collection's labelled and cleaned English corpus."""
    posts_df = Tables(spark, args.tables).read("tweets")
    corpus.write_labelled_corpus(posts_df, _load_word_lists(spark, args), args.output)


@_register_command("expand-lexicon", "tables output")
def _run_expand_lexicon(spark: SparkSession, args: Arguments) -> None:
    """Write an expanded sentiment lexicon learned from a collection's posts."""
    tables = Tables(spark, args.tables)
    lexicon.write_expanded_lexicon(tables.posts, tables, args.output)


@_register_command("train", "tables model", "penalty")
def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train a sentiment model on a collection's posts and save it."""
    tables = Tables(spark, args.tables)
    hyperparams = scoring.DEFAULT_SETTING._replace(penalty=args.penalty)
    scoring.train_model(tables.posts, tables, args.model, hyperparams)


@_register_command("score", "csv tables model output")
def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Score CSV exports with a saved sentiment model."""
    tables = Tables(spark, args.tables)
    scoring.score_exports(args.csv, tables, args.model, args.output)


@_register_command("merge", "csv tables output")
def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert CSV exports into the latest-posts table, initialized from the collection."""
    tables = Tables(spark, args.tables)
    latest_posts = incremental.LatestPosts(tables, args.output)
    if not latest_posts.exists:
        latest_posts.merge(tables.read("tweets"))
    latest_posts.merge(read_csv(spark, args.csv))


@_register_command("refresh-idf", "csv tables output")
def _run_refresh_idf(spark: SparkSession, args: Arguments) -> None:
    """Add new CSV exports to the stored document frequencies, initialized from the collection."""
    tables = Tables(spark, args.tables)
    frequencies = incremental.DocumentFrequencies(tables, args.output)
    if not frequencies.exists:
        frequencies.start(tables.posts)
    frequencies.add_exports(args.csv)


@_register_command("watch-exports", "csv output", "tables interval")
def _run_watch_exports(spark: SparkSession, args: Arguments) -> None:
    """Label the English posts in incoming CSV exports and append them to a table."""
    stream_df = export_stream(spark, args.csv)
    word_lists = _load_word_lists(spark, args)
    exports.start_labelling(
        stream_df, word_lists, args.output, args.interval
    ).awaitTermination()


@_register_command("watch-sentiment", "posts output", "tables interval")
def _run_watch_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Update hourly sentiment counts from a stream of posts."""
    _run_post_stream(spark, args, counts.start_hourly_sentiment)


@_register_command("watch-terms", "posts output", "tables interval")
def _run_watch_terms(spark: SparkSession, args: Arguments) -> None:
    """Update a daily word cloud from a stream of posts."""
    _run_post_stream(spark, args, counts.start_daily_terms)


@_register_command("watch-topics", "posts output", "tables interval")
def _run_watch_topics(spark: SparkSession, args: Arguments) -> None:
    """Update a ten-topic model from a stream of posts."""
    _run_post_stream(spark, args, topics.start_topic_updates)


@_register_command("watch-model", "posts model output", "tables interval")
def _run_watch_model(spark: SparkSession, args: Arguments) -> None:
    """Monitor a saved model's daily agreement with the lexicon on a stream of posts."""
    _run_post_stream(
        spark, args, counts.start_classifier_monitor, model_path=args.model
    )


def _run_post_stream(
    spark: SparkSession, args: Arguments, start_query: Callable, **kwargs: str
) -> None:
    stream_df = post_stream(spark, args.posts)
    word_lists = _load_word_lists(spark, args)
    start_query(
        stream_df, word_lists, args.output, interval=args.interval, **kwargs
    ).awaitTermination()
