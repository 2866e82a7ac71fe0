"""Streaming results match batch results regardless of arrival order or failure point."""

import os
import random
import time
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from corpuslens.operators import lookup
from corpuslens.operators.features import hashed_tf
from corpuslens.plans.corpus import labelled_posts
from corpuslens.plans.scoring import SentimentModel, train_model
from corpuslens.sources.tables import Tables
from corpuslens.statements import load_statements
from corpuslens.streaming import counts, exports, topics
from corpuslens.streaming.runner import export_stream, post_stream, get_result_store
from tests import builders, plain
from tests.faults import stopping

FAILURE_POINTS = ["after", "before", None]


@pytest.fixture(params=["small", "oversized"])
def any_word_lists(request, monkeypatch):
    """Run once with the default inline limit, and once with a limit the stop word list exceeds."""
    if request.param == "oversized":
        monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", 10)


def run_query(start_query, failure_point=None):
    """Run a query to completion, or inject a failure before or after it first publishes results."""
    if failure_point is None:
        start_query().awaitTermination()
        return
    with stopping(failure_point, "results"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        start_query().awaitTermination()


def write_input_batch(input_dir, batch_id, posts):
    builders.write_table(input_dir / f"{batch_id}.parquet", "tweets", posts)


def make_shuffled_batches(data_dir):
    posts = plain.read(data_dir, "tweets")
    random.Random(6).shuffle(posts)
    return [posts[offset::3] for offset in range(3)]


@pytest.mark.parametrize(
    "name, start, read",
    [
        (
            "stream_hourly_sentiment",
            counts.start_hourly_sentiment,
            counts.read_hourly_sentiment,
        ),
        ("stream_daily_terms", counts.start_daily_terms, counts.read_daily_terms),
    ],
)
@pytest.mark.usefixtures("any_word_lists")
def test_counts_match_batch_after_restarts_and_late_data(
    spark, planted, tmp_path, name, start, read
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    tables = Tables(spark, planted)
    for batch_id, (posts, failure_point) in enumerate(
        zip(make_shuffled_batches(planted), FAILURE_POINTS)
    ):
        write_input_batch(input_dir, batch_id, posts)
        run_query(
            lambda: start(post_stream(spark, str(input_dir), 1), tables, output_dir),
            failure_point,
        )

    expected = plain.run_sql(load_statements()[name], planted).to_pylist()
    plain.assert_same_rows(plain.rows(read(spark, output_dir)), expected)


def test_new_top_term_includes_counts_from_earlier_batches(spark, empty, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    tables = Tables(spark, empty)
    for batch_id, text in enumerate(
        ["the hare hare hare tortoise tortoise", *["the tortoise"] * 2]
    ):
        other_day = builders.START_TIME + timedelta(days=900 * (batch_id + 1))
        posts = [
            builders.make_post(0, text),
            builders.make_post(1, "the fox", created_at=other_day),
        ]
        write_input_batch(input_dir, batch_id, posts)
        run_query(
            lambda: counts.start_daily_terms(
                post_stream(spark, str(input_dir)), tables, output_dir, n=1
            )
        )

    top_terms = sorted(counts.read_daily_terms(spark, output_dir).collect())
    assert [(row.term, row.n) for row in top_terms] == [
        ("tortoise", 4),
        *[("fox", 1)] * 3,
    ]
    # The last batch covered two days, so the totals for the other two were not rewritten.
    assert (
        get_result_store(spark, output_dir)
        .read("totals")
        .select("day")
        .distinct()
        .count()
        == 2
    )


def test_incoming_csv_files_are_labelled_exactly_once(spark, odd, tmp_path):
    input_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    tables = Tables(spark, odd)
    input_dir.mkdir()
    files = plain.read(odd, "tweet_exports")
    for offset, failure_point in enumerate(FAILURE_POINTS):
        for export in files[offset::3]:
            (input_dir / f"part [{export['file_id']}].csv").write_bytes(
                export["content"].encode()
            )
        stream = export_stream(spark, str(input_dir), 2)
        run_query(
            lambda: exports.start_labelling(stream, tables, output_dir), failure_point
        )

    expected = plain.run_sql(
        load_statements()["stream_labelled_exports"], odd
    ).to_pylist()
    plain.assert_same_rows(
        plain.rows(exports.read_labelled(spark, output_dir)), expected
    )
    assert len(exports.read_quarantine(spark, output_dir).collect()) == 9


def test_file_with_old_modification_time_is_processed(spark, empty, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    tables = Tables(spark, empty)
    input_dir.mkdir()
    for age_in_days in (0, 400):
        path = input_dir / f"{age_in_days}.csv"
        path.write_text(builders.as_csv([builders.make_post(age_in_days, "the good")]))
        mtime = time.time() - age_in_days * 86_400
        os.utime(path, (mtime, mtime))
        run_query(
            lambda: exports.start_labelling(
                export_stream(spark, str(input_dir)), tables, output_dir
            )
        )
    assert exports.read_labelled(spark, output_dir).count() == 2


def test_query_with_trigger_interval_keeps_polling_for_files(spark, empty, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        post_stream(spark, str(input_dir))

    input_dir.mkdir()
    stream = post_stream(spark, str(input_dir))
    query = counts.start_hourly_sentiment(
        stream, Tables(spark, empty), output_dir, "100 milliseconds"
    )
    try:
        for batch_id in (1, 2):
            write_input_batch(tmp_path, batch_id, [builders.make_post(0, "the good")])
            (tmp_path / f"{batch_id}.parquet").rename(input_dir / f"{batch_id}.parquet")
            # The first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                counts.read_hourly_sentiment(spark, output_dir).first().n_rows
                == batch_id
            )
    finally:
        query.stop()


def test_rejects_parquet_file_names_with_glob_characters(spark, empty, tmp_path):
    for name in ("[1]", "[2]"):
        write_input_batch(tmp_path / "inbox", name, [builders.make_post(1, "the good")])
    stream = post_stream(spark, str(tmp_path / "inbox"))
    output_dir = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="glob character"):
        run_query(
            lambda: counts.start_hourly_sentiment(
                stream, Tables(spark, empty), output_dir
            )
        )


@pytest.mark.usefixtures("any_word_lists")
def test_classifier_monitor_pins_model_and_matches_batch_scoring(
    spark, planted, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    tables = Tables(spark, planted)
    model_path = str(tmp_path / "model")
    train_model(tables.posts, tables, model_path)
    scored_df = SentimentModel.load(spark, model_path).score(
        labelled_posts(tables.posts, tables)
    )
    confusion_counts = Counter(
        (row["created_at"].date(), row["label"], row["prediction"])
        for row in plain.rows(scored_df)
    )

    for batch_id, (posts, failure_point) in enumerate(
        zip(make_shuffled_batches(planted), FAILURE_POINTS)
    ):
        write_input_batch(input_dir, batch_id, posts)
        stream = post_stream(spark, str(input_dir))
        run_query(
            lambda: counts.start_classifier_monitor(
                stream, tables, output_dir, model_path
            ),
            failure_point,
        )
        if batch_id == 0:
            train_model(tables.posts.filter("tweet_id = 5"), tables, model_path)

    daily_metrics = counts.read_classifier_monitor(spark, output_dir).collect()
    assert sum(row.n_rows for row in daily_metrics) == confusion_counts.total()
    for row in daily_metrics:
        expected = [
            confusion_counts[row.day, label, prediction]
            for prediction in (1, 0)
            for label in (1, 0)
        ]
        assert [row.tp, row.fp, row.fn, row.tn] == expected


def test_model_trained_on_exports_beats_majority_baseline_on_stream(spark, medium):
    daily_metrics = counts.stream_classifier_monitor(spark, medium).collect()
    label_counts = Counter(post["label"] for post in plain.corpus(medium))
    assert sum(row.n_label1 for row in daily_metrics) == label_counts[1]
    assert sum(row.tp + row.tn for row in daily_metrics) > max(label_counts.values())


def test_topic_updates_resume_from_saved_model_and_learn_new_theme(
    spark, empty, tmp_path
):
    # Each theme needs enough posts to outweigh the topic prior, which spans 40,000 hash buckets.
    posts = builders.make_synthetic_posts(3000)
    tables = Tables(spark, empty)
    results = {}
    initial_posts = [post for post in posts if post["tweet_id"] % 3 != 0]
    new_theme_posts = [post for post in posts if post["tweet_id"] % 3 == 0]
    batches = [
        initial_posts[:2],
        initial_posts[2:],
        [builders.make_post(1, None)],
        new_theme_posts,
    ]
    for scenario, failure_points in {
        "steady": [None] * 4,
        "stopped": [*FAILURE_POINTS, None],
    }.items():
        input_dir, output_dir = tmp_path / scenario / "inbox", str(
            tmp_path / scenario / "out"
        )
        for batch_id, failure_point in enumerate(failure_points):
            write_input_batch(input_dir, batch_id, batches[batch_id])
            stream = post_stream(spark, str(input_dir), 1)
            run_query(
                lambda: topics.start_topic_updates(stream, tables, output_dir),
                failure_point,
            )
        results[scenario] = plain.rows(topics.read_topics(spark, output_dir))

    plain.assert_same_rows(results["stopped"], results["steady"], tolerance=1e-6)
    assert {(row["n_rows"], row["n_batches"]) for row in results["steady"]} == {
        (3000, 3)
    }
    top_terms_by_topic = defaultdict(set)
    for row in results["steady"]:
        if row["rank"] <= 8:
            top_terms_by_topic[row["topic"]].add(row["term"])
    for theme in builders.THEMES:
        assert set(theme) in top_terms_by_topic.values()


def test_topic_term_counts_cover_all_batches_without_full_scan(
    spark, empty, tmp_path, monkeypatch
):
    monkeypatch.setattr(topics, "BATCHES_PER_TERM_TOTAL", 2)
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    for batch_id, word in enumerate(["hare", "hare", "fox", "hare"]):
        write_input_batch(
            input_dir, batch_id, [builders.make_post(batch_id, f"the {word}")]
        )
    stream = post_stream(spark, str(input_dir), 1)
    run_query(
        lambda: topics.start_topic_updates(
            stream, Tables(spark, empty), output_dir, passes=1
        )
    )

    term_counts_df = topics._read_term_counts(get_result_store(spark, output_dir))
    assert dict(term_counts_df.groupBy("term").sum("n").collect()) == {
        "hare": 3,
        "fox": 1,
    }
    assert len({file.rpartition("/")[0] for file in term_counts_df.inputFiles()}) == 2


def test_topic_update_processes_each_post_once(spark, planted):
    topic_rows = topics.stream_topic_update(spark, planted).collect()
    assert len(topic_rows) == 100
    assert {(row.n_rows, row.n_batches) for row in topic_rows} == {
        (len(plain.corpus(planted)), 1)
    }


def test_retention_decays_counts_from_earlier_batches(spark):
    old_state = topics.TopicState(
        np.full((10, 40_000), 2.0), np.zeros(40_000, int), 99, 5
    )
    batch_df = hashed_tf(
        spark.createDataFrame([(["good", "good"],)], "terms array<string>")
    )
    new_state = old_state.updated(batch_df, retention=0.25, passes=2)

    assert (new_state.n_rows, new_state.n_batches, new_state.df.sum()) == (100, 6, 1)
    assert (new_state.counts - 0.5).sum() == pytest.approx(2 * np.log(101 / 2))
