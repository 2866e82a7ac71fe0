"""Tests that stored tables stay consistent across reruns, failures and duplicate batches."""

import logging

import pytest

from corpuslens.operators import joins
from corpuslens.plans import incremental
from corpuslens.plans.corpus import write_labelled_corpus
from corpuslens.sources.csv_records import read_csv
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.statements import load_statements
from tests import builders, plain
from tests.faults import Stopped, stopping


def write_export_files(collection_dir, output_dir):
    """Write each export in a collection to a CSV file and yield its path."""
    output_dir.mkdir()
    for export in plain.read(collection_dir, "tweet_exports"):
        path = output_dir / f"{export['file_id']}.csv"
        path.write_bytes(export["content"].encode())
        yield str(path)


def test_reads_only_committed_snapshots(spark, tmp_path):
    store = Snapshots(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        store.read()
    assert store.read_all("id bigint").isEmpty()

    store.publish(rows=spark.range(1))
    with pytest.raises(Stopped), stopping("before"):
        store.publish(rows=spark.range(2))
    assert store.read().count() == 1

    store.publish(rows=spark.range(3))
    store.publish(1, rows=spark.range(3))
    assert [snapshot.version for snapshot in store.newest_first()] == [1, 0]
    assert (store.read().count(), store.read_all("id bigint").count()) == (3, 4)


def test_listing_avoids_per_snapshot_py4j_calls(spark, tmp_path, monkeypatch):
    store = Snapshots(spark, str(tmp_path))
    for version in range(200):
        store.publish(version)

    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda call: calls.append(call) or original_send(call)
    )
    assert [snapshot.version for snapshot in store.newest_first()] == list(
        range(199, -1, -1)
    )
    assert sum(call.startswith("c\n") for call in calls) < 10


def test_rerun_replaces_corpus_and_preserves_unrelated_files(
    spark, odd, tmp_path, caplog
):
    (tmp_path / "notes.txt").write_text("someone else's file")
    tables = Tables(spark, odd)
    corpus_size = len(plain.corpus(odd))
    with caplog.at_level(logging.INFO, "corpuslens"):
        write_labelled_corpus(tables.posts, tables, str(tmp_path))
    assert f"loaded=39, complete=33, english={corpus_size}" in caplog.text

    write_labelled_corpus(tables.posts.filter("tweet_id = 5"), tables, str(tmp_path))
    assert Snapshots(spark, str(tmp_path)).read().count() == 13
    assert (tmp_path / "notes.txt").exists()


def test_merges_are_atomic_idempotent_and_order_independent(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_PENDING_MERGES", 3)
    tables = Tables(spark, odd)
    latest_posts = incremental.LatestPosts(tables, str(tmp_path / "latest"))
    files = list(write_export_files(odd, tmp_path / "csv"))
    for path in [files[4], files[1], files[2], files[4], files[0]]:
        latest_posts.merge(read_csv(spark, path))

    rows_before_failure = plain.rows(latest_posts.read())
    with pytest.raises(Stopped), stopping("before"):
        latest_posts.merge(tables.read("tweets"))
    plain.assert_same_rows(plain.rows(latest_posts.read()), rows_before_failure)

    latest_posts.merge(tables.read("tweets"))
    expected = plain.run_sql(load_statements()["labelled_upsert"], odd).to_pylist()
    plain.assert_same_rows(plain.rows(latest_posts.read()), expected)
    assert (
        latest_posts.read().filter("tweet_id = 6").first().tweet
        == "the edited text is good"
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("job", [incremental.labelled_upsert, incremental.idf_refresh])
def test_batches_too_large_to_broadcast_give_same_results(spark, odd, monkeypatch, job):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    expected = plain.run_sql(load_statements()[job.__name__], odd).to_pylist()
    plain.assert_same_rows(plain.rows(job(spark, odd)), expected)


def test_each_file_is_counted_exactly_once_across_retries(spark, odd, tmp_path):
    tables = Tables(spark, odd)
    csv_dir = tmp_path / "100% of the files"
    frequencies = incremental.DocumentFrequencies(tables, str(tmp_path / "frequencies"))
    frequencies.start(tables.posts)
    for file_index, _ in enumerate(write_export_files(odd, csv_dir)):
        if file_index in (0, 2):
            with pytest.raises(Stopped), stopping("after" if file_index else "before"):
                frequencies.add_exports(str(csv_dir))
    frequencies.add_exports(str(csv_dir))
    frequencies.add_exports(str(csv_dir))

    expected = plain.run_sql(load_statements()["idf_refresh"], odd).drop_columns(
        "idf_before"
    )
    plain.assert_same_rows(plain.rows(frequencies.weights()), expected.to_pylist())


def test_archived_files_are_deduplicated_by_id_not_content(spark, empty, tmp_path):
    tables = Tables(spark, empty)
    content = builders.as_csv([builders.make_post(1, "good")])
    frequencies = incremental.DocumentFrequencies(tables, str(tmp_path / "frequencies"))
    frequencies.start(tables.posts)
    for first_id in (0, 1):
        files = builders.make_exports(content, content, first_id=first_id)
        path = builders.write_table(
            tmp_path / f"{first_id}.parquet", "tweet_exports", files
        )
        frequencies.add_exports(path)
    assert frequencies.weights().filter("df > 0").collect() == [(6168, 3, 3, 0.0)]
