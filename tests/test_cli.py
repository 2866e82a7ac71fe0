"""End-to-end tests for the CLI."""

import pytest
from pyspark.errors import AnalysisException

from corpuslens.catalog import JOBS
from corpuslens.cli import main
from corpuslens.plans.incremental import LatestPosts
from corpuslens.sources.snapshots import Snapshots
from corpuslens.sources.tables import Tables
from corpuslens.streaming.runner import get_result_store
from tests import builders, plain


@pytest.fixture
def command(spark, planted, tmp_path):
    """Return a CLI runner that fills in the named options with test paths."""
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "new.csv").write_text(
        builders.as_csv(builders.make_synthetic_posts(30, 5000))
    )
    paths = {
        "csv": tmp_path / "csv",
        "tables": planted,
        "posts": f"{planted}/tweets.parquet",
        "model": tmp_path / "model",
        "output": tmp_path / "out",
    }

    def run(name, options, *extra_args):
        main(
            [
                name,
                *(f"--{option}={paths[option]}" for option in options.split()),
                *extra_args,
            ]
        )
        return str(paths["output"])

    return run


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)
    assert all(line.endswith((".", "?")) for line in lines)


@pytest.mark.parametrize(
    "arguments, shown",
    [
        (["run", "tables", "--job=stage_counts"], "english"),
        (["report", "csv tables"], "complete"),
        (["audit", "csv"], "n_wrong_width"),
        (["columns", "csv"], "timestamp"),
    ],
)
def test_prints_results_when_output_is_omitted(command, capsys, arguments, shown):
    command(*arguments)
    assert shown in capsys.readouterr().out


def test_study_requires_only_csv_with_tweet_column(spark, tmp_path):
    lines = [
        f"{post['tweet']},{i}"
        for i, post in enumerate(builders.make_synthetic_posts(150))
    ]
    (tmp_path / "posts.csv").write_text(
        "\n".join(["tweet,other", *lines, "the incomplete one,"])
    )
    main(
        [
            "study",
            f"--csv={tmp_path}/posts.csv",
            "--infer-schema",
            f"--output={tmp_path}/out",
        ]
    )

    store = Snapshots(spark, f"{tmp_path}/out")
    assert [(row.n_rows, row.auc) for row in store.read("models").collect()] == [
        (150, 1.0)
    ] * 4
    assert {row.train_accuracy for row in store.read("models").collect()} == {1.0}
    assert store.read("classes").filter("stage = 'loaded'").first().n_rows == 151
    assert store.read("topics").count() == 100


def test_analyse_accepts_csv_with_custom_text_column(spark, tmp_path, caplog):
    texts = [post["tweet"] for post in builders.make_synthetic_posts(150)] + [
        "the tram"
    ]
    lines = [f"1.2K,{text}" for text in [*texts, "xyz zyx"]]
    header = "hits,body.text"
    (tmp_path / "a.csv").write_text(
        "\n".join([header, *lines, header, ",the good", "1,2,3"])
    )
    samples = [(0, "en", " ".join(texts)), (1, "xx", "xyz zyx")]
    tables_dir = builders.write(tmp_path / "tables", language_samples=samples)
    options = [
        f"--csv={tmp_path}/a.csv",
        f"--tables={tables_dir}",
        f"--output={tmp_path}/out",
    ]
    main(["analyse", "--text=body.text", "--trained-language", *options])

    store = Snapshots(spark, f"{tmp_path}/out")
    n_label1 = sum("good" not in text for text in texts)
    splits = sorted(store.read().collect())
    assert [row[:5] for row in splits] == [
        (s, 153, 152, 151, n_label1) for s in ("test", "train")
    ]
    assert sum(row.tp + row.fn for row in splits) == n_label1
    assert (splits[0].cv_auc, splits[0].auc) == (1.0, 1.0)
    assert "good=153, bad=2" in caplog.text and "with_hit=150, without=1" in caplog.text

    assert store.read("roc_curve").filter("fpr = 0 AND tpr = 1").count() == 1
    assert store.read("word_cloud").count() == 27
    assert store.read("top_texts").count() == 50
    assert store.read("topic_search").count() == sum(range(2, 11))


def test_init_accepts_any_csv_with_tweet_column(spark, tmp_path):
    (tmp_path / "posts.csv").write_text(
        "tweet,other\nthe tram tram,1\nthe bridge,2\nthe gap,"
    )
    main(
        [
            "init",
            f"--csv={tmp_path}/posts.csv",
            "--infer-schema",
            f"--output={tmp_path}/out",
        ]
    )
    word_cloud_df = JOBS["word_cloud_terms"](spark, f"{tmp_path}/out")
    assert sorted(word_cloud_df.collect()) == [
        (1, "tram", 2, 1.0),
        (2, "bridge", 1, 0.5),
    ]
    assert JOBS["labelled_corpus"](spark, f"{tmp_path}/out").count() == 2


def test_init_creates_collection_and_rejects_overwrite(spark, command):
    collection_dir = command("init", "csv output")
    assert JOBS["labelled_corpus"](spark, collection_dir).count() == 30
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command("init", "csv output")


def test_ingest_and_corpus_publish_snapshots(spark, planted, command):
    assert Snapshots(spark, command("ingest", "csv output")).read().count() == 30
    corpus_df = Snapshots(spark, command("corpus", "tables output")).read()
    assert corpus_df.count() == len(plain.corpus(planted))


def test_saved_model_is_reused_for_batch_and_streaming_scoring(spark, command):
    command("train", "tables model")
    scored_df = Snapshots(spark, command("score", "csv tables model output")).read()
    assert scored_df.filter("is_new AND prediction = label").count() == 30
    assert (
        not get_result_store(spark, command("watch-model", "posts model output"))
        .read()
        .isEmpty()
    )


def test_first_merge_bootstraps_from_collection(spark, planted, command):
    latest_df = LatestPosts(
        Tables(spark, planted), command("merge", "csv tables output")
    ).read()
    assert latest_df.filter("tweet_id >= 100").count() == 330


def test_refresh_idf_is_idempotent(spark, planted, command):
    command("refresh-idf", "csv tables output")
    stored_df = Snapshots(spark, command("refresh-idf", "csv tables output")).read()
    assert stored_df.first().n_docs == len(plain.read(planted, "tweets")) + 30


@pytest.mark.parametrize(
    "name, source", [("watch-exports", "csv"), ("watch-terms", "posts")]
)
def test_watch_commands_process_available_input(spark, command, name, source):
    assert (
        not get_result_store(spark, command(name, f"{source} output")).read().isEmpty()
    )
