"""Tests for reading CSV exports. All malformed data is synthetic."""

import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from corpuslens.catalog import JOBS
from corpuslens.plans import ingest, study
from corpuslens.sources import csv_records, csv_syntax, exports, large_files
from corpuslens.sources.word_lists import WordLists
from tests import builders, plain


def make_random_contents(count, length):
    rng = random.Random(length)
    alphabet = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é𝐧",
        " ",
        "\\",
    ]
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(length))) for _ in range(count)
    ]


def write_files(csv_dir, contents):
    csv_dir.mkdir(exist_ok=True)
    for file_id, content in enumerate(contents):
        (csv_dir / f"{file_id}.csv").write_bytes(content.encode())
    return str(csv_dir)


def collect_records(chunks_df):
    file_id_col = F.regexp_extract(
        F.col("file_id").cast("string"), r"(\d+)(\.csv)?$", 1
    ).cast("int")
    records_df = csv_records.split_records(chunks_df).select(
        file_id_col, "is_header", csv_syntax.extract_fields("record")
    )
    return Counter(
        (file_id, is_header, tuple(fields))
        for file_id, is_header, fields in records_df.collect()
    )


def expected_records(contents):
    return Counter(
        (file_id, index == 0, tuple(fields))
        for file_id, content in enumerate(contents)
        for index, fields in enumerate(
            plain.csv_records(content.removeprefix("\ufeff"))
        )
    )


@pytest.fixture
def tiny_pieces(spark, monkeypatch):
    """Treat files over 100 bytes as large, and read them in small input splits and chunks."""
    monkeypatch.setattr(exports, "MAX_WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(large_files, "LINES_PER_PIECE", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_parsing_matches_reference_parser_on_random_input(spark, tmp_path):
    contents = make_random_contents(3000, 25)
    archive = builders.make_exports(*contents)
    path = builders.write_table(tmp_path / "archive.parquet", "tweet_exports", archive)
    assert collect_records(exports.read_exports(spark, path)) == expected_records(
        contents
    )


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("max_broadcast", [0, 100_000])
def test_large_files_are_split_at_record_boundaries(
    spark, tmp_path, monkeypatch, max_broadcast
):
    monkeypatch.setattr(large_files, "MAX_BROADCAST_CHUNKS", max_broadcast)
    contents = [
        *make_random_contents(30, 900),
        "\ufeff" + "a,b\n" * 40 + '"open',
        "\ufeff" + "a,b\n" * 40 + '"open\n',
        "\n\r\n" * 40 + "late,header\n1,2\r",
        "h\n" + '"two\nlines"\n' * 100,
        'h\n"' + "never closed\n" * 100,
    ]
    chunks_df = exports.read_exports(spark, write_files(tmp_path, contents))
    assert collect_records(chunks_df) == expected_records(contents)

    multiline_chunks_df = chunks_df.filter(F.col("file_id").endswith("/33.csv"))
    assert multiline_chunks_df.agg(F.max(F.length("content"))).first()[0] < 40


@pytest.mark.usefixtures("tiny_pieces")
def test_invalid_utf8_byte_is_replaced_without_corrupting_other_data(spark, tmp_path):
    content = b"h\ncaf\xe9\n" + b'"two\nlines"\n' * 30
    (tmp_path / "0.csv").write_bytes(content)
    expected = expected_records([content.decode(errors="replace")])
    assert collect_records(exports.read_exports(spark, str(tmp_path))) == expected


def test_very_long_fields_do_not_cause_stack_overflow(spark, tmp_path):
    text = 'a "" , \r \n' * 100_000
    long_field = builders.as_csv([builders.make_post(1, text)])
    many_fields = "h\n" + "," * 100_000
    csv_dir = write_files(tmp_path, [long_field, many_fields])
    assert [row.tweet for row in csv_records.read_csv(spark, csv_dir).collect()] == [
        text
    ]


@pytest.mark.parametrize(
    "data_type, good, bad",
    [
        ("int", {"+7": 7, "-007": -7}, ["2147483648", "1.0", " 1", "1\n", "1e3", "١"]),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1.2K", "-"]),
        (
            "double",
            {"1.": 1.0, "-.5E+1": -5.0, "3": 3.0},
            ["1d", "inf", "nan", ".", "0x1p3", "1e"],
        ),
        (
            "timestamp",
            {
                "2024-02-29 23:59:59": datetime(
                    2024, 2, 29, 23, 59, 59, tzinfo=timezone.utc
                )
            },
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 00:00:60",
                "2024-01-01",
            ],
        ),
    ],
)
def test_parse_value_enforces_strict_formats(spark, data_type, good, bad):
    df = spark.createDataFrame([(text,) for text in [*good, *bad]], "text string")
    parsed_rows = plain.rows(
        df.withColumn("value", csv_syntax.parse_value("text", data_type))
    )
    assert {row["text"]: row["value"] for row in parsed_rows} == good | dict.fromkeys(
        bad
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_posts_round_trip_through_csv(spark, tmp_path, line_end):
    posts = [post for post in builders.make_edge_case_posts() if post["tweet"] != ""]
    csv_dir = write_files(tmp_path, [builders.as_csv(posts, line_end)])
    plain.assert_same_rows(plain.rows(csv_records.read_csv(spark, csv_dir)), posts)


def test_csv_directory_and_parquet_archive_give_same_results(spark, tmp_path, medium):
    contents = [export["content"] for export in plain.read(medium, "tweet_exports")]
    csv_dir = write_files(tmp_path / "with space", contents)
    store = ingest.ingest_exports(spark, csv_dir, str(tmp_path / "out"))

    for actual_df, job_name in [
        (store.read(), "csv_ingest"),
        (store.read(ingest.QUARANTINE), "csv_quarantine"),
        (ingest.audit_exports(spark, csv_dir), "csv_file_audit"),
        (
            csv_records.infer_columns(exports.read_exports(spark, csv_dir)),
            "csv_schema_inference",
        ),
    ]:
        expected_df = JOBS[job_name](spark, medium).drop("file_id")
        plain.assert_same_rows(
            plain.rows(actual_df.drop("file_id")), plain.rows(expected_df)
        )


def test_quarantine_includes_raw_record_and_rejection_reason(spark, odd):
    invalid_rows = JOBS["csv_quarantine"](spark, odd).collect()
    assert Counter((row.reason, row.bad_column) for row in invalid_rows) == {
        ("wrong_width", None): 4,
        ("bad_value", "tweet_id"): 3,
        ("bad_value", "created_at"): 1,
        ("bad_value", "lat"): 1,
    }
    truncated_record = '41,2024-04-09 10:00:00,"cut off,\nin the middle'
    assert {" ", "1,2,3", truncated_record} <= {row.record for row in invalid_rows}


def test_schema_inference_selects_narrowest_types(spark, tmp_path):
    header = "id,big,n,at,body.text,,never\n"
    body = (
        '1,1,3,2024-01-01 00:00:00,"one\ntwo",x,\n2,3000000000,NaN,,7,y,\ntoo,short\n'
    )
    df = csv_records.read_csv(
        spark, write_files(tmp_path, [header + body + header]), None
    )
    assert df.dtypes == [
        ("id", "int"),
        ("big", "bigint"),
        ("n", "double"),
        ("at", "timestamp"),
        ("body.text", "string"),
        ("column_6", "string"),
        ("never", "string"),
    ]
    assert sorted(row["body.text"] for row in df.collect()) == ["7", "one\ntwo"]


def test_schema_inference_suffixes_duplicate_columns_and_requires_header(
    spark, tmp_path
):
    df = csv_records.read_csv(spark, write_files(tmp_path / "a", ["n,N\n1,x"]), None)
    assert plain.rows(df) == [{"n": 1, "N_2": "x"}]
    with pytest.raises(ValueError, match="header"):
        csv_records.read_csv(spark, write_files(tmp_path / "b", ["\n"]), None)


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("n_files, n_records", [(100, 3), (1, 5000)])
def test_records_are_not_shuffled_when_there_are_enough_splits(
    spark, tmp_path, n_files, n_records
):
    csv_dir = write_files(tmp_path, ["h\n" + '"two\nlines"\n' * n_records] * n_files)
    parsed_df = csv_records.parse_exports(spark, csv_dir, "h string")
    assert " Exchange " not in parsed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        csv_records.select_valid_rows(parsed_df).collect()
        == [("two\nlines",)] * n_files * n_records
    )


@pytest.mark.usefixtures("tiny_pieces")
def test_unclosed_quote_is_quarantined_in_fragments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 200)
    unclosed_field = '"' + "never closed\n" * 300
    parsed_df = csv_records.parse_exports(
        spark, write_files(tmp_path, ["h\nok\n" + unclosed_field]), "h string"
    )
    assert csv_records.select_valid_rows(parsed_df).collect() == [("ok",)]
    invalid_rows = csv_records.select_invalid_records(parsed_df).collect()
    assert {row.reason for row in invalid_rows} == {"too_long"}
    assert sum(len(row.record) for row in invalid_rows) == len(unclosed_field)
    assert max(len(row.record) for row in invalid_rows) < 50


@pytest.mark.parametrize("job", ["read", "report"])
def test_swapped_columns_and_rejected_records_are_logged(spark, tmp_path, caplog, job):
    def capture_job_logs(dir_name, contents):
        csv_dir = write_files(tmp_path / dir_name, contents)
        caplog.clear()
        with caplog.at_level("INFO", "corpuslens"):
            if job == "read":
                csv_records.read_csv(spark, csv_dir)
            else:
                study.report_sentiment(csv_dir, WordLists(spark))
        return caplog.text

    export = builders.as_csv([builders.make_post(1, "the good")])
    swapped = export.replace(
        "tweet,likes,retweet_count,source", "source,likes,retweet_count,tweet"
    )
    logs = capture_job_logs("swapped", [export + "1,2\n", swapped])
    assert "good=2, bad=1, wrong_width=1" in logs
    assert (
        "swapped/1.csv" in logs and "0.csv" not in logs and "--infer-schema" not in logs
    )

    logs = capture_job_logs("other", ["tweet,other\nthe good,1\n"])
    assert "good=0, bad=1" in logs and "--infer-schema" in logs
