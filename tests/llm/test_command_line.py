"""Tests for running jobs and saving their output from the command line."""

from collections import Counter

import pytest

from corpuslens.llm import jobs
from corpuslens.llm.__main__ import main
from corpuslens.sources.snapshots import Snapshots


def test_writes_full_job_output(spark, odd_corpus, tmp_path):
    main(["secret_report", "--tables", odd_corpus, "--output", str(tmp_path)])
    output_df = Snapshots(spark, tmp_path).read()
    assert Counter(output_df.collect()) == Counter(
        jobs.secret_report(spark, odd_corpus).collect()
    )


def test_rejects_unknown_job(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["read_table", "--tables", str(tmp_path), "--output", str(tmp_path)])
    assert "invalid choice" in capsys.readouterr().err
