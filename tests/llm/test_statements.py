"""Test that jobs expressible in SQL match their DuckDB reference queries."""

import duckdb
import pytest

from corpuslens.llm import jobs
from corpuslens.llm.statements import BEST_MATCHES_SQL, URL_VERDICTS_SQL
from tests import plain


@pytest.mark.parametrize(
    "job, table, sql",
    [
        pytest.param(
            jobs.best_matches, "embeddings", BEST_MATCHES_SQL, id="best_matches"
        ),
        pytest.param(jobs.url_verdicts, "pages", URL_VERDICTS_SQL, id="url_verdicts"),
    ],
)
def test_job_matches_reference_sql(spark, medium, job, table, sql):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium}/{table}.parquet").create_view(table)
    actual = job(spark, medium).toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.schema.types == expected.schema.types
    plain.assert_same_rows(actual.to_pylist(), expected.to_pylist())
