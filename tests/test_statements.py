"""Tests that every job with an exact result matches its DuckDB reference query."""

import pytest

from corpuslens.catalog import JOBS
from corpuslens.statements import load_statements
from tests import plain

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("collection", ["medium", "odd", "empty"])
def test_job_matches_reference_query(spark, request, collection, name):
    collection_dir = request.getfixturevalue(collection)
    actual = JOBS[name](spark, collection_dir).toArrow()
    expected = plain.run_sql(STATEMENTS[name], collection_dir)

    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    plain.assert_same_rows(actual.to_pylist(), expected.to_pylist())
