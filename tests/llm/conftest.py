"""Dataset fixtures for the training-data job tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpus.write(
        tmp_path_factory.mktemp("odd_corpus"), **corpus.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpus.write(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["medium", "odd_corpus", "empty_corpus"])
def folder(request):
    return request.getfixturevalue(request.param)
