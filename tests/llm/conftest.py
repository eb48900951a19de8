"""Shared corpus fixtures."""

import pytest

from tests.llm.corpora import EDGE_CASE_CORPUS, SCHEMAS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **EDGE_CASE_CORPUS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("null-corpus"), **dict.fromkeys(SCHEMAS, [(None,)] * 3)
    )
