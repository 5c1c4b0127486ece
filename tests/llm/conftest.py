"""Factory fixture for test corpus directories."""

import pytest

from tests.llm.corpora import Corpus


@pytest.fixture
def corpus(spark, tmp_path_factory):
    return lambda documents=(), **kwargs: Corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents=documents, **kwargs
    )
