"""Test the queries against their reference SQL on sample data, and on an empty corpus."""

import inspect

import pytest

from cratebook.llm import queries
from tests.llm.corpora import assert_matches_sql

STATEMENTS = {
    queries.exact_copies: "exact_copies",
    queries.near_copies: "near_copies",
    queries.license_labels: "license_phrases",
    queries.benchmark_overlap: "exact_benchmark_overlap",
    queries.text_likelihoods: "unigram_likelihoods",
}
ALL_QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, STATEMENTS[query])


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_no_rows(corpus, query):
    assert corpus().run(query).collect() == []
