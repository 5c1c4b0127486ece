"""Tests for exact deduplication."""

import pytest

from cratebook.llm.exact_dedup import exact_duplicates
from cratebook.llm.queries import exact_copies
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_matches_sql, sort_rows, prose


@pytest.mark.usefixtures("spread_out")
def test_matches_sql_with_edge_cases_and_large_duplicate_group(corpus):
    long_text = prose(1, 1500)
    texts = [
        "a  b",
        "a\tb",
        "a b",
        " a b",
        "a\xa0b",
        "A b",
        long_text,
        long_text,
        f"{long_text}!",
        long_text[:-1],
    ]
    hot_key_rows = [(doc_id, "the same everywhere") for doc_id in range(100, 1100)]
    tables = corpus(
        [*enumerate(texts), *hot_key_rows, (None, "a b"), *EDGE_CASE_DOCUMENTS]
    )
    assert_matches_sql(tables.run(exact_copies), tables.path, "exact_copies")


def test_handles_radix_digit_boundary_at_text_end_or_inside_character(corpus):
    docs_df = corpus(enumerate(["ab", "ab", "ab\0", "aé", "aè", "aé"])).docs
    result_df = exact_duplicates(docs_df, first_digit=2).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert sort_rows(result_df.collect()) == [
        (0, 0, 2, True),
        (1, 0, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 3, 2, False),
    ]
