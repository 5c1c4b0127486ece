"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cratebook.llm import jaccard_join
from cratebook.llm.jaccard_join import symmetric_difference_lower_bound, near_duplicates
from cratebook.llm.shingles import shingle_sets
from tests import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, edited, sort_rows, prose

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size", "kept")


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(documents: list, width: int, percent: int) -> list:
    doc_shingles = [shingles(text, width) for _, text in documents]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(doc_shingles), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]
    rows = []
    for component in brute_force.components(
        brute_force.build_graph([*zip(range(len(doc_shingles))), *edges])
    ):
        canonical = min(
            component, key=lambda i: (documents[i][0] is None, documents[i][0] or 0)
        )
        rows += [
            (
                documents[i][0],
                len(doc_shingles[i]),
                documents[canonical][0],
                len(component),
                i == canonical,
            )
            for i in component
        ]
    return sort_rows(rows)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 60)])
def test_matches_brute_force_on_clusters_chains_and_edge_cases(corpus, width, percent):
    rng = Random(1)
    texts = ["a b", "A  B", "a b c", "b a"]
    for cluster in range(20):
        text = f"a line that all share {prose(cluster, rng.choice([5, 20, 60, 300]))}"
        for step in range(6):
            texts.append(text := edited(text, rng.randint(0, 3), step))
    # A Jaccard similarity of 9/10 is exactly at the 90% threshold, and 8/9 is below it.
    texts += [
        " ".join(letters)
        for letters in ("abcdefghijkl", "abcdefghijk", "mnopqrstuvw", "mnopqrstuv")
    ]
    documents = [
        *zip(rng.sample(range(999), len(texts)), texts),
        (None, "a b"),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = near_duplicates(corpus(documents).docs, width=width, percent=percent)
    assert sort_rows(result_df.select(*COLUMNS).collect()) == brute_force_components(
        documents, width, percent
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(
    corpus, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verify

    def spy_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    documents = [(n, edited(prose(0, 150), 1 + n % 4, n)) for n in range(900)]
    documents += [(n, prose(1, 30)) for n in range(1000, 1400)]
    result_df = near_duplicates(corpus(documents).docs)
    assert sort_rows(result_df.select(*COLUMNS).collect()) == brute_force_components(
        documents, 5, 80
    )
    assert len(pair_counts) > 1 and sum(pair_counts) < 20 * len(documents)


@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=14), max_size=5),
    st.integers(1, 4),
)
def test_shingle_counts_match_reference(texts, width):
    actual = shingle_sets(pa.array(texts, pa.string()), width)
    expected = [shingles(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(set().union(*actual)) == len(set().union(*expected))


@given(st.sets(st.integers(0, 200)), st.sets(st.integers(0, 200)))
def test_suffix_filter_never_overestimates_symmetric_difference(left, right):
    bound = symmetric_difference_lower_bound(
        np.array(sorted(left), int), np.array(sorted(right), int)
    )
    assert abs(len(left) - len(right)) <= bound <= len(left ^ right)
