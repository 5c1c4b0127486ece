"""Tests that BM25 neighbour search matches exhaustive search at a fraction of the cost."""

import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm import bm25
from cratebook.llm.ragged import find
from tests.llm.corpora import prose


def test_search_prunes_most_blocks_without_losing_hits(monkeypatch):
    texts = pa.array([prose(n % 580, 3 + n % 580 % 90) for n in range(599)] + [""])
    row_ids = np.arange(len(texts))
    postings = bm25.Postings(texts)
    avg_length = postings.lengths.mean()
    queries = postings.queries(postings.holders, len(texts), avg_length, 32)
    scores = bm25.Search(
        postings, queries, find(postings.terms, queries.terms), avg_length
    ).scores(row_ids, 32)
    np.fill_diagonal(scores, 0)

    scored_counts = Counter()
    original_scores = bm25.Search.scores

    def spy_scores(
        search: bm25.Search, seeds: np.ndarray, query_terms: int
    ) -> np.ndarray:
        scored_counts["seeds"] += len(seeds)
        return original_scores(search, seeds, query_terms)

    monkeypatch.setattr(bm25.Search, "scores", spy_scores)
    blocks = [
        pickle.dumps((ids, bm25.Postings(texts.take(ids))))
        for ids in np.split(row_ids, 150)
    ]
    query_payloads = [pickle.dumps((row_ids, queries))] + [None] * (len(blocks) - 1)
    batch = pa.RecordBatch.from_pydict(
        {"index": blocks[::-1], "asking": query_payloads}
    )
    (hits,) = bm25._search(iter([batch]), avg_length, 32)
    assert hits["row"].tolist() == np.flatnonzero(scores.any(axis=1)).tolist()
    assert hits["neighbour"].tolist() == scores.argmax(axis=1)[hits["row"]].tolist()
    assert scored_counts["seeds"] < len(texts) * len(blocks) / 10


@pytest.mark.parametrize("copies", [3, 60])
def test_scores_full_blocks_only_for_queries_with_many_ties(monkeypatch, copies):
    texts = [prose(n, 40 + n % 50) for n in range(300 - copies)] + [
        prose(999, 50)
    ] * copies
    texts = pa.array(np.random.default_rng(0).permutation(texts))
    row_ids = np.arange(len(texts))
    postings = bm25.Postings(texts)
    avg_length = postings.lengths.mean()
    queries = postings.queries(postings.holders, len(texts), avg_length, 32)
    scores = bm25.Search(
        postings, queries, find(postings.terms, queries.terms), avg_length
    ).scores(row_ids, 32)
    np.fill_diagonal(scores, 0)

    scored_seeds = []
    original_scores = bm25.Search.scores

    def spy_scores(
        search: bm25.Search, seeds: np.ndarray, query_terms: int
    ) -> np.ndarray:
        scored_seeds.extend(seeds)
        return original_scores(search, seeds, query_terms)

    monkeypatch.setattr(bm25.Search, "scores", spy_scores)
    monkeypatch.setattr(bm25, "_SEGMENT_BLOCKS", 2)
    blocks = [
        pickle.dumps((ids, bm25.Postings(texts.take(ids))))
        for ids in np.split(row_ids, 4)
    ]
    query_payloads = [pickle.dumps((row_ids, queries)), None, None, None]
    batch = pa.RecordBatch.from_pydict(
        {"index": blocks[::-1], "asking": query_payloads}
    )
    (hits,) = bm25._search(iter([batch]), avg_length, 32)
    assert hits["neighbour"].tolist() == scores.argmax(axis=1).tolist()
    assert hits["score"].tolist() == scores.max(axis=1).tolist()
    assert bool(scored_seeds) == (copies == 60) and len(scored_seeds) <= copies * len(
        blocks
    )


def test_rare_term_queries_compute_bounds_only_for_matching_documents(monkeypatch):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(f"w{n}" for n in rng.integers(3000, size=n % 20)) for n in range(900)
    ]
    texts = [text + " the" * (n % 10 == 1) for n, text in enumerate(texts)]
    texts = pa.array([*texts, *texts[2:10], f"{texts[5]} " * 300, "alone"])
    row_ids = np.arange(len(texts))
    postings = bm25.Postings(texts)
    avg_length = postings.lengths.mean()
    queries = postings.queries(postings.holders, len(texts), avg_length, 32)
    scores = bm25.Search(
        postings, queries, find(postings.terms, queries.terms), avg_length
    ).scores(row_ids, 32)
    np.fill_diagonal(scores, 0)

    dense_query_counts = []
    original_totals = bm25._ScoreUpperBounds.totals

    def spy_totals(
        bounds: bm25._ScoreUpperBounds, codes: np.ndarray, offsets: np.ndarray
    ):
        dense_query_counts.append(len(offsets) - 1)
        return original_totals(bounds, codes, offsets)

    monkeypatch.setattr(bm25._ScoreUpperBounds, "totals", spy_totals)
    monkeypatch.setattr(bm25, "_SEGMENT_BLOCKS", 5)
    blocks = [
        pickle.dumps((ids, bm25.Postings(texts.take(ids))))
        for ids in np.split(row_ids, 10)
    ]
    query_payloads = [pickle.dumps((row_ids, queries))] + [None] * (len(blocks) - 1)
    batch = pa.RecordBatch.from_pydict(
        {"index": blocks[::-1], "asking": query_payloads}
    )
    (hits,) = bm25._search(iter([batch]), avg_length, 32)
    assert hits["row"].tolist() == np.flatnonzero(scores.any(axis=1)).tolist()
    assert hits["neighbour"].tolist() == scores.argmax(axis=1)[hits["row"]].tolist()
    assert hits["score"].tolist() == scores.max(axis=1)[hits["row"]].tolist()
    assert dense_query_counts == [90, 90]


def test_selects_top_query_terms_in_exact_weight_order():
    rng = np.random.default_rng(0)
    doc_ids = rng.choice([0, 1, 3, 4], 300, p=[0.6, 0.01, 0.09, 0.3])
    # Include exact ties and differences too small to represent in float32.
    weights = rng.integers(1, 9, 300) + rng.integers(0, 3, 300) * 1e-12
    expected = [
        sorted(np.flatnonzero(doc_ids == n), key=lambda i: -weights[i])[:8]
        for n in range(6)
    ]
    top_indices, counts = bm25._top_weights_per_doc(doc_ids, weights, 6, 8)
    assert [
        part.tolist() for part in np.split(top_indices, np.cumsum(counts)[:-1])
    ] == expected


def test_batches_term_counts_and_avoids_hash_partitioning(corpus, monkeypatch, capsys):
    monkeypatch.setattr(bm25, "_BAND_ENTRIES", 2000, raising=False)
    original_map_partitions = bm25.map_partitions
    row_counts = []

    def spy_map_partitions(df, compute, schema):
        if "neighbour" in schema:
            df.explain()
        row_counts.append(
            (result_df := original_map_partitions(df, compute, schema)).count()
        )
        return result_df

    monkeypatch.setattr(bm25, "map_partitions", spy_map_partitions)
    texts = [prose(n, 200) if n % 3 else "" for n in range(90)]
    texts_df = corpus(enumerate(texts)).docs.selectExpr("doc_id AS row", "text")
    neighbours = bm25.best_neighbours(texts_df, 32, 20_000).orderBy("row").toArrow()

    postings = bm25.Postings(pa.array(texts))
    queries = postings.queries(
        postings.holders, len(texts), postings.lengths.mean(), 32
    )
    assert neighbours.select(["terms", "rarities"]).to_pydict() == queries.packed()
    assert max(row_counts) < 1000 < len(postings.terms)
    assert "CartesianProduct" in (plan := capsys.readouterr().out)
    assert "hashpartitioning" not in plan
