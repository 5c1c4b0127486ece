"""Tests for sequence packing: token ID round trips, full sequences and similarity grouping."""

import math
import pickle
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cratebook.llm import bm25, packing
from cratebook.llm.packing import ShardIndex, group_by_neighbours, pack_documents
from cratebook.llm.queries import packed_sequences
from cratebook.llm.ragged import Words
from cratebook.llm.subwords import text_encoder, vocabulary_file
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SYLLABLES, prose

PIECES = [*"ab1.é€国' \n\t\xa0\x85\x1c 　<", "  ", " the", "'s", "<|endoftext|>"]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))


def ids_of(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = text_encoder(vocabulary_file("byte_bpe_50k.json"))
    ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenized_chunks_yield_same_words_as_full_text(texts):
    texts = pa.array([*texts, *map(str.upper, texts)])
    actual = (
        text_encoder(vocabulary_file("byte_bpe_50k.json"))
        .cut_before_spaces(texts)
        .split()
    )
    expected = Words.of(texts)
    assert (
        actual.distinct.take(actual.codes).tolist()
        == expected.distinct.take(expected.codes).tolist()
    )
    assert actual.offsets.tolist() == expected.offsets.tolist()
    assert (
        ShardIndex(actual).scores(0, 5).tolist()
        == ShardIndex(texts).scores(0, 5).tolist()
    )


@pytest.mark.usefixtures("spread_out")
def test_packs_each_token_exactly_once_and_fills_sequences(corpus):
    documents = [(n, prose(n, n * 7 % 300)) for n in range(200)] + EDGE_CASE_DOCUMENTS
    segments = pack_documents(
        corpus(documents).docs, window=256, shard_bytes=5000
    ).collect()
    assert Counter(
        (segment.doc_id, segment.doc_tokens, segment.start + position, token)
        for segment in segments
        for position, token in enumerate(np.frombuffer(segment.ids, "<u4").tolist())
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in ((doc_id, [*ids_of(text), 0]) for doc_id, text in documents)
        for position, token in enumerate(ids)
    )

    sequences, sizes = defaultdict(list), []
    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        *offsets, size = accumulate((segment.length for segment in sequence), initial=0)
        assert [segment.offset for segment in sequence] == offsets
        sizes.append(size)
    assert max(sizes) == 256 and sum(size < 256 for size in sizes) <= 8


def test_packs_documents_with_shared_vocabulary_together(corpus):
    languages = list(SYLLABLES)
    documents = [(n, prose(n, 60, languages[n % 3])) for n in range(300)]
    langs_by_sequence = defaultdict(set)
    for segment in corpus(documents).run(packed_sequences).collect():
        ids = [*ids_of(documents[segment.doc_id][1]), 0][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        langs_by_sequence[segment.sequence_id].add(segment.doc_id % 3)
    assert np.mean([len(langs) == 1 for langs in langs_by_sequence.values()]) > 0.9


def test_shard_index_scores_match_bm25_formula():
    texts = [prose(n, 5 + 9 * n).split() for n in range(12)]
    avg_length = np.mean(list(map(len, texts)))
    doc_freqs = Counter(word for words in texts for word in set(words))

    def score_term(word: str, words: list[str]) -> float:
        idf = math.log1p((len(texts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5))
        tf = words.count(word)
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(words) / avg_length))

    expected = [
        sum(score_term(word, words) for word in set(texts[-1])) for words in texts[:-1]
    ]
    index = ShardIndex(pa.array(map(" ".join, texts)))
    assert index.scores(len(texts) - 1, 1000)[:-1] == pytest.approx(expected)


def test_packs_nearest_neighbours_together_across_shards(corpus):
    # Documents n and n + 40 share one rare word. Each is 32 tokens long, including the end token.
    documents = [(n, "the and of to in a " * 5 + str(10 + n % 40)) for n in range(80)]
    assert {len(ids_of(text)) for _, text in documents} == {31}
    sequences = defaultdict(list)
    for segment in pack_documents(
        corpus(documents).docs, window=64, shard_bytes=500
    ).collect():
        sequences[segment.sequence_id].append(segment.doc_id)
    assert sorted(map(sorted, sequences.values())) == [[n, n + 40] for n in range(40)]


def test_neighbours_match_exhaustive_search(corpus, monkeypatch):
    monkeypatch.setattr(bm25, "_QUERIES_PER_TASK", 40)
    texts = [prose(n, 20 + n).split() for n in range(70)]
    avg_length = np.mean(list(map(len, texts)))
    doc_freqs = Counter(word for words in texts for word in set(words))

    def score_pair(query_id: int, doc_id: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[doc_id]) / avg_length)
        return sum(
            math.log((len(texts) + 1) / (doc_freqs[word] + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for word, tf in Counter(texts[doc_id]).items()
            if word in texts[query_id]
        )

    rows = group_by_neighbours(
        corpus(enumerate(map(" ".join, texts))).docs, 1000, 1000
    ).collect()
    doc_id_by_row = {row.row: row.doc_id for row in rows}
    assert len(rows) == len(texts)
    for row in rows:
        best_score = max(
            score_pair(row.doc_id, n) for n in range(len(texts)) if n != row.doc_id
        )
        assert score_pair(row.doc_id, doc_id_by_row[row.neighbour]) == pytest.approx(
            best_score
        )


def test_computes_connected_components_from_hub_edges_only(corpus, monkeypatch):
    original_component_roots = packing.component_roots
    edge_sources = []

    def spy_component_roots(edges_df):
        edge_sources.extend(edge.source for edge in edges_df.dropna().collect())
        return original_component_roots(edges_df)

    monkeypatch.setattr(packing, "component_roots", spy_component_roots)
    texts = [prose(min(n, 50), 20 + min(n, 50)) for n in range(70)] + ["", None]
    rows = group_by_neighbours(corpus(enumerate(texts)).docs, 32, 2000).collect()
    hub_ids = {row.neighbour for row in rows} - {None}
    assert sorted(edge_sources) == sorted(hub_ids)

    edges = {
        row.row: row.row if row.neighbour is None else row.neighbour for row in rows
    }
    hubs = {
        node: node if node in hub_ids else neighbour
        for node, neighbour in edges.items()
    }
    roots = {node: node for node in edges}
    for node, neighbour in [*edges.items()] * len(edges):
        roots[node] = roots[neighbour] = min(roots[node], roots[neighbour])

    def exceeds_shard_size(group_keys: dict[int, int], node: int) -> bool:
        return (
            sum(
                len(row.text.encode()) + 1
                for row in rows
                if group_keys[row.row] == group_keys[node]
            )
            > 2000
        )

    assert {row.row: (row.root, row.hub, row.part) for row in rows} == {
        node: (
            roots[node],
            hubs[node] * exceeds_shard_size(roots, node),
            node * exceeds_shard_size(hubs, node),
        )
        for node in edges
    }
    assert len(rows) == len(texts) and any(row.part for row in rows)


def test_search_row_size_does_not_grow_with_corpus(corpus, monkeypatch):
    monkeypatch.setattr(bm25, "_QUERIES_PER_TASK", 512)
    original_map_partitions = bm25.map_partitions
    row_sizes = []

    def spy_map_partitions(df, compute, schema):
        if "neighbour" in schema:
            row_sizes.extend(len(pickle.dumps(row)) for row in df.collect())
        return original_map_partitions(df, compute, schema)

    monkeypatch.setattr(bm25, "map_partitions", spy_map_partitions)
    texts_df = corpus([(n, prose(n, 60)) for n in range(500)]).docs.selectExpr(
        "doc_id AS row", "text"
    )
    assert bm25.best_neighbours(texts_df, 32, 4000).dropna().count() == 500
    assert max(row_sizes) < 20_000
