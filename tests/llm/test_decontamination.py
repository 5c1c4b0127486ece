"""Tests for benchmark decontamination against a brute-force scan."""

from random import Random

import pytest

from cratebook.llm.decontamination import contamination, find_matches, build_postings
from cratebook.llm.queries import benchmark_overlap
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_matches_sql, prose

BENCHMARK_ITEM = "One two three four five six seven eight nine ten eleven twelve"


def span(words: list[str], phrase: list[str]) -> int | None:
    end = 0
    for word in phrase:
        if word not in words[end:]:
            return None
        end = words.index(word, end) + 1
    return end


@pytest.mark.usefixtures("spread_out")
def test_full_partial_and_short_overlaps_match_sql_with_edge_cases(corpus):
    words = BENCHMARK_ITEM.split()
    texts = [
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        f"{prose(1, 70)} {' '.join(words[2:])}",
        " ".join(words[:9]),
        " ".join(words[3:]),
        f"{BENCHMARK_ITEM} {BENCHMARK_ITEM} Éa b",
        "la " * 300,
        "éa b",
    ]
    long_passage = " ".join(EDGE_CASE_DOCUMENTS[-1][1].split()[-15:])
    items = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, "Éa, B"),
        (3, "la " * 11),
        (4, long_passage),
    ]
    items += [(5, None), (6, "?!"), (None, "the same row")]
    tables = corpus([*enumerate(texts), *EDGE_CASE_DOCUMENTS], benchmark=items)
    assert_matches_sql(
        tables.run(benchmark_overlap), tables.path, "exact_benchmark_overlap"
    )


@pytest.mark.parametrize("probes", [1, 3])
def test_finds_all_phrase_matches_within_slop(corpus, probes):
    rng, window, slop = Random(2), 4, 2
    texts = [rng.choices("abcde", [8, 4, 2, 1, 1], k=150) for _ in range(12)]
    items = [rng.choices("abcde", k=size) for size in (1, 3, 4, 7)]
    expected = {
        (doc_id, item_id, start, length, length - len(phrase))
        for item_id, item_words in enumerate(items)
        for phrase in (
            item_words[i : i + window]
            for i in range(max(len(item_words) - window + 1, 1))
        )
        for doc_id, words in enumerate(texts)
        for start, word in enumerate(words)
        if word == phrase[0]
        and (length := span(words[start : start + len(phrase) + slop], phrase))
    }
    tables = corpus(
        enumerate(map(" ".join, texts)), benchmark=enumerate(map(" ".join, items))
    )
    docs_df = tables.docs
    benchmark_df = tables.table("benchmark")
    result_df = find_matches(
        docs_df,
        build_postings(docs_df),
        benchmark_df,
        window=window,
        slop=slop,
        probes=probes,
    )
    matches_df = result_df.select(
        "row_key.doc_id", "item_id", "start", "length", "gaps"
    )
    assert set(matches_df.collect()) == expected


def test_passage_with_gaps_is_near_match_but_not_contaminated(corpus):
    tables = corpus(
        [(1, BENCHMARK_ITEM.replace("six", "six and a"))],
        benchmark=[(7, BENCHMARK_ITEM)],
    )
    (row,) = contamination(tables.docs, tables.table("benchmark")).collect()
    assert (row.contaminated, row["items"], row.near_items) == (False, [], [7])


def test_empty_benchmark_produces_no_matches(corpus):
    (row,) = corpus([(1, BENCHMARK_ITEM)]).run(benchmark_overlap).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (12, 0, False)


def test_long_text_matching_at_every_position_fits_in_memory(corpus):
    # Synthetic repetitive text. Copying it for each match would take over 40 GB.
    tables = corpus([(1, "la " * 30_000)], benchmark=[(7, "la " * 10)])
    (row,) = contamination(tables.docs, tables.table("benchmark")).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (30_000, 30_000, [7])
