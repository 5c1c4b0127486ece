"""Tests for language identification and its character-level Kneser-Ney models."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm.kneser_ney import ORDER, KneserNey, Spelling
from cratebook.llm.language_id import fit_language_identifier, identify_languages
from cratebook.llm.queries import languages
from cratebook.llm.ragged import code_points
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, SYLLABLES, prose


def extract_ngrams(text: str) -> list[str]:
    padded = [
        " " * (ORDER - 1) + word + " "
        for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    return [
        word[i : i + ORDER] for word in padded for i in range(len(word) - ORDER + 1)
    ]


def as_matrix(ngrams) -> np.ndarray:
    return code_points("".join(ngrams)).reshape(-1, ORDER)


def reference_probability(ngram: str, counts: Counter, alphabet_size: int) -> float:
    if not ngram:
        return 1 / alphabet_size
    backoff_prob = reference_probability(
        ngram[1:], Counter(seen[1:] for seen in counts), alphabet_size
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_extracts_character_ngrams_from_letters_only():
    texts = ["Él dijo: ¿qué-tal? él", "", "12 ?!", "a1b  straße\xa0zwei"]
    spelling = Spelling.of(pa.array(texts))
    ngrams_by_word = np.split(spelling.grams[spelling.codes], spelling.offsets[1:-1])
    for text, word_codes in zip(
        texts, np.split(spelling.words.codes, spelling.words.offsets[1:-1]), strict=True
    ):
        assert [
            "".join(map(chr, ngram))
            for code in word_codes
            for ngram in ngrams_by_word[code]
        ] == extract_ngrams(text)


@pytest.mark.parametrize("context", ["   ", " th", "ere", "qqe", "qqq"])
def test_probabilities_match_reference_and_sum_to_one(context):
    counts = Counter(extract_ngrams(prose(1, 150)))
    letters = [*{ngram[-1] for ngram in counts}, "q"]
    model = KneserNey.estimate(
        as_matrix(counts), np.array(list(counts.values())), len(letters)
    )
    ngrams = [context + letter for letter in letters]
    probs = model.chances(as_matrix(ngrams))
    assert probs == pytest.approx(
        [reference_probability(ngram, counts, len(letters)) for ngram in ngrams]
    )
    assert probs.sum() == pytest.approx(1)


def test_handles_known_languages_unknown_languages_and_non_alphabetic_text(corpus):
    lang_codes = list(SYLLABLES)
    documents = [
        (n, prose(n, 8 + n % 60, lang_codes[n % 3]), lang_codes[n % 3])
        for n in range(1500)
    ]
    unknown_lang_doc = (5000, "kirjoittaa yöllä pitkiä kirjeitä ystävilleen")
    rows = (
        corpus([*documents, unknown_lang_doc, *EDGE_CASE_DOCUMENTS])
        .run(languages)
        .collect()
    )
    assert len(rows) == len(documents) + 1 + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 for row in rows)
    rows_by_id = {row.doc_id: row for row in rows}
    held_out = [
        (rows_by_id[n], lang) for n, _, lang in documents if rows_by_id[n].held_out
    ]
    assert all(row.lang_pred == lang for row, lang in held_out)
    assert np.mean([row.rejected for row, _ in held_out]) < 0.1
    assert rows_by_id[5000].rejected and rows_by_id[5000].lang_pred in lang_codes
    assert {rows_by_id[n][2:4] for n in (9001, 9002, 9003, -7)} == {("und", 0)}
    assert rows_by_id[2**62].lang_pred == "en"


@pytest.mark.parametrize(
    ("names", "expected"), [(["b", "a"], ("a", 0.5)), ([None], ("und", 0))]
)
def test_handles_tied_scores_and_unlabelled_training_data(corpus, names, expected):
    docs_df = corpus([(n, "same words", lang) for n, lang in enumerate(names)]).docs
    assert {
        row[1:3]
        for row in identify_languages(
            docs_df, fit_language_identifier(docs_df)
        ).collect()
    } == {expected}


@pytest.mark.parametrize("pruned", [False, True])
def test_models_are_estimated_from_all_ngrams_before_pruning(corpus, pruned):
    texts = [prose(n, 40) for n in range(10)]
    counts = Counter(extract_ngrams(" ".join(texts)))
    letters = [*{ngram[-1] for ngram in counts}, "q"]
    num_lower_order = len({ngram[1:] for ngram in counts})
    assert num_lower_order < len(counts)
    docs_df = corpus([(n, text, "en") for n, text in enumerate(texts)]).docs
    model = fit_language_identifier(
        docs_df, model_grams=num_lower_order if pruned else len(counts)
    ).models["en"]
    assert model.alphabet == len(letters)
    for context in {ngram[:-1] for ngram in counts}:
        assert model.chances(
            as_matrix(context + c for c in letters)
        ).sum() == pytest.approx(1)
    # Contexts with an unseen letter back off to lower-order n-grams, which all survive pruning.
    contexts = ["qth", "qqe", "qqq"] + ["   ", " th", "ere"] * (not pruned)
    ngrams = [context + letter for context in contexts for letter in letters]
    expected = [reference_probability(ngram, counts, len(letters)) for ngram in ngrams]
    assert model.chances(as_matrix(ngrams)) == pytest.approx(expected)
