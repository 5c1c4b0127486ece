"""Tests for language model scoring: token coverage, exact word counts and generalization."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratebook.llm import subwords
from cratebook.llm.documents import in_fold
from cratebook.llm.lm_scoring import Windows, fit_language_model, score_texts
from cratebook.llm.queries import text_likelihoods
from cratebook.llm.ragged import Words, lengths_to_offsets
from cratebook.llm.subwords import vocabulary_file, word_encoder
from cratebook.llm.unigrams import END_TOKEN, Unigrams, _count_slices
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_matches_sql, prose

NUMBER_WORDS = "one two three four five six seven eight nine ten".split()


@given(st.lists(st.integers(0, 130), min_size=1, max_size=5))
def test_scores_each_token_and_eos_once_with_correct_context(lengths):
    offsets = lengths_to_offsets(np.array(lengths))
    tokens = np.arange(offsets[-1]) + 1
    windows = Windows(tokens, offsets, end=0)
    inputs, targets, score_mask = windows.batch(slice(None))
    for sequence_id, sequence in enumerate(np.split(tokens, offsets[1:-1])):
        mask = score_mask & (windows.sequences == sequence_id)[:, None]
        assert (inputs[mask].tolist(), targets[mask].tolist()) == (
            [0, *sequence],
            [*sequence, 0],
        )


@settings(deadline=None)
@given(
    st.lists(st.text("ab1'é国 \n\xa0 \x85\x1c", max_size=12), min_size=1, max_size=4)
)
def test_batch_encoding_matches_individual_encoding(texts):
    encoder = word_encoder(vocabulary_file("byte_bpe_50k.tiktoken"))
    ids, offsets = encoder.encode(Words.of(pa.array(texts)))
    expected = [
        encoder.encode(Words.of(pa.array([text])))[0].tolist() for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_full_word_cache_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_WORDS", 30)
    encoder = subwords.WordEncoder(vocabulary_file("byte_bpe_50k.tiktoken"))
    for seed in (1, 1, 2, 3, 1):
        text = f"{prose(seed, 20)} {'国' * 40} {prose(seed, 60)} {'国' * 40}".lower()
        ids, _ = encoder.encode(Words.of(pa.array([text])))
        assert ids.tolist() == encoder.encode_each(pa.array(text.split()))[0].tolist()


def test_encodes_special_token_strings_as_plain_text():
    encoder = word_encoder(vocabulary_file("byte_bpe_50k.tiktoken"))
    ids, _ = encoder.encode_each(pa.array(["<|unused|>", "<|endoftext|>"]))
    assert ids.max() < encoder.size
    assert encoder._merger.encoding.decode(ids.tolist()) == " <|unused|> <|endoftext|>"


@pytest.mark.parametrize("held_bytes", [1000, 1 << 20])
def test_task_emits_each_word_once_when_counts_fit_in_buffer(monkeypatch, held_bytes):
    monkeypatch.setattr("cratebook.llm.unigrams._HELD_BYTES", held_bytes, raising=False)
    texts = [prose(n % 3, 40).lower() for n in range(9)] + [""]
    totals, num_emitted = Counter(), 0
    for columns in _count_slices(pa.record_batch({"text": [text]}) for text in texts):
        for row in pa.table(columns).to_pylist():
            totals[row["token"]] += row["count"]
            num_emitted += 1
    assert totals == Counter(
        word for text in texts for word in [*text.split(), END_TOKEN]
    )
    assert (num_emitted == len(totals)) == (held_bytes > 1000)


def test_word_counts_and_scores_handle_edge_cases(corpus):
    tables = corpus([(n, prose(n, 30)) for n in range(60)] + EDGE_CASE_DOCUMENTS)
    scored_df = tables.run(text_likelihoods)
    assert_matches_sql(scored_df, tables.path, "unigram_likelihoods")
    assert all(-np.inf < row.score < 0 for row in scored_df.collect())


@pytest.mark.usefixtures("spread_out")
def test_model_learns_word_order_unlike_unigram_baseline(corpus):
    train_df = corpus(
        [(n, " ".join((NUMBER_WORDS * 9)[n % 10 :])) for n in range(300)]
    ).docs
    unigrams = Unigrams.of(train_df, common_words=7)
    model = fit_language_model(train_df, unigrams, one_passage_in=1)
    held_out = corpus(
        [
            (1, " ".join(NUMBER_WORDS * 30)),
            (2, " ".join(Random(1).sample(NUMBER_WORDS * 30, 300))),
        ]
    )
    in_order, shuffled = (
        score_texts(held_out.docs, model, unigrams).orderBy("doc_id").collect()
    )
    assert in_order.n_known == in_order.n_tokens == 301
    assert [in_order.base_score, shuffled.base_score] == pytest.approx(
        [-303.6] * 2, abs=0.1
    )
    assert shuffled.score < in_order.base_score < 5 * in_order.score


def test_untrained_model_predicts_uniform_subword_distribution(corpus):
    unigrams = Unigrams.of(corpus().docs)
    model = fit_language_model(corpus().docs, unigrams)
    (row,) = score_texts(corpus([(1, "one two")]).docs, model, unigrams).collect()
    assert (row.n_known, row.base_score) == (0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * np.log10(len(model.ranks)), rel=1e-4)


def test_text_likelihoods_fits_model_on_all_training_passages(corpus):
    tables = corpus([(n, prose(n, 150)) for n in range(30)])
    train_df = tables.docs.filter(~in_fold(1, 5))
    unigrams = Unigrams.of(train_df)
    model = fit_language_model(train_df, unigrams, one_passage_in=1)
    expected = (
        score_texts(tables.docs, model, unigrams).select("doc_id", "score").collect()
    )
    actual = tables.run(text_likelihoods).select("doc_id", "score").collect()
    assert dict(actual) == pytest.approx(dict(expected), rel=1e-4)


def test_ranks_subwords_by_frequency_across_all_words(corpus):
    texts = [prose(n, 40) for n in range(20)]
    docs_df = corpus(enumerate(texts)).docs
    model = fit_language_model(docs_df, Unigrams.of(docs_df, common_words=3), passes=0)
    encoder = word_encoder(model.vocabulary)
    ids, _ = encoder.encode(Words.of(pa.array(texts)))
    frequencies = np.append(np.bincount(ids, minlength=encoder.size), len(texts))
    assert np.array_equal(
        np.argsort(model.ranks), np.argsort(-frequencies, kind="stable")
    )
