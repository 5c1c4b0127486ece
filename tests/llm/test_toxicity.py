"""Tests for toxicity scoring on held-out texts. The insults are made-up nonsense words."""

import zlib
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col

from cratebook.llm import toxicity
from cratebook.llm.documents import read_table
from cratebook.llm.queries import toxicity_scores
from cratebook.llm.toxicity import fit_toxicity
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose

INSULTS = ("grubwick", "Zorplug!", "(flimsnix)")


def insulting(seed: int, words: int) -> str:
    rng = Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_unseen_texts_are_scored_by_most_toxic_window(corpus):
    documents = [
        (n, (prose if n % 4 else insulting)(n, 10 + n % 90)) for n in range(400)
    ]
    # Flip the held-out labels so that any leakage into training shows in the predictions.
    labels = [(n, int((n % 4 == 0) != is_held_out(n))) for n in range(400)]
    labels += [(None, 1), (1, None), (4, 0), (777_777, 1)]
    long_toxic_docs = [
        (1000, f"{prose(1, 20_000)} GRUBWICK, zorplug"),
        (1004, f"flimsnix grubwick {prose(2, 9000)}"),
    ]
    rows = (
        corpus([*documents, *long_toxic_docs, *EDGE_CASE_DOCUMENTS], labels=labels)
        .run(toxicity_scores)
        .collect()
    )

    assert len(rows) == len(documents) + len(long_toxic_docs) + len(EDGE_CASE_DOCUMENTS)
    assert {row.doc_id for row in rows if row.predicted} == {
        *range(0, 400, 4),
        1000,
        1004,
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (row.doc_id is not None and is_held_out(row.doc_id))
        for row in rows
    )
    assert {row.score for row in rows if row.doc_id in (9001, 9002, 9003)} == {0}


def test_scores_are_zero_without_toxic_examples(corpus):
    tables = corpus([(1, "calm words"), (3, None)], labels=[(1, 0), (3, 1)])
    assert [row.score for row in tables.run(toxicity_scores).collect()] == [0, 0]


def test_training_is_independent_of_partitioning(corpus):
    tables = corpus(
        [(n, insulting(n, 9)) for n in range(40)],
        labels=[(n, n % 2) for n in range(40)],
    )
    labels = tables.table("labels").select("doc_id", col("toxic").alias("label"))
    baseline, repartitioned = (
        fit_toxicity(docs, labels, docs_per_label=9, bytes_per_label=500, steps=3)
        for docs in (tables.docs, tables.docs.repartition(5))
    )
    assert all(
        (baseline.weights[name] == repartitioned.weights[name]).all()
        for name in repartitioned.weights
    )


def test_training_does_not_run_on_driver(corpus, monkeypatch):
    texts = [(prose if n % 2 else insulting)(n, 9) for n in range(60)]
    tables = corpus(enumerate(texts), labels=[(n, 1 - n % 2) for n in range(60)])
    labels = tables.table("labels").select("doc_id", col("toxic").alias("label"))
    # This removes `train` on the driver only; tasks run in separate worker processes.
    monkeypatch.delattr(toxicity, "train")
    scores = fit_toxicity(tables.docs, labels, steps=60).scores(pa.array(texts))
    assert scores[::2].min() > toxicity.THRESHOLD > scores[1::2].max()
    assert not fit_toxicity(tables.docs, labels.filter("label > 1")).weights


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    scores = toxicity_scores(spark, large_dir).filter("held_out")
    labeled_scores = scores.join(read_table(spark, large_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_scores.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.03
