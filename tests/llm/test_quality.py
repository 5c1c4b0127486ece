"""Tests for co-trained quality scoring. The low-quality pages are deliberately garbled."""

from pyspark.sql.functions import avg, col

from cratebook.llm.documents import read_table
from cratebook.llm.quality import score_quality
from cratebook.llm.queries import quality_scores
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose


def read_quality_labels(tables):
    return tables.table("labels").select("doc_id", col("quality").alias("label"))


def test_content_view_learns_unlabeled_vocabulary_from_layout_view(corpus):
    def make_menu_text(seed: int, words: str) -> str:
        return " | ".join(words.upper().split() * (1 + seed % 3))

    good_docs = [(n, prose(n, 30 + n % 50), "en", "books") for n in range(300)]
    labeled_spam = [
        (n, make_menu_text(n, "buy now cheap deal"), "en", "ads")
        for n in range(300, 400)
    ]
    unlabeled_spam = [
        (n, prose(n, 30, "es").upper().replace(" ", "\t"), "en", "ads")
        for n in range(400, 500)
    ]
    labels = [(n, 0, int(n < 300)) for n in range(200, 400)]
    tables = corpus([*good_docs, *labeled_spam, *unlabeled_spam], labels=labels)

    def compute_mean_scores(exchanges: int):
        scores = score_quality(
            tables.docs, read_quality_labels(tables), exchanges=exchanges
        )
        return (
            scores.filter("doc_id >= 400")
            .agg(avg("content_score"), avg("score"))
            .first()
        )

    baseline = compute_mean_scores(0)
    co_trained = compute_mean_scores(2)
    assert max(co_trained) < 0.5 < baseline[0]


def test_scoring_handles_edge_case_documents_and_labels(corpus):
    documents = [
        (1, prose(1, 40), "en", "a", -5),
        (2, "!!! !!!", None, None, None),
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [
        (1, 0, 1),
        (1, 0, 0),
        (2, 0, 0),
        (9004, 0, 1),
        (9001, 0, None),
        (None, 0, 0),
        (55, 0, 1),
    ]
    tables = corpus(documents, labels=labels)
    rows = score_quality(
        tables.docs, read_quality_labels(tables), exchanges=1
    ).collect()
    assert len(rows) == len(documents) and all(
        0 <= score <= 1 for row in rows for score in row[1:]
    )
    assert len({round(row.score, 9) for row in rows if row.doc_id == 9004}) == 1


def test_score_defaults_to_half_without_labels(corpus):
    assert [
        row.score for row in corpus([(1, "text")]).run(quality_scores).collect()
    ] == [0.5]


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    scores = quality_scores(spark, large_dir).filter("held_out")
    labeled_scores = scores.join(read_table(spark, large_dir, "labels"), "doc_id")
    positive_rates = dict(labeled_scores.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.05
