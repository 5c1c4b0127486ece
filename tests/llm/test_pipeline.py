"""End-to-end pipeline tests on a corpus seeded with documents for each stage to remove."""

from pyspark.sql.functions import lit

import corpus_pipeline
from cratebook.llm.documents import DOCUMENT_COLUMNS
from cratebook.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    edited,
    sort_rows,
    prose,
)
from tests.llm.test_toxicity import insulting


def test_each_stage_removes_only_expected_documents(spark, corpus):
    clean_rows = [(n, prose(n, 120)) for n in range(100)]
    benchmark_text = prose(500, 14, "de")
    removed_by_stage = {
        "toxicity": [(n, insulting(n, 60)) for n in range(100, 140)],
        # Among the edge cases, the first empty-text row and one of the duplicate pair are kept.
        "exact_dedup": [
            (200, clean_rows[1][1].replace(" ", "\n ")),
            *(EDGE_CASE_DOCUMENTS[n] for n in (1, 3, 8)),
        ],
        "ngram_jaccard_join": [
            (201, edited(clean_rows[2][1], 1)),
            (None, clean_rows[3][1].upper()),
        ],
        "decontamination": [(5, f"{prose(300, 50)} {benchmark_text}")],
    }
    edge_case_rows = [
        row for index, row in enumerate(EDGE_CASE_DOCUMENTS) if index not in (1, 3, 8)
    ]
    remaining = [
        *clean_rows,
        *edge_case_rows,
        *(row for rows in removed_by_stage.values() for row in rows),
    ]
    tables = corpus(
        remaining,
        labels=[(n, int(n >= 100)) for n in range(10, 135)],
        benchmark=[(1, benchmark_text)],
    )

    docs = tables.docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables.path))
        for row in removed_by_stage[name]:
            remaining.remove(row)
        assert docs.columns == list(DOCUMENT_COLUMNS)
        assert sort_rows(docs.select("doc_id", "text").collect()) == sort_rows(
            remaining
        ), name
        docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
    first_chunks = corpus_pipeline.pack(spark, docs, tables.path).filter("start = 0")
    assert sort_rows(first_chunks.select("doc_id").collect()) == sort_rows(
        row[:1] for row in remaining
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert corpus().run(corpus_pipeline.run).collect() == []
