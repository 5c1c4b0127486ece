"""Tests for license scanning against a brute-force comparison of all blocks and templates."""

from itertools import pairwise
from random import Random

import pytest

from cratebook.llm.licenses import scan_licenses
from cratebook.llm.queries import license_labels
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, assert_matches_sql, prose


def test_detects_license_notices_and_phrases_with_edge_cases(corpus):
    expected_labels = {
        "CC BY-SA 4.0, cc by. ALL rights\nreserved": "cc-by,cc-by-sa,reserved",
        f"{prose(1, 5000)} # Licensed under the Apache\n# License, Version 2.0": "apache-2.0",
        "Permission is hereby granted, free of charge, to any human obtaining a copy": "mit",
        "the General Public License": "gpl",
        "reserved for all: rights of the general public under a license from MIT": "",
    }
    duplicate_and_null_id_rows = [
        (20, "cc by"),
        (20, "cc by"),
        (20, "by cc"),
        (None, "all rights reserved"),
    ]
    tables = corpus(
        [*enumerate(expected_labels), *duplicate_and_null_id_rows, *EDGE_CASE_DOCUMENTS]
    )
    result_df = tables.run(license_labels)
    assert_matches_sql(result_df, tables.path, "license_phrases")
    rows = result_df.filter("doc_id BETWEEN 0 AND 9").orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(expected_labels.values())
    assert [row.score for row in rows] == [1, 1, 10 / 12, 0, 0]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("percent", [55, 100])
def test_finds_all_blocks_meeting_threshold(corpus, percent):
    rng, stride = Random(3), 8
    texts = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randint(0, 70))
        for _ in range(40)
    ]
    notices = [rng.choices("abcdef", k=size) for size in (2, 3, 4, 6, 9, 9)]
    templates = [
        (f"t{template_id}", " ".join(words))
        for template_id, words in enumerate(notices)
    ]
    docs_df = corpus(enumerate(map(" ".join, texts))).docs
    rows = scan_licenses(
        docs_df, templates=templates, percent=percent, stride=stride
    ).collect()
    assert {(row.doc_id, *block) for row in rows for block in row.blocks} == {
        (doc_id, start, f"t{template_id}", overlap / len(bigrams))
        for template_id, bigrams in enumerate(set(pairwise(words)) for words in notices)
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), stride)
        if 100
        * (
            overlap := len(
                bigrams & set(pairwise(words[start : start + 2 * stride + 1]))
            )
        )
        >= percent * len(bigrams)
    }


@pytest.mark.parametrize("text", ["single", prose(1, 50)])
def test_rejects_templates_with_invalid_length(corpus, text):
    with pytest.raises(ValueError, match="from 2 to 33 words"):
        scan_licenses(corpus().docs, templates=[("label", text)])
