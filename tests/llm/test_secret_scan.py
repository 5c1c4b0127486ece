"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import time

import pytest

from cratebook.llm.assignments import find_assignments
from cratebook.llm.queries import secret_spans
from cratebook.llm.secret_scan import LITERAL, scan_secrets
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, prose


@pytest.mark.parametrize(
    ("text", "name", "value"),
    [
        ('const dbPass = "k3 y\\"z";', "dbPass", 'k3 y\\"z'),
        ('{"user": "ola", "api-key": "k3y"}', "api-key", "k3y"),
        ("db:\n  password: k3y # rotated", "password", "k3y"),
        ("export TOKEN=k3y==", "TOKEN", "k3y=="),
        ("run --token=k3y now", "token", "k3y"),
        ("secret: str = 'k3y'", "secret", "k3y"),
        ("key := `k3y`", "key", "k3y"),
        ("$conf['pwd'] => 'k' . '3y'", "pwd", "k3y"),
        ('#define KEY "k" "3y"', "KEY", "k3y"),
        ("<password>k3y</password>", "password", "k3y"),
        ('<add key="Secret" value="k3y"/>', "Secret", "k3y"),
        ('a = "k"\nb = a + "3"\nb += "y"\ntoken = b', "token", "k3y"),
        ('A=3\nTOKEN="k${A}y"', "TOKEN", "k3y"),
        ('a = "old"\na = read()\ntoken = "k3y" + a', "token", "k3y"),
    ],
)
def test_parses_last_assignment(text, name, value):
    assert list(find_assignments(text))[-1][:2] == (name, value)


@pytest.mark.parametrize(
    "text", ["if token == 'k3y'", "token = read('k3y')", "see https://a.example"]
)
def test_ignores_comparisons_calls_and_urls(text):
    assert list(find_assignments(text)) == []


@pytest.mark.parametrize(
    "unit", ["a=", "a", 'a = a + a + "x"\n', 'a="', "-", "a.", "a: "]
)
def test_repetitive_text_is_lexed_in_linear_time(unit):
    start = time.process_time()
    sum(1 for _ in find_assignments(unit * 30_000))
    assert time.process_time() - start < 5


def test_flags_only_non_placeholder_literals_assigned_to_sensitive_names(corpus):
    expected_literals = {
        'head = "Zq8!v"\ntail = "Lm3#xP0a"\ncolour = "Zq8!vLm3"\nclientSecret = head + tail': [
            "Zq8!v",
            "Lm3#xP0a",
        ],
        "DB_PWD: hunter2x9": ["hunter2x9"],
        'password = "${PASSWORD}"\ntoken = "your_token_here"\nsecret = "********"': [],
        'password_file = "/etc/Pw1.txt"\npublic_key = "Zq8!vLm3#xP0a"\ntokenizer = "Bpe-50k!"': [],
        "The secret: patience and a good cup of tea.": [],
    }
    texts = list(expected_literals)
    for doc_id, secrets in scan_secrets(corpus(enumerate(texts)).docs).collect():
        actual = [texts[doc_id][s.start : s.end] for s in secrets if s.kind == LITERAL]
        assert actual == expected_literals[texts[doc_id]]


def test_reports_pattern_counts_and_code_point_offsets(corpus):
    filler = prose(1, 30_000)
    spans_by_text = {
        "\N{CRESCENT MOON} AKIA0123456789ABCD AKIA0123456789ABC": "access:2:20",
        "0123456789abcdef 0123456789abcde": "hex:0:16",
        "Token='xxxxxxxxxxxx' token=xxxxxxxxxxx": "assign:0:19",
        "toKen=xxxxxxxxxxxx".replace("K", "\N{KELVIN SIGN}"): "",
        f"{filler} AKIA{'1' * 16}": "access:{0}:{2},hex:{1}:{2}".format(
            *(len(filler) + n for n in (1, 5, 21))
        ),
    }
    documents = [
        *enumerate(spans_by_text),
        (50, "passwd=0123456789abcdef"),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = corpus(documents).run(secret_spans).collect()
    assert len(rows) == len(documents)
    expected = {**dict(enumerate(spans_by_text.values())), 50: "assign:0:23,hex:7:23"}
    for row in rows:
        base_spans = expected.get(row.doc_id, "")
        assert row.spans == base_spans + ",literal:7:23" * (row.doc_id == 50)
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(base_spans.count, ("assign", "access", "hex")))


def test_reports_span_for_each_literal_in_long_concatenation(corpus):
    # This private key is fake.
    parts = [f"Zq{n}!" for n in range(200)]
    appended = "".join(f'blob += "{part}"\n' for part in parts)
    concatenated = "blob = " + " + ".join(f'"{part}"' for part in parts)
    texts = [f"{snippet}\nprivate_key = blob" for snippet in (appended, concatenated)]
    for doc_id, secrets in scan_secrets(corpus(enumerate(texts)).docs).collect():
        assert [
            texts[doc_id][s.start : s.end] for s in secrets if s.kind == LITERAL
        ] == parts


def test_exponentially_growing_constant_is_expanded_in_linear_time():
    start = time.process_time()
    (assignment,) = find_assignments('a = a + a + "x"\n' * 30_000 + "token = a")
    assert len(assignment.pieces) == 30_000
    assert time.process_time() - start < 5


def test_repeated_constant_is_expanded_at_each_reference():
    (assignment,) = find_assignments('a = "k" + "3y"\ntoken = a + a')
    assert (assignment.value, len(assignment.pieces)) == ("k3yk3y", 2)
