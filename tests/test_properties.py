"""Property tests that check cell parsing against pure-Python implementations and invariants.

The inputs are thousands of synthetic strings, built by concatenating tokens relevant to the rules.
"""

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import col, concat, get, lit

from cratebook.functions import cells, csv_lines, links
from tests.builders import master, release
from tests.odd_rows import HARD_SPACE, WIDE_SPACE

PIECES = [
    [
        '=T("',
        '=T("',
        '")',
        '")',
        '"',
        ";",
        "|",
        ",",
        " ",
        "\n",
        HARD_SPACE,
        WIDE_SPACE,
        "a",
        "国",
    ],
    [
        master(""),
        release(""),
        "/master/",
        "view/",
        "//",
        "/",
        "x:",
        "?",
        "#",
        " ",
        "\n",
        "0",
        "7",
    ],
    ["0", "7", "99999", ".", "e", "E", "+", "-", "d", "٣"],
]


def shown(text: str) -> str:
    match = re.fullmatch(r'=T\("(.*)"\)', text)
    return match[1] if match else text


def parts(text: str) -> list[str]:
    tokens = shown(text).split(";" if ";" in text else "|")
    return list(filter(None, (token.strip(cells.WHITE_SPACE) for token in tokens)))


def link_of(text: str) -> str | None:
    path = re.split("[?#]", text.strip(cells.WHITE_SPACE))[0]
    path = re.sub("^//[^/]*", "", re.sub("^[A-Za-z][A-Za-z0-9+.-]*:", "", path))
    for build_link in (master, release):
        if match := re.search(f"/{build_link.__name__}/(?:view/)?([0-9]+)", path):
            return build_link(match[1])
    return None


def number(text: str) -> float | None:
    try:
        value = float(text) if set(text) <= set("0123456789.eE+-") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


@pytest.fixture(scope="module")
def texts(spark):
    rng = Random(17)
    samples = {
        "".join(rng.choices(tokens, k=rng.randint(0, 7))) for tokens in PIECES * 8000
    }
    return spark.createDataFrame([(text,) for text in sorted(samples)], "text string")


@pytest.mark.parametrize(
    ("rule", "plain"),
    [
        (cells.shown, shown),
        (cells.parts, parts),
        (links.link_of, link_of),
        (cells.number, number),
    ],
)
def test_rule_matches_python_reference(texts, rule, plain):
    results = texts.select("text", rule("text")).collect()
    assert [(text, result) for text, result in results if result != plain(text)] == []


def test_link_canonicalization_is_idempotent(texts):
    links_df = texts.select(links.link_of("text").alias("link")).distinct()
    assert all(
        link == reparsed
        for link, reparsed in links_df.select("*", links.link_of("link")).collect()
    )


def test_single_line_title_escaping_round_trips(texts):
    titles_df = texts.filter(~col("text").contains("\n")).select(
        concat("text", lit("'"))
    )
    result_df = titles_df.toDF("title").select(
        "title", cells.shown(cells.escape_title("title"))
    )
    assert all(title == unescaped for title, unescaped in result_df.collect())


def test_csv_cell_encoding_round_trips(texts):
    last_cell = get(csv_lines.split(csv_lines.encode(["text", "text"]), 2), 1)
    result_df = texts.select("text", csv_lines.decode(last_cell))
    assert all(text == decoded for text, decoded in result_df.collect())
