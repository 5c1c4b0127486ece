"""Detect credentials by their format and by the names they are assigned to.

Tasks lex each text into names and their assigned constants (`find_assignments`). Column expressions
then score each pair as the name's sensitivity times the value's plausibility as a real secret.
No shuffle is required.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    flatten,
    least,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cratebook.llm.assignments import find_assignments
from cratebook.llm.batches import Columns, map_texts

# Secrets detectable by format: kind -> (regex, minimum length of its last capture group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LITERAL = "literal"
KINDS = (*PATTERNS, LITERAL)

# Every pattern match and assignment contains one of these, so other texts can skip lexing.
_PREFILTER_PATTERN = r"[:=<]|#define|ENV|setenv|AKIA|[0-9a-f]{16}"

# Placeholder values and references to secrets stored elsewhere.
_PLACEHOLDER = (
    r"(?i)^(\$\w+|\$?\{.*\}|<.*>|%.*%|[x*.#_-]+|null|none|undefined|required|optional|password)$"
    r"|change_?me|your[_ -]|example|placeholder|redacted"
    r"|^(process\.env|os\.environ|settings|self)\."
)

_LEXER_SCHEMA = (
    "matches array<struct<start: long, end: long, kind: string>>,"
    "pairs array<struct<name: string, value: string,"
    "pieces: array<struct<start: long, end: long>>, sensitivity: double>>"
)


def scan_secrets(
    docs: DataFrame, *, threshold: float = 0.5, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns and `secrets`, sorted by start and then in `KINDS` order.

    A secret has `start` and `end` (code points, end exclusive), `kind`, `name` and `score`. The
    leftmost non-overlapping matches of each of the `PATTERNS` score 1 and have no name. Kind
    `literal` marks each literal that flows into an assignment scoring at least `threshold`; it is
    listed once for each such assignment.

    Null and empty texts have no secrets. Each row is scanned independently and in full, regardless
    of its id, its length or any duplicate rows.
    """

    def build_secret(span: Column, kind: Column, name: Column, score: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            array_position(lit(list(KINDS)), kind).alias("order"),
            span["end"].alias("end"),
            kind.alias("kind"),
            name.alias("name"),
            score.alias("score"),
        )

    def match_to_secret(match: Column) -> Column:
        return build_secret(match, match["kind"], lit(None).cast("string"), lit(1.0))

    def pair_to_secrets(pair: Column) -> Column:
        kind = lit(LITERAL)
        return transform(
            pair["pieces"],
            lambda span: build_secret(span, kind, pair["name"], pair["score"]),
        )

    def add_score(pair: Column) -> Column:
        return pair.withField(
            "score", pair["sensitivity"] * _plausibility_score(pair["value"])
        )

    sensitive = F.filter(
        transform("pairs", add_score), lambda pair: pair["score"] >= threshold
    )
    findings = concat(
        transform("matches", match_to_secret),
        flatten(transform(sensitive, pair_to_secrets)),
    )
    secrets = transform(
        sort_array(findings), lambda finding: finding.dropFields("order")
    )
    # Plausibility is at most 1, so names with sensitivity below the threshold can be skipped.
    lex = partial(_lex, least_sensitivity=threshold)
    return map_texts(docs, lex, _LEXER_SCHEMA, carry).select(
        *carry, secrets.alias("secrets")
    )


def _lex(texts: pa.Array, least_sensitivity: float) -> Columns:
    matches = [()] * len(texts)
    pairs = [()] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        text = texts[row].as_py()
        matches[row] = [
            (*match.span(), kind)
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        ]
        pairs[row] = list(find_assignments(text, least_sensitivity))
    return {"matches": matches, "pairs": pairs}


def _plausibility_score(value: Column) -> Column:
    """Score a value from 0 to 1, rewarding length and character variety and penalizing prose."""
    num_classes = sum(
        value.rlike(regex).cast("int")
        for regex in ("[a-z]", ".[A-Z]", r"\d", r"[^\w .-]")
    )
    strength = (
        0.1
        + 0.4 * least(length(value) / 16, lit(1))
        + 0.5 * least(num_classes / 3, lit(1))
    )
    is_implausible = (length(value) < 6) | value.rlike(_PLACEHOLDER)
    return (
        when(is_implausible, 0.0)
        .when(value.contains(" "), 0.75 * strength)
        .otherwise(strength)
    )
