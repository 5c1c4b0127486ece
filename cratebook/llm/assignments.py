"""A lexer for assignment syntax common to source code and configuration files.

It does not parse the surrounding text, so it also works on snippets embedded in prose.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

Span = tuple[int, int]

# Patterns for snake_case names, weighted by how strongly they indicate a secret. First match wins.
_NAME_WEIGHTS = (
    (r"(^|_)(public|pub|example|sample|dummy)(_|$)", 0.1),
    (
        r"_(file|path|dir|url|name|type|length|size|count|limit|field|label|prompt|header)$",
        0.1,
    ),
    (
        r"pass(word|wd|phrase)|secret(?!ar)|(api|access|private|signing|license)_?key",
        1.0,
    ),
    (r"(^|_)(pwd|pass|token|credentials?|bearer)(_|\d|$)", 0.9),
    (r"(^|_)(key|auth|authorization|salt|cookie|session|dsn)(_|\d|$)", 0.6),
)
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|[.-]")
# A constant repeated within a value is truncated to a prefix and suffix of this many characters.
_AFFIX_LENGTH = 32

_TARGET = re.compile(
    r"""
      (?:\#define|\bENV|\bsetenv) [ \t]+ (?P<directive>[A-Za-z_]\w*+) [ \t]++ (?!=)
    | <(?P<element>[A-Za-z_][\w.-]*+)>
    | \b(?:key|name)=["'](?P<attribute>[\w.-]++)["'] [ \t]+ value=
    | (?<![\w.-]) [-.]*+ (?P<name>[A-Za-z_][\w.-]*+) ["']?\]? [ \t]*+
      (?: :[ \t]*+ &?(?:[Ss]tr(?:ing)?|bytes|Final)[ \t]*+ (?==) )?
      (?: := | => | <- | (?P<append>[+.]=) | =(?!=) | :(?![:/]) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    r"""
      [bfru@]{0,2} (?P<quote>"{3}|'{3}|["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;:=&<>()\[\]{}])++ =*+) (?![(\[])
    """,
    re.VERBOSE | re.ASCII,
)
_CONCATENATION = re.compile(r"""[ \t]*+(?:\+|\|\||\.\.?)\s*+|[ \t]*+(?=["'])""")
_INTERPOLATION = re.compile(r"[$#]?\{([\w.]++)\}|\$(\w++)", re.ASCII)


class Assignment(NamedTuple):
    """An assignment's target name, resolved value, literal spans and name sensitivity score."""

    name: str
    value: str
    pieces: list[Span]
    sensitivity: float


@dataclass(frozen=True, eq=False, slots=True)
class _Constant:
    """A constant made of literal spans and references to earlier constants.

    `ends` holds the full value, or only its prefix and suffix if the value is long.
    """

    parts: list["Span | _Constant"]
    ends: str


_Part = Span | _Constant


def find_assignments(text: str, least_sensitivity: float = 0.5) -> Iterator[Assignment]:
    """Yield constant assignments whose name scores at least `least_sensitivity`, in source order.

    Earlier constants are propagated into standalone references, concatenations and interpolated
    strings. Assigning a non-constant, such as a function call, clears the name's binding.

    `pieces` lists every literal span once, with no limit on their number. A value can double in
    size with every line, so a long constant repeated within it is expanded in full only once.
    Later occurrences are truncated to its prefix and suffix.
    """
    constants: dict[str, list[_Part]] = {}
    for target in _TARGET.finditer(text):
        name = next(
            filter(None, target.group("name", "directive", "element", "attribute"))
        )
        parts = _parse_expression(text, target.end(), constants)
        if target["append"]:
            parts = constants.get(name, []) + parts
        constants[name] = [_fold_constant(text, parts)] if len(parts) > 1 else parts
        if parts and (sensitivity := _name_sensitivity(name)) >= least_sensitivity:
            yield Assignment(name, *_expand_parts(text, parts), sensitivity)


@lru_cache(maxsize=4096)
def _name_sensitivity(name: str) -> float:
    snake_case = _WORD_BREAK.sub("_", name).lower()
    return next(
        (weight for pattern, weight in _NAME_WEIGHTS if re.search(pattern, snake_case)),
        0.0,
    )


def _fold_constant(text: str, parts: list[_Part]) -> _Constant:
    """Combine the parts into one constant, referencing earlier constants without copying them."""
    affixes = "".join(
        p.ends if isinstance(p, _Constant) else text[slice(*p)] for p in parts
    )
    if len(affixes) > 2 * _AFFIX_LENGTH:
        affixes = affixes[:_AFFIX_LENGTH] + affixes[-_AFFIX_LENGTH:]
    return _Constant(parts, affixes)


def _expand_parts(text: str, parts: list[_Part]) -> tuple[str, list[Span]]:
    """Return the resolved value and its distinct literal spans, expanding each constant once."""
    fragments = []
    spans = []
    visited = set()
    stack = parts[::-1]
    while stack:
        part = stack.pop()
        if not isinstance(part, _Constant):
            fragments.append(text[slice(*part)])
            spans.append(part)
        elif part in visited:
            fragments.append(part.ends)
        else:
            visited.add(part)
            stack += reversed(part.parts)
    return "".join(fragments), list(dict.fromkeys(spans))


def _parse_expression(
    text: str, position: int, constants: dict[str, list[_Part]]
) -> list[_Part]:
    """Parse the concatenated operands starting at `position` into literal spans and constants."""
    parts, is_first = [], True
    while operand := _OPERAND.match(text, position):
        concat_op = _CONCATENATION.match(text, operand.end())
        if operand["quote"]:
            parts += _resolve_interpolations(text, *operand.span("quoted"), constants)
        elif operand["bare"] in constants:
            parts += constants[operand["bare"]]
        elif is_first and not (concat_op and concat_op[0].strip()):
            return _resolve_interpolations(text, *operand.span("bare"), constants)
        if not concat_op:
            break
        position, is_first = concat_op.end(), False
    return parts


def _resolve_interpolations(
    text: str, start: int, end: int, constants: dict[str, list[_Part]]
) -> list[_Part]:
    """Split a literal into spans, replacing known interpolated names with their constants."""
    parts = []
    for reference in _INTERPOLATION.finditer(text, start, end):
        if (name := reference[1] or reference[2]) in constants:
            parts += [(start, reference.start()), *constants[name]]
            start = reference.end()
    return [(lo, hi) for lo, hi in [*parts, (start, end)] if lo < hi]
