"""Parse and format hand-edited spreadsheet cells. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    substring,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property, the same set that `(?U)\s` matches.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Values that listeners enter instead of a score to mark an entry as dropped.
DROP_NOTES = ("cant find", "nope")
MIN_SCORE, MAX_SCORE = 0.0, 10.0
LIST_SEPARATOR = "; "

_TEXT_OPENING, _TEXT_CLOSING = '=T("', '")'
_TRIMMED_ITEM = r"(?U)[^;\s](?:[^;]*[^;\s])?"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. Return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def stored(cell: ColumnOrName) -> Column:
    """Return the raw cell text, replacing null with an empty string."""
    return coalesce(cell, lit(""))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(cell: ColumnOrName) -> Column:
    """Check whether the cell is null, empty or only whitespace."""
    return ~stored(cell).rlike(r"(?U)\S")


def shown(cell: ColumnOrName) -> Column:
    """Return the untrimmed display value, unwrapping a single-line `=T("x")` formula to x."""
    cell = to_column(cell)
    inner_length = length(cell) - len(_TEXT_OPENING + _TEXT_CLOSING)
    is_wrapped = (
        cell.startswith(_TEXT_OPENING)
        & cell.endswith(_TEXT_CLOSING)
        & (inner_length >= 0)
    )
    inner = substring(cell, len(_TEXT_OPENING) + 1, inner_length)
    return when(is_wrapped & ~cell.contains("\n"), inner).otherwise(stored(cell))


def value(cell: ColumnOrName) -> Column:
    """Return the trimmed display value, used for type conversion and comparison."""
    return trim(shown(cell))


def escape_title(title: ColumnOrName) -> Column:
    """Wrap the title in `=T("title")` if a spreadsheet would otherwise reformat it on entry."""
    title = to_column(title)
    needs_escaping = title.contains("'") | title.rlike(r"\A[0-9:]*\z")
    escaped = concat(lit(_TEXT_OPENING), title, lit(_TEXT_CLOSING))
    return when(needs_escaping, escaped).otherwise(title)


def parts(cell: ColumnOrName) -> Column:
    """Split a list cell into trimmed, non-empty items on ';' if present, otherwise on '|'."""
    separator = when(to_column(cell).contains(";"), ";").otherwise("|")
    text = replace(shown(cell), separator, lit(";"))
    return regexp_extract_all(text, lit(_TRIMMED_ITEM), 0)


def format_list_cell(items: ColumnOrName) -> Column:
    """Join the non-null items into a list cell, in order. A null array gives an empty string."""
    return concat_ws(LIST_SEPARATOR, items)


def format_sorted_list_cell(items: ColumnOrName) -> Column:
    """Join the distinct non-null items into a list cell, sorted by code point."""
    return format_list_cell(sort_array(array_distinct(items)))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    text = to_column(text)
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def integers(items: ColumnOrName) -> Column:
    """Parse the items as 64-bit integers, or return null if any item is invalid."""
    numbers = to_column(items).try_cast("array<bigint>")
    # The cast ignores control characters and turns unparseable items into nulls, so check both.
    has_valid_chars = concat_ws("", items).rlike(r"\A[0-9+-]*\z")
    all_parsed = ~array_join(numbers.cast("array<string>"), "", "?").contains("?")
    return when(has_valid_chars & all_parsed, numbers)


def number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number. A plain cast would also accept '7d' and '0x1p3'."""
    text = to_column(text)
    parsed = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(parsed) < float("inf")), parsed)


def valid_score_or_null(score: ColumnOrName) -> Column:
    """Return the score, or null if it is out of range or NaN."""
    score = to_column(score)
    return when(score.between(MIN_SCORE, MAX_SCORE), score)


def format_score_cell(score: ColumnOrName) -> Column:
    """Format the score as listeners enter it, without a trailing '.0' (e.g. 7 or 7.5)."""
    return regexp_replace(to_column(score).cast("string"), r"\.0\z", "")
