"""Encode and parse the published CSV dialect: all cells double-quoted, inner quotes doubled."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from cratebook.functions.cells import ColumnOrName, to_column

# Possessive quantifiers prevent a stack overflow when matching long cells.
_QUOTED_CELL = r'"((?:[^"]++|"")*+)"'


def encode(cells: Sequence[ColumnOrName]) -> Column:
    """Encode the cells, which must be non-null, as a CSV record without a line terminator."""
    escaped = [replace(cell, lit('"'), lit('""')) for cell in cells]
    return concat(lit('"'), concat_ws('","', *escaped), lit('"'))


def split(line: ColumnOrName, width: int) -> Column:
    """Split a line into still-escaped cells. Return null unless it is exactly `width` quoted cells.

    Spark's CSV parser repairs stray and missing quotes, so it can't detect malformed lines.
    """
    is_well_formed = to_column(line).rlike(
        rf"\A{_QUOTED_CELL}(?:,{_QUOTED_CELL}){{{width - 1}}}\r?\z"
    )
    return when(is_well_formed, regexp_extract_all(line, lit(_QUOTED_CELL), 1))


def decode(cell: ColumnOrName) -> Column:
    """Unescape the quotes in a cell returned by `split`."""
    return replace(cell, lit('""'), lit('"'))
