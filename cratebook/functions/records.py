"""Column expressions for catalog records. They reference record store columns by name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    array_size,
    coalesce,
    concat_ws,
    get,
    isnull,
    lit,
    make_dt_interval,
    regexp_replace,
    transform,
    when,
)

from cratebook.functions import cells, links
from cratebook.functions.cells import ColumnOrName, to_column

# Time to live (TTL) of a fetched record, after which it must be refetched.
EXPIRY_WEEKS = 32
# Placeholder artist id that the catalog uses for credits such as "Various".
NO_ARTIST = 0


def defect() -> Column:
    """Return the reason the record can't populate a sheet row, or null if it is valid."""
    return (
        when(links.is_master("link") & isnull("main_release"), "no_main_release")
        .when(isnull("title"), "no_title")
        .when(coalesce(array_size("artists"), lit(0)) == 0, "no_artists")
    )


def is_stale(fetched_at: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Check whether the record has expired by `as_of`. It is still fresh at exactly the TTL."""
    return to_column(fetched_at) < to_column(as_of) - make_dt_interval(
        lit(7 * EXPIRY_WEEKS)
    )


def cover_url() -> Column:
    """Return the URL of the record's first image."""
    return get("images", 0)["uri"]


def artist_name(name: ColumnOrName) -> Column:
    """Strip the catalog's disambiguation suffix, such as '(2)', from an artist name."""
    return cells.trim(regexp_replace(name, r"\([0-9]+\)\z", ""))


def distinct_artist_ids(ids: ColumnOrName) -> Column:
    """Deduplicate artist ids, dropping nulls and the `NO_ARTIST` placeholder."""
    return array_except(ids, array(lit(None), lit(NO_ARTIST)).cast("array<bigint>"))


def sheet_cells() -> dict[str, Column]:
    """Return the sheet cells derived from the record, keyed by column name."""
    names = transform("artists.name", lambda name: artist_name(name))
    ids = array_remove("artists.id", NO_ARTIST)
    return {
        "album_name": cells.escape_title("title"),
        "cover_artists": concat_ws(", ", array_distinct(names)),
        "main_artists": cells.format_list_cell(ids.cast("array<string>")),
        "genres": cells.format_sorted_list_cell("genres"),
        "styles": cells.format_sorted_list_cell("styles"),
    }
