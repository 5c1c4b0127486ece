"""Column expressions for artwork formulas and the keys of covers in the image store."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    create_map,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    try_element_at,
    when,
)

from cratebook.functions import cells, links
from cratebook.functions.cells import ColumnOrName, to_column

IMAGE_FORMULA = "=IMAGE("
# File extensions supported by the image store, mapped to the content type it serves.
CONTENT_TYPES = {"jpeg": "image/jpg", "jpg": "image/jpg", "png": "image/png"}


def is_image_formula(text: ColumnOrName) -> Column:
    """Check whether the text starts with `=IMAGE(`."""
    return to_column(text).startswith(IMAGE_FORMULA)


def image_formula(url: ColumnOrName) -> Column:
    """Build an `=IMAGE("url")` formula, or return null if the URL is null."""
    return concat(lit(f'{IMAGE_FORMULA}"'), url, lit('")'))


def image_url(text: ColumnOrName) -> Column:
    """Extract the unquoted URL from an image formula. Return an empty string for other text."""
    prefix_length = len(IMAGE_FORMULA)
    argument = substring(text, prefix_length + 1, length(text) - (prefix_length + 1))
    unquoted = btrim(btrim(argument, lit('"')), lit("'"))
    return when(is_image_formula(text), unquoted).otherwise("")


def _slugify(text: Column, also_kept: str = "") -> Column:
    sanitized = regexp_replace(cells.trim(text), f"[^A-Za-z0-9 {also_kept}]+", "")
    return lower(replace(sanitized, lit(" "), lit("_")))


def item_key(
    title: ColumnOrName, artists: ColumnOrName, year: ColumnOrName, url: ColumnOrName
) -> Column:
    """Build the artwork map key as an ASCII slug of title, artists, year and catalog number."""
    catalog_number = when(~cells.is_blank(url), substring_index(url, "/", -1))
    return _slugify(concat_ws(" ", title, artists, year, catalog_number))


def object_key(url: ColumnOrName) -> Column:
    """Build the storage key for a downloaded image as an ASCII slug of its URL path."""
    return _slugify(links.url_path(url), also_kept=".")


def content_type(url: ColumnOrName) -> Column:
    """Return the content type for the URL's file extension, or null if it is unsupported."""
    type_by_extension = create_map(
        *[lit(text) for pair in CONTENT_TYPES.items() for text in pair]
    )
    return try_element_at(
        type_by_extension, regexp_extract(links.url_path(url), r"\.([a-z]+)\z", 1)
    )
