"""Enrich sheet rows with metadata from the record store.

Columns that depend only on the link are computed once per work, so the much larger table of sheet
rows needs only a single join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    struct,
    when,
)

from cratebook.functions import artwork, cells, dates, links, records
from cratebook.operators.columns import with_columns_once, alias_columns
from cratebook.operators.frequent import NO_HOT_LINKS, HotLinks
from cratebook.operators.joins import lookup, salt_buckets_for_key
from cratebook.operators.validation import validate_rows
from cratebook.sources.schemas import DESCRIPTIVE_CELLS, ROW_KEYS

ENRICHED_COLUMNS = (*ROW_KEYS, "outcome", *DESCRIPTIVE_CELLS)
# Outcomes for rows that have a URL but cannot be enriched and are left unchanged.
FAILED_OUTCOMES = ("unknown_link", "no_record", "bad_record")


def build_works(store: DataFrame) -> DataFrame:
    """Build one row per stored link, joining each master to its main release.

    The result contains link, defect, the ids of both records, cover_url, record_date and
    record_origin (both null when the sheet's year is the fallback), from_response (true if either
    record came from a response) and the record's cells as record_<cell>.
    """
    is_master = links.is_master("link")
    releases = store.select(
        col("link").alias("main_link"),
        struct(
            "source_id",
            "from_response",
            "released",
            records.cover_url().alias("cover_url"),
        ).alias("main"),
    )
    main_link = when(is_master, links.release_link("main_release"))
    with_main_link = store.withColumn("main_link", main_link)
    joined = lookup(with_main_link, releases, ["main_link"], salt="link")

    date_text = dates.normalize_date_text("main.released")
    released = dates.parse_iso_date(date_text)
    year = dates.valid_year_or_null("year")
    date_origin = (
        when(isnull("main") & year.isNotNull(), "record_year")
        .when(date_text.isNotNull() & released.isNull(), "impossible")
        .when(F.year(released) == year, "released")
    )
    record_date = when(isnull("main"), dates.year_start_date(year)).when(
        F.year(released) == year, released
    )
    source_id = col("source_id")
    work_columns = {
        "defect": records.defect(),
        "master_fetch_id": when(is_master, source_id),
        "release_fetch_id": when(is_master, col("main.source_id")).otherwise(source_id),
        "from_response": greatest("from_response", "main.from_response"),
        "cover_url": coalesce(records.cover_url(), "main.cover_url"),
        "record_date": record_date,
        "record_origin": date_origin,
        **{f"record_{name}": cell for name, cell in records.sheet_cells().items()},
    }
    return joined.select("link", *alias_columns(work_columns))


def with_works(
    rows: DataFrame, works: DataFrame, hot_links: HotLinks = NO_HOT_LINKS
) -> DataFrame:
    """Left join sheet rows to their works on `link`, salting the hot links."""
    return lookup(
        rows,
        works,
        ["link"],
        salt="row_id",
        parts=salt_buckets_for_key(col("link"), hot_links),
    )


def release_date(sheet_year: str) -> Column:
    """Return the most precise release date for a row joined to its work, or null if invalid."""
    use_sheet_year = isnull("record_origin")
    return when(use_sheet_year, dates.year_start_date(sheet_year)).otherwise(
        col("record_date")
    )


def enrich(
    rows: DataFrame, works: DataFrame, hot_links: HotLinks = NO_HOT_LINKS
) -> DataFrame:
    """Update the descriptive cells of raw rows from their works, joining on `link`.

    Adds outcome, code (from `validate_rows` on the stored row) and the original cells as
    old_<cell>. Year and cover are replaced only in valid rows, because the year falls back to the
    row's own value. If a work has a `resolved_link`, it replaces the row's link.
    """
    outcome = (
        when(cells.is_blank("catalog_url"), "unlinked")
        .when(isnull("link"), "unknown_link")
        .when(isnull(coalesce("master_fetch_id", "release_fetch_id")), "no_record")
        .when(isnotnull("defect"), "bad_record")
        .otherwise("enriched")
    )
    joined = with_works(validate_rows(rows), works, hot_links)
    if "resolved_link" in works.columns:
        joined = with_columns_once(joined, link=coalesce("resolved_link", "link"))

    is_enriched = col("outcome") == "enriched"
    is_unlinked = col("outcome") == "unlinked"
    is_enriched_and_valid = is_enriched & isnull("code")

    def get_record_cell(cell: str) -> Column:
        return when(is_enriched, col(f"record_{cell}"))

    def normalize_list_cell(cell: str) -> Column:
        return cells.format_list_cell(cells.parts(cell))

    new_values = {
        "album_name": get_record_cell("album_name"),
        "cover_artists": get_record_cell("cover_artists"),
        "release_year": when(
            is_enriched_and_valid, F.year(release_date("typed_year")).cast("string")
        ),
        "reasons": when(is_enriched | is_unlinked, normalize_list_cell("reasons")),
        "album_artwork": when(
            is_enriched_and_valid, artwork.image_formula("cover_url")
        ),
        "catalog_url": when(is_enriched, col("link")),
        "main_artists": get_record_cell("main_artists"),
        "genres": get_record_cell("genres").when(
            is_unlinked, normalize_list_cell("genres")
        ),
        "styles": get_record_cell("styles").when(
            is_unlinked, normalize_list_cell("styles")
        ),
    }
    old_values = {cell: cells.stored(cell) for cell in DESCRIPTIVE_CELLS}
    return joined.withColumn("outcome", outcome).select(
        *[name for name in rows.columns if name not in DESCRIPTIVE_CELLS],
        "outcome",
        "code",
        *[
            coalesce(new_values[cell], old_values[cell]).alias(cell)
            for cell in DESCRIPTIVE_CELLS
        ],
        *[old_values[cell].alias(f"old_{cell}") for cell in DESCRIPTIVE_CELLS],
    )
