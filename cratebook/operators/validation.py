"""Parse and validate sheet rows. The rules are row-level, so they also run on streams.

Nearly every job and streaming micro-batch uses these rules, and building them takes hundreds of
JVM calls, so each set of expressions is built once and cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    when,
)

from cratebook.functions import artwork, cells, dates, links
from cratebook.operators.columns import with_columns_once, alias_columns
from cratebook.sources.schemas import ENTRY_FIELDS, ROW_KEYS, SHEET_CELLS

CATALOG_COLUMNS = (*ROW_KEYS, *ENTRY_FIELDS, "dropped", "listened", "listened_at")
# Default for entries with an empty year cell.
UNKNOWN_YEAR = 1

# Maps each reject code to the invalid cell and the message template shown to the listener.
_MESSAGES = {
    "bad_year": ("release_year", "the year '%s' isn't a whole number"),
    "date_without_score": (
        "score",
        "there is a listening date, but the score '%s' is no number",
    ),
    "bad_date": ("listened_on", "the listening date '%s' isn't a day serial"),
    "score_without_date": ("score", "the score '%s' has no listening date"),
    "bad_artist_id": ("main_artists", "the artist ids '%s' aren't all whole numbers"),
}


def with_link(df: DataFrame) -> DataFrame:
    """Add `link`, the canonical form of `catalog_url`."""
    return with_columns_once(df, link=links.link_of("catalog_url"))


def filter_linked_rows(df: DataFrame) -> DataFrame:
    """Add `link` and keep the rows where it is not null."""
    return with_link(df).filter(isnotnull("link"))


@cache
def _validation_input_columns() -> dict[str, Column]:
    return {
        "_score": cells.value("score"),
        "_year": cells.value("release_year"),
        "_date": cells.value("listened_on"),
        "_artists": cells.parts("main_artists"),
    }


@cache
def _typed_values() -> dict[str, Column]:
    return {
        "typed_score": cells.number("_score"),
        "typed_note": when(col("_score").isin(*cells.DROP_NOTES), col("_score")),
        "typed_year": when(col("_year") == "", UNKNOWN_YEAR).otherwise(
            cells.parse_integer("_year")
        ),
        "typed_date": dates.serial_to_date("_serial"),
        "typed_artists": cells.integers("_artists"),
    }


@cache
def _reject_code() -> Column:
    has_date = col("_date") != ""
    has_score = isnotnull("typed_score")
    return (
        when(isnull("typed_year"), "bad_year")
        .when(has_date & ~has_score, "date_without_score")
        .when(has_date & isnull("typed_date"), "bad_date")
        .when(has_score & ~has_date, "score_without_date")
        .when(isnull("typed_artists"), "bad_artist_id")
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Add `code`, the first rejection reason for each raw row, or null if the row is valid.

    Parsed values are kept as typed_score, typed_note, typed_year, typed_date and typed_artists.
    """
    input_columns = _validation_input_columns()
    typed_columns = _typed_values()
    parsed = df.withColumns(input_columns).withColumn(
        "_serial", cells.parse_integer("_date")
    )
    passthrough_columns = {name: col(name) for name in typed_columns}
    validated = with_columns_once(
        parsed.withColumns(typed_columns), code=_reject_code(), **passthrough_columns
    )
    return validated.drop("_serial", *input_columns)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the raw rows that pass validation, with the columns added by `validate_rows`."""
    return validate_rows(df).filter(isnull("code"))


@cache
def _entry_fields() -> dict[str, Column]:
    return {
        "score": col("typed_score"),
        "note": col("typed_note"),
        "listened_on": col("typed_date"),
        "album_name": cells.value("album_name"),
        "cover_artists": cells.value("cover_artists"),
        "release_year": col("typed_year"),
        "album_artwork_url": cells.value("album_artwork"),
        "catalog_url": nullif(cells.value("catalog_url"), lit("")),
        "reasons": cells.parts("reasons"),
        "genres": cells.parts("genres"),
        "styles": cells.parts("styles"),
        "main_artists": col("typed_artists"),
        "link": links.link_of("catalog_url"),
    }


@cache
def _derived_fields() -> dict[str, Column]:
    return {
        "album_artwork_url": artwork.image_url("album_artwork_url"),
        "dropped": isnotnull("note"),
        "listened": isnotnull("score"),
        "listened_at": col("listened_on").cast("timestamp_ntz"),
    }


def catalog_entries(df: DataFrame) -> DataFrame:
    """Return the valid rows as typed entries with their listening status and link."""
    return (
        filter_valid_rows(df)
        .select(*ROW_KEYS, *alias_columns(_entry_fields()))
        .withColumns(_derived_fields())
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their code, message and all raw cells."""
    message = coalesce(
        *[
            when(col("code") == code, format_string(template, cells.stored(cell)))
            for code, (cell, template) in _MESSAGES.items()
        ]
    )
    rejected = validate_rows(df).filter(isnotnull("code"))
    return rejected.select(*ROW_KEYS, "code", message.alias("message"), *SHEET_CELLS)


def warning_conditions() -> dict[str, Column]:
    """Return warning predicates for valid rows. They need the `validate_rows` columns and `link`."""
    is_unscored = isnull("typed_score")
    return {
        "unexpected_score": is_unscored & isnull("typed_note") & ~is_unrated(),
        "score_out_of_range": ~is_unscored
        & isnull(cells.valid_score_or_null("typed_score")),
        "default_year": cells.value("release_year") == "",
        "no_artwork": ~artwork.is_image_formula(cells.value("album_artwork")),
        "unknown_link": links.is_unrecognized_url("catalog_url", "link"),
        "padded_link": links.is_padded("catalog_url"),
    }


def summarize_sheet_validation(df: DataFrame) -> DataFrame:
    """Return each sheet's row `count`, rejected_rows, first_row_id and first_code."""
    rejected_id = when(isnotnull("code"), col("row_id"))
    return (
        validate_rows(df)
        .groupBy("sheet_id", "code")
        .agg(count("*").alias("count"), F.min(rejected_id).alias("row_id"))
        .groupBy("sheet_id")
        .agg(
            F.sum("count").alias("count"),
            F.sum(when(isnotnull("code"), col("count"))).alias("rejected_rows"),
            F.min("row_id").alias("first_row_id"),
            min_by("code", "row_id").alias("first_code"),
        )
    )


def filter_failed_summaries(summaries: DataFrame) -> DataFrame:
    """Keep the validation summaries of sheets with rejected rows."""
    return summaries.filter(col("rejected_rows") > 0).drop("count")


def find_failing_sheets(df: DataFrame) -> DataFrame:
    """Return sheets with rejected rows: sheet_id, rejected_rows, first_row_id and first_code."""
    return filter_failed_summaries(summarize_sheet_validation(df))


def is_unrated() -> Column:
    """Check whether a raw row is unrated. Any text in the score cell counts as rated."""
    return cells.value("score") == ""
