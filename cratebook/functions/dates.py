"""Helpers for spreadsheet serial dates, date strings and years. None uses the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    datediff,
    lit,
    make_date,
    replace,
    substring,
    when,
)

from cratebook.functions.cells import ColumnOrName, to_column

# Spreadsheets count days from this epoch, but include the nonexistent 1900-02-29 (serial 60).
SERIAL_EPOCH = date(1899, 12, 30)
PHANTOM_LEAP_DAY = 60
# Serial numbers for 0001-01-01 and 9999-12-31.
MIN_SERIAL, MAX_SERIAL = -693594, 2958465


def _serial_epoch() -> Column:
    return lit(SERIAL_EPOCH.isoformat()).cast("date")


def serial_to_date(serial: ColumnOrName) -> Column:
    """Convert a serial number to a date, or return null outside the years 1 to 9999."""
    serial = to_column(serial)
    days = serial + (serial < PHANTOM_LEAP_DAY).cast("int")
    return when(serial.between(MIN_SERIAL, MAX_SERIAL), date_add(_serial_epoch(), days))


def days_since_epoch(date_col: ColumnOrName) -> Column:
    """Return the days since `SERIAL_EPOCH`, which is how the sheet service stores entered dates."""
    return datediff(date_col, _serial_epoch())


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date. Return null for invalid dates, including year 0."""
    text = to_column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def normalize_date_text(date_text: ColumnOrName) -> Column:
    """Normalize a catalog date string to YYYY-MM-DD, defaulting an unknown month or day to 01.

    Return null unless the text is only a year or starts with a full date. The result is not
    guaranteed to be a valid calendar date.
    """
    date_text = to_column(date_text)
    is_year_only = date_text.rlike(r"\A[0-9]{4}\z")
    has_full_date = date_text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(is_year_only, concat(date_text, lit("-01-01"))).when(
        has_full_date, replace(substring(date_text, 1, 10), lit("-00"), lit("-01"))
    )


def year_start_date(year: ColumnOrName) -> Column:
    """Return January 1 of the year, or null outside the years 1 to 9999."""
    year = to_column(year)
    return when(year.between(1, 9999), make_date(year, lit(1), lit(1)))


def valid_year_or_null(year: ColumnOrName) -> Column:
    """Return the year if it has four digits, otherwise null.

    Sheets and the catalog use 1 and 0 as placeholders for an unknown year.
    """
    year = to_column(year)
    return when(year.between(1000, 9999), year)


def decade(year: ColumnOrName) -> Column:
    """Round the year down to its decade, or return null if the year is unknown."""
    return valid_year_or_null(year) - to_column(year) % 10
