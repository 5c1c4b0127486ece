"""Deduplicate ratings to one score per sheet and work, and split them into train and test sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from cratebook.functions import cells
from cratebook.operators.joins import first_per_key
from cratebook.operators.ordering import number_rows

# The last 1/N of each sheet's rows is held out as the test set.
HOLD_OUT_EVERY = 5


def first_ratings(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first valid score per sheet and link, with `extra_columns` from the same row."""
    ratings = entries.filter(
        isnotnull("link") & cells.valid_score_or_null("score").isNotNull()
    )
    ratings = ratings.select(
        "sheet_id", "link", "row_id", "score", "listened_on", *extra_columns
    )
    return first_per_key(ratings, ["sheet_id", "link"], ["row_id"])


def hold_out_last(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `is_test`, true for the last fifth of each sheet's rows."""
    numbered = number_rows(rows, ["sheet_id"], order, "_place", total="_total")
    position_from_end = col("_total") - col("_place") + 1
    is_test = position_from_end * HOLD_OUT_EVERY <= col("_total")
    return numbered.select(*rows.columns, is_test.alias("is_test"))


def split_ratings(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ratings with `is_test`, split chronologically to prevent temporal leakage."""
    return hold_out_last(
        first_ratings(entries, *extra_columns), ["listened_on", "row_id"]
    )
