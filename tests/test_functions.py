"""Test the cell-level column functions against hand-computed examples."""

import sys
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import decode, length, lpad, unhex

from cratebook.functions import artwork, cells, dates
from cratebook.functions.records import artist_name
from tests.builders import master


def test_trim_and_is_blank_agree_on_whitespace(spark):
    code_points = spark.range(sys.maxunicode + 1).filter(
        "id NOT BETWEEN 55296 AND 57343"
    )
    char_col = decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32")
    characters = code_points.select(char_col.alias("text")).filter(length("text") == 1)
    for is_space in (cells.is_blank("text"), cells.trim("text") == ""):
        assert {row.text for row in characters.filter(is_space).collect()} == set(
            cells.WHITE_SPACE
        )


def test_serial_to_date_handles_1900_leap_year_bug(spark):
    expected = {
        43515: date(2019, 2, 19),
        59: date(1900, 2, 28),
        60: date(1900, 2, 28),
        61: date(1900, 3, 1),
        -693594: date.min,
        2958465: date.max,
        -693595: None,
        2**31 - 1: None,
    }
    serials = spark.createDataFrame([(serial,) for serial in expected], "serial int")
    assert (
        dict(serials.select("serial", dates.serial_to_date("serial")).collect())
        == expected
    )


def test_item_keys_keep_only_ascii(spark):
    entries = [
        ('=T("12")', "A", "2014", master(75)),
        (" \t国境", "é b", "", " "),
        ("", "", "", ""),
    ]
    df = spark.createDataFrame(
        entries, "title string, artists string, year string, url string"
    )
    keys = df.select(artwork.item_key(*df.columns)).collect()
    assert [key for (key,) in keys] == ["t12_a_2014_75", "__b", ""]
