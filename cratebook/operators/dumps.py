"""Parse, validate and serialize dumps: sheet exports stored as JSON arrays of entries.

A large sheet's dump may span several rows with the same dump_id. Each row holds its own JSON array,
the total number of `parts` and its entry offset in `entries_before`.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    forall,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    nvl,
    posexplode,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cratebook.functions import dates, json_values
from cratebook.operators.columns import with_columns_once, alias_columns
from cratebook.operators.joins import anti_join, lookup
from cratebook.operators.ordering import concat_in_order, number_rows, position_to_page
from cratebook.sources.schemas import ENTRY_FIELDS, ddl
from cratebook.sources.scratch import materialize

_NULLABLE_FIELDS = ("score", "note", "listened_on", "catalog_url")
_DUMP_SCHEMA = f"array<struct<{ddl(dict.fromkeys(ENTRY_FIELDS, 'variant'))}>>"


def _cast_entry(raw: Column) -> Column:
    def cast_field(name: str, dtype: str) -> Column:
        if dtype == "date":
            return dates.parse_iso_date(json_values.typed(raw[name], "string"))
        return json_values.typed(raw[name], dtype)

    return struct(
        *alias_columns(
            {name: cast_field(name, dtype) for name, dtype in ENTRY_FIELDS.items()}
        )
    )


def _is_valid_entry(raw: Column, entry: Column) -> Column:
    def is_valid_field(name: str, dtype: str) -> Column:
        is_present = isnotnull(entry[name])
        if name in _NULLABLE_FIELDS:
            return is_present | is_variant_null(raw[name])
        if dtype.startswith("array"):
            return is_present & forall(entry[name], lambda item: item.isNotNull())
        return is_present

    return reduce(
        and_, [is_valid_field(name, dtype) for name, dtype in ENTRY_FIELDS.items()]
    )


def validate_dumps(dumps: DataFrame) -> DataFrame:
    """Parse valid dumps into typed `entries`; invalid ones keep their raw text and get a `cause`.

    A multipart dump is valid only if all of its parts are present and valid.
    """
    parsed = dumps.withColumn("_raw", json_values.parse("json_text", _DUMP_SCHEMA))
    typed = with_columns_once(parsed, entries=transform("_raw", _cast_entry))
    all_entries_valid = ~array_contains(
        zip_with("_raw", "entries", _is_valid_entry), False
    )
    cause = (
        when(isnull("json_text"), "no_text")
        .when(~json_values.is_array("json_text"), "no_complete_array")
        .when(~coalesce(all_entries_valid, lit(False)), "bad_entry")
    )
    is_valid = isnull("cause")
    is_multipart = col("parts") > 1
    raw_text = when(~is_valid | is_multipart, col("json_text"))
    validated = materialize(
        with_columns_once(typed, cause=cause)
        .withColumn("json_text", raw_text)
        .drop("_raw")
    )

    part_counts = count("*"), count_distinct("entries_before")
    is_complete = (part_counts[0] == F.max("parts")) & (
        part_counts[1] == F.max("parts")
    )
    dump_error = coalesce(F.min("cause"), when(~is_complete, "wrong_parts")).alias(
        "verdict"
    )
    errors = validated.filter(is_multipart).groupBy("dump_id").agg(dump_error).dropna()
    joined = lookup(validated, errors, ["dump_id"]).withColumn(
        "cause", nvl("cause", "verdict")
    )
    return joined.select(
        "dump_id",
        "sheet_id",
        "exported_at",
        zeroifnull("entries_before").alias("entries_before"),
        "cause",
        when(is_valid, col("entries")).alias("entries"),
        when(~is_valid, col("json_text")).alias("json_text"),
    )


def dump_entries(validated: DataFrame) -> DataFrame:
    """Explode valid dumps into one row per entry, numbered from 1 within each dump."""
    exploded = validated.select("*", posexplode("entries").alias("position", "entry"))
    entry_no = (col("entries_before") + col("position") + 1).alias("entry_no")
    return exploded.select("dump_id", entry_no, "sheet_id", "exported_at", "entry.*")


def serialize_entries(
    entries: DataFrame, sheets: DataFrame, exported_at: Column, entries_per_part: int
) -> DataFrame:
    """Serialize typed entries into one dump for each of the `sheets`, preserving row order."""
    entry = struct(*sorted(ENTRY_FIELDS)).alias("entry")
    entry_structs = entries.select("sheet_id", "row_id", entry)
    numbered = number_rows(entry_structs, ["sheet_id"], ["row_id"], total="total")
    json_objects = concat_in_order(
        to_json("entry", {"ignoreNullFields": "false"}), "place", ","
    )
    offset = (position_to_page("place", entries_per_part) - 1) * entries_per_part
    parts = numbered.groupBy(
        "sheet_id",
        position_to_page("total", entries_per_part).alias("parts"),
        offset.alias("before"),
    ).agg(json_objects.alias("objects"))
    empty_sheets = anti_join(
        sheets.select("sheet_id").distinct(), numbered, ["sheet_id"]
    )
    return parts.unionByName(empty_sheets, allowMissingColumns=True).select(
        shiftrightunsigned(xxhash64("sheet_id", exported_at), 1).alias("dump_id"),
        "sheet_id",
        exported_at.alias("exported_at"),
        concat(lit("["), nvl("objects", lit("")), lit("]")).alias("json_text"),
        nvl("parts", lit(1)).cast("int").alias("parts"),
        zeroifnull("before").cast("int").alias("entries_before"),
    )
