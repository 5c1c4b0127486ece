"""Input table schemas and sheet column groups."""

from typing import Literal, get_args

ROW_KEYS = ("row_id", "sheet_id")
# The eleven cells of a sheet row, from left to right.
SHEET_CELLS = (
    "score",
    "album_name",
    "cover_artists",
    "release_year",
    "listened_on",
    "reasons",
    "album_artwork",
    "catalog_url",
    "main_artists",
    "genres",
    "styles",
)
SHEET_COLUMNS = (*ROW_KEYS, *SHEET_CELLS)
# Rating cells are set only by the listener. The update job may overwrite the descriptive cells.
RATING_CELLS = ("score", "listened_on")
DESCRIPTIVE_CELLS = tuple(cell for cell in SHEET_CELLS if cell not in RATING_CELLS)
# Cells that identify an entry when it has no link.
NAME_CELLS = ("album_name", "cover_artists", "release_year")
# Cells containing lists of tags used to look up entries.
Descriptor = Literal["reasons", "genres", "styles"]
DESCRIPTOR_CELLS = get_args(Descriptor)
# Cells included in a published list or slice.
LIST_CELLS = tuple(cell for cell in DESCRIPTIVE_CELLS if cell != "album_artwork")

# Schema of an exported entry.
ENTRY_FIELDS = {
    "score": "double",
    "note": "string",
    "listened_on": "date",
    "album_name": "string",
    "cover_artists": "string",
    "release_year": "int",
    "album_artwork_url": "string",
    "catalog_url": "string",
    "reasons": "array<string>",
    "genres": "array<string>",
    "styles": "array<string>",
    "main_artists": "array<bigint>",
}

# Schema of a catalog record.
RECORD_FIELDS = {
    "title": "string",
    "year": "int",
    "released": "string",
    "main_release": "bigint",
    "master_id": "bigint",
    "artists": "array<struct<id bigint, name string>>",
    "images": "array<struct<uri string>>",
    "genres": "array<string>",
    "styles": "array<string>",
}


def ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of field names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


INPUT_SCHEMAS = {
    "sheet_rows": f"row_id bigint, sheet_id bigint, {ddl(dict.fromkeys(SHEET_CELLS, 'string'))}",
    "sheet_pulls": "sheet_id bigint, pulled_at timestamp_ntz, row_no int, cells array<string>",
    "catalog_records": (
        "fetch_id bigint, url string, fetched_at timestamp_ntz,"
        f" metadata struct<{ddl(RECORD_FIELDS)}>"
    ),
    "catalog_responses": (
        "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, payload string"
    ),
    "add_requests": (
        "request_id bigint, sheet_id bigint, catalog_url string, reason string,"
        " requested_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "mark_requests": (
        "request_id bigint, sheet_id bigint, catalog_url string, album_name string,"
        " cover_artists string, release_year int, score double, date_text string,"
        " requested_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "artwork_map": "item_key string, object_key string, missing boolean",
    "image_downloads": (
        "download_id bigint, image_url string, override_key string, http_status int,"
        " downloaded_at timestamp_ntz"
    ),
    # The last two columns are optional and describe dumps split across multiple rows.
    "dump_files": (
        "dump_id bigint, sheet_id bigint, exported_at timestamp_ntz, json_text string,"
        " parts int, entries_before int"
    ),
    "list_lines": "line_id bigint, file_name string, line_text string",
}
