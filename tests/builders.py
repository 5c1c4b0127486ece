"""Builders for small test tables. All titles, names and addresses are fictional."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratebook.functions.links import MASTER_PREFIX, RELEASE_PREFIX
from cratebook.jobs import Job
from cratebook.sources.schemas import (
    ENTRY_FIELDS,
    INPUT_SCHEMAS,
    LIST_CELLS,
    SHEET_CELLS,
)
from cratebook.sources.workspace import Workspace

JULY = datetime(2024, 7, 1)
BULK_BYTES = 2_000_000


class Delivery:
    """Input and output directories for a test. Input tables start empty and grow file by file."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.data_dir = str(root / "data")
        self.out_dir = str(root / "out")
        self._files = Counter()
        for name in INPUT_SCHEMAS:
            Path(self.data_dir, f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables: list[dict]) -> "Delivery":
        """Add a Parquet file to each given table, with a later mtime than its earlier files."""
        for name, rows in tables.items():
            self._files[name] += 1
            path = f"{self.data_dir}/{name}.parquet/part-{self._files[name]}.parquet"
            schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            pq.write_table(pa.Table.from_pylist(rows, schema), path)
            mtime = JULY.timestamp() + self._files[name]
            os.utime(path, (mtime, mtime))
        return self

    def run(self, job: Job, **options) -> DataFrame:
        return job(self.spark, self.data_dir, self.out_dir, **options)

    @property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, self.data_dir, self.out_dir)

    def output(self, name: str) -> DataFrame:
        return self.workspace.open(name).read()


def master(number: int | str) -> str:
    return f"{MASTER_PREFIX}{number}"


def release(number: int | str) -> str:
    return f"{RELEASE_PREFIX}{number}"


def at(**offset: float) -> datetime:
    return JULY + timedelta(**offset)


def row(row_id: int, sheet_id: int = 1, **cells: str | None) -> dict:
    return {
        "row_id": row_id,
        "sheet_id": sheet_id,
        **dict.fromkeys(SHEET_CELLS, ""),
        **cells,
    }


def bulky_rows() -> list[dict]:
    """Build valid rows on ten sheets, with `BULK_BYTES` of incompressible `styles` in total."""
    rng = Random(1)
    cells = {"album_name": "Tide", "release_year": "1999", "reasons": "Prize"}
    return [
        row(n, n % 10, styles=rng.randbytes(BULK_BYTES // 400).hex(), **cells)
        for n in range(200)
    ]


def record_fields(**fields) -> dict:
    defaults = {"title": "Tide", "year": 1999, "main_release": 900}
    return {**defaults, "artists": [{"id": 5, "name": "Ola"}], **fields}


def record(
    fetch_id: int, url: str, fetched_at: datetime = at(days=-1), **fields
) -> dict:
    metadata = record_fields(**fields)
    return {
        "fetch_id": fetch_id,
        "url": url,
        "fetched_at": fetched_at,
        "metadata": metadata,
    }


def response(
    response_id: int,
    url: str,
    fetched_at: datetime = JULY,
    http_status: int = 200,
    **fields,
) -> dict:
    return {
        "response_id": response_id,
        "url": url,
        "fetched_at": fetched_at,
        "http_status": http_status,
        "payload": json.dumps(record_fields(**fields)),
    }


def request(
    request_id: int,
    url: str | None,
    requested_at: datetime = JULY,
    sheet_id: int = 1,
    **columns,
) -> dict:
    """Build an add request, or a rating request if a score is given."""
    return {
        "request_id": request_id,
        "sheet_id": sheet_id,
        "catalog_url": url,
        "requested_at": requested_at,
        "received_at": requested_at,
        **columns,
    }


def sheet_pull_rows(sheet_id: int, pulled_at: datetime, *data_rows: list) -> list[dict]:
    return [
        {"sheet_id": sheet_id, "pulled_at": pulled_at, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate([list(SHEET_CELLS), *data_rows], 1)
    ]


def download(
    download_id: int, url: str, key: str | None = None, status: int | None = 200
) -> dict:
    return {
        "download_id": download_id,
        "image_url": url,
        "override_key": key,
        "http_status": status,
        "downloaded_at": JULY,
    }


def quoted_line(cells: list[str]) -> str:
    return ",".join('"' + cell.replace('"', '""') + '"' for cell in cells)


def line(line_id: int, file_name: str, **cells: str) -> dict:
    text = quoted_line([cells.get(name, "") for name in LIST_CELLS])
    return {"line_id": line_id, "file_name": file_name, "line_text": text}


def dump_entry(**fields) -> dict:
    """Build a JSON dump entry, overriding the defaults with `fields`."""
    list_defaults = dict.fromkeys(["reasons", "genres", "styles", "main_artists"], [])
    string_defaults = dict.fromkeys(
        ["album_name", "cover_artists", "album_artwork_url"], ""
    )
    return (
        dict.fromkeys(ENTRY_FIELDS)
        | list_defaults
        | string_defaults
        | {"release_year": 1999}
        | fields
    )
