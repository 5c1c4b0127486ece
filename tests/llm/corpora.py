"""Small test corpora. All texts, insults and credentials here are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratebook.llm.documents import read_table
from cratebook.sql_specs import load_spec

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int, quality int",
    "benchmark": "item_id long, text string",
}
# Extra columns added to every table to test for collisions with the operators' column names.
CONFLICTING_COLUMNS = (
    "row row_key block bucket count score label words token position kept start topic doc size"
).split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "ung keit sch ein ber lich ü ß pf zu".split(),
    "es": "ción ñ ado que os rr í ue ja mente".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def edited(text: str, num_edits: int, seed: int = 0) -> str:
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


# Null and blank texts, a duplicate row, a duplicate ID, null IDs, and a very long text.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "Twice  the SAME row"),
    (9004, "Twice  the SAME row"),
    (9005, "one of two texts"),
    (9005, "É another\xa0text with that id \N{CRESCENT MOON}"),
    (None, "a text without an id"),
    (None, None),
    (-7, "12 34 !!"),
    (2**62, prose(99, 40_000)),
]


class Corpus:
    """A directory of multi-file Parquet tables. Missing trailing fields are padded with nulls."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, **tables: Iterable[Sequence]
    ):
        self.spark, self.path = spark, str(data_dir)
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [
                dict(zip(schema.names, row, strict=False))
                for row in tables.get(name, ())
            ]
            (data_dir / f"{name}.parquet").mkdir(parents=True)
            for part in range(3):
                table = pa.Table.from_pylist(rows[part::3], schema)
                for column in CONFLICTING_COLUMNS:
                    table = table.append_column(column, pa.repeat("clash", len(table)))
                pq.write_table(table, data_dir / f"{name}.parquet/part-{part}.parquet")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    @property
    def docs(self) -> DataFrame:
        return self.table("documents")

    def run(self, query) -> DataFrame:
        return query(self.spark, self.path)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by a null-safe key that tolerates floating-point rounding errors."""

    def sort_key(row: tuple) -> str:
        return repr(
            [round(value, 3) if isinstance(value, float) else value for value in row]
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(result_df: DataFrame, data_dir: str, spec_name: str) -> None:
    """Assert that the result's leading columns match the named SQL spec run in DuckDB."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        reference = conn.sql(load_spec(spec_name))
        columns = reference.columns
        expected_rows = sort_rows(reference.fetchall())
    assert expected_rows and result_df.columns[: len(columns)] == columns
    for actual, expected in zip(
        sort_rows(result_df.select(*columns).collect()), expected_rows, strict=True
    ):
        assert actual == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in expected
        )
