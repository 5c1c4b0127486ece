"""Access to a job's input and output tables."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cratebook.errors import EmptyInputError, MissingTableError
from cratebook.operators.frequent import HotLinks, find_hot_links
from cratebook.operators.joins import literal_table
from cratebook.sources.dump_files import read_dump_files
from cratebook.sources.folders import Folder
from cratebook.sources.schemas import INPUT_SCHEMAS
from cratebook.sources.scratch import new_scratch_path, new_intermediate_path
from cratebook.sources.sheet_files import read_sheet_files
from cratebook.sources.slices import SliceFolders
from cratebook.sources.tables import PARQUET, BucketSpec, FileFormat, Table

log = logging.getLogger(__name__)

# Reader options for input CSV. A malformed record fails the job instead of shifting its columns.
INPUT_CSV_OPTIONS = {"escape": '"', "multiLine": "true", "mode": "FAILFAST"}
# Tables that may arrive as a directory of individual files: table -> (directory name, reader).
_FILE_FOLDERS = {
    "sheet_rows": ("sheets", read_sheet_files),
    "dump_files": ("dumps", read_dump_files),
}
_BUCKETS_FILE = "_buckets"


class Workspace:
    """Read-only input tables in `data_dir` and output tables in `out_dir`.

    Jobs that share an `out_dir` see each other's writes. The sheets and the artwork map apply those
    writes on top of the input tables, which must therefore stay in place. Without an `out_dir`, a
    job writes to a new directory under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._given_out_dir = out_dir

    @cached_property
    def out_dir(self) -> str:
        """The output directory."""
        path = str(self._given_out_dir or new_scratch_path(self.spark, "run")).rstrip(
            "/"
        )
        log.info("outputs are in %s", path)
        return path

    def has(self, name: str) -> bool:
        """Return whether the input table exists as Parquet or CSV."""
        file_names = Folder(self.spark, self.data_dir).names()
        return f"{name}.parquet" in file_names or f"{name}.csv" in file_names

    def no_rows(self, schema: str) -> DataFrame:
        """Return a DataFrame that the optimiser recognises as an empty relation."""
        return literal_table(self.spark, [], schema).limit(0)

    def optional(self, name: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame if it is missing."""
        return (
            self.delivered(name)
            if self.has(name)
            else self.no_rows(INPUT_SCHEMAS[name])
        )

    def delivered(self, name: str) -> DataFrame:
        """Read `NAME.parquet`, or else quoted, headerless `NAME.csv`, with its declared schema.

        If neither exists, sheet rows fall back to a `sheets` directory with one CSV file per sheet,
        and dumps to a `dumps` directory with one JSON file per dump.
        """
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        file_names = Folder(self.spark, self.data_dir).names()
        if f"{name}.parquet" in file_names:
            return reader.parquet(f"{self.data_dir}/{name}.parquet")
        if f"{name}.csv" in file_names:
            return reader.options(**INPUT_CSV_OPTIONS).csv(
                f"{self.data_dir}/{name}.csv"
            )
        subdir, read_files = _FILE_FOLDERS.get(name, (None, None))
        if subdir in file_names:
            return read_files(self.spark, f"{self.data_dir}/{subdir}")
        raise MissingTableError(f"{self.data_dir}/{name}.parquet")

    def arriving(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet input table as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.data_dir}/{{{name}.parquet}}")

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        initial: DataFrame | None = None,
        file_format: FileFormat = PARQUET,
    ) -> Table:
        """Return the named output table."""
        return Table(self.spark, f"{self.out_dir}/{name}", key, initial, file_format)

    def buckets(self, *bucket_cols: str) -> BucketSpec:
        """Return a spec on these columns with the bucket count shared across `out_dir`."""
        return BucketSpec(list(bucket_cols), self._bucket_total)

    @cached_property
    def _bucket_total(self) -> int:
        # Pinned by the first stream: its shuffle partitions if set, else its default parallelism.
        folder = Folder(self.spark, self.out_dir)
        if _BUCKETS_FILE not in folder.names():
            parallelism = str(self.spark.sparkContext.defaultParallelism)
            folder.create(
                _BUCKETS_FILE,
                self.spark.conf.get("spark.sql.shuffle.partitions", parallelism),
            )
        return int(folder.read_text(_BUCKETS_FILE))

    def bucketed(
        self, name: str, bucket_cols: Sequence[str], key: Sequence[str] = ()
    ) -> Table:
        """Return a bucketed output table, so a micro-batch touches only the files for its keys."""
        return self.table(name, key).in_buckets(self.buckets(*bucket_cols))

    def snapshot(self, df: DataFrame, bucket_cols: Sequence[str]) -> Table:
        """Materialise `df` as a bucketed intermediate table for one run's micro-batch lookups."""
        return Table(
            self.spark, new_intermediate_path(self.spark), initial=df
        ).in_buckets(self.buckets(*bucket_cols))

    def open(self, name: str) -> Table:
        """Open an existing output table by name, without specifying its key or file format."""
        if name == "sheet_rows":
            return self.sheets
        if name == "artwork_map":
            return self.artwork_map
        return Table.open(self.spark, f"{self.out_dir}/{name}")

    def save(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite an output table with `df` and return the written rows."""
        return self.table(name).replace(df, label)

    @cached_property
    def sheets(self) -> Table:
        """The listeners' sheets."""
        return self.table("sheet_rows", ["row_id"], self.delivered("sheet_rows"))

    @cached_property
    def artwork_map(self) -> Table:
        """The covers that have been copied to the image store. Empty if there is no store."""
        return self.table("artwork_map", ["item_key"], self.optional("artwork_map"))

    @cached_property
    def slices(self) -> SliceFolders:
        """The published CSV slices."""
        return SliceFolders(self.spark, f"{self.out_dir}/slices")

    def sheet_rows(self, required: bool = False) -> DataFrame:
        """Read the current rows of all sheets. Raise EmptyInputError if `required` and empty."""
        df = self.sheets.read()
        if required and df.isEmpty():
            raise EmptyInputError(f"the sheets in {self.data_dir} have no rows")
        return df

    @cached_property
    def hot_links(self) -> HotLinks:
        """The few links that are frequent enough in the sheets to skew joins and need salting."""
        return find_hot_links(self.sheet_rows())
