"""Versioned, crash-safe output tables: every write goes to a new numbered commit directory."""

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cratebook.errors import MissingTableError
from cratebook.operators.joins import semi_join, lookup
from cratebook.sources.folders import Folder

log = logging.getLogger(__name__)

# Compact a table or bucket once it spans more than this many commits, to keep reads cheap.
MAX_PARTIAL_COMMITS = 16
_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options used for both reads and writes."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})
QUOTED_CSV = FileFormat(
    "csv",
    {
        "quoteAll": "true",
        "escape": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def validate_label(label: str) -> str:
    """Return the label, or raise ValueError if it is not safe to use in a file name."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
        raise ValueError(f"{label!r} can't be part of a file name")
    return label


class Commit(NamedTuple):
    """A completed write. `kind` is 'replace', 'append', 'upsert' or (bucket-level) 'rewrite'."""

    number: int
    kind: str
    label: str


class BucketSpec(NamedTuple):
    """Hash partitioning of rows into `total` buckets on the `by` columns."""

    by: list[str]
    total: int

    def number(self) -> Column:
        """Return the expression that computes a row's `bucket` number."""
        return pmod(xxhash64(*self.by), self.total).cast("int").alias("bucket")

    def holding(self, df: DataFrame) -> list[str]:
        """Return the directory names of the buckets that the rows of `df` hash to."""
        return [
            f"bucket={row.bucket}"
            for row in df.select(self.number()).distinct().collect()
        ]


@dataclass
class Table:
    """A single-writer table stored as a directory of immutable commits.

    Rows are written to `commit=N/` and become visible only once `_commits/` has a marker for N.
    Readers never see an incomplete write, earlier versions stay readable, and nothing is deleted.
    A write whose label is already committed is skipped, which makes retries idempotent.

    Every write returns its commit's rows, read back from storage. `key` lists the columns that
    upserts match on; it need not be unique. `initial` is the base data for appends and upserts
    until the table is replaced. It is read in place, not copied.

    Replacing a table that has `buckets` partitions it as `commit=N/bucket=B/`. Later incremental
    writes from any job preserve that layout, and reads with `near` prune unrelated buckets.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    initial: DataFrame | None = None
    file_format: FileFormat = PARQUET
    buckets: BucketSpec | None = None
    # Input columns that sort the rows within and across files. They are dropped before writing.
    order: Sequence[str] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table with the key and file format recorded in its latest commit."""
        table = cls(spark, path)
        if not (commits := table.commits()):
            raise MissingTableError(path)
        layout = table._layout(commits[-1])
        return cls(
            spark, path, layout["key"], file_format=FileFormat(**layout["format"])
        )

    def in_buckets(self, buckets: BucketSpec) -> "Table":
        """Return this table with the given bucketing, rewriting data stored in another layout."""
        table = replace(self, buckets=buckets)
        commits = self.commits()
        if (commits or self.initial is not None) and self._bucketing(commits)[
            0
        ] != buckets:
            table.replace(self.read())
        return table

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        markers = (name.split(".", 2) for name in self._markers().names())
        return sorted(
            Commit(int(number), kind, label) for number, kind, label in markers
        )

    def find(self, label: str) -> Commit | None:
        """Return the commit with this label, or None if there is none."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def folder(self, commit: Commit) -> str:
        """Return the path of the commit's directory."""
        return f"{self.path}/commit={commit.number}"

    def rows_of(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single commit."""
        schema = self._schema(commit)
        return self._reader(schema).load(self.folder(commit)).select(*schema.names)

    def read(
        self, up_to: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version of the table, or the version as of commit number `up_to`.

        If `near` is given, buckets that none of its rows hash to may be pruned.
        """
        live_commits = self._live_commits(up_to)
        if not live_commits:
            if self.initial is None:
                raise MissingTableError(self.path)
            return self.initial
        buckets, _ = self._bucketing(live_commits)
        return self._merged(
            live_commits,
            buckets.holding(near) if buckets and near is not None else None,
        )

    def matching(self, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the stored rows that match `keys_df` on the join keys `on`."""
        return semi_join(self.read(near=keys_df), keys_df, on)

    def together_with(self, incoming_df: DataFrame) -> DataFrame:
        """Union the incoming rows with the stored rows that share their keys, ready for merging."""
        if self.initial is None and not self.commits():
            return incoming_df
        return incoming_df.unionByName(self.matching(incoming_df, self.key))

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the whole table with `df`."""
        return self._write(df, "replace", label)

    def rewrite(
        self, df: DataFrame, near: DataFrame | None, label: str | None
    ) -> DataFrame:
        """Overwrite the buckets of `near` with `df`, or the whole table if `near` is None."""
        if near is None:
            return self.replace(df, label)
        return self._write(df, "rewrite", label, self.buckets.holding(near))

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` to the table."""
        self._fold(whole=False)
        return self._write(df, "append", label)

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert `df`, replacing all stored rows that have a matching key."""
        if self.initial is None and not self.commits():
            return self.replace(df, label)
        self._fold(whole=True)
        return self._write(df, "upsert", label)

    def restore(self, commit_number: int) -> DataFrame:
        """Restore the version as of the given commit, or the initial rows for commit 0."""
        return self.replace(self.read(up_to=commit_number))

    def _fold(self, whole: bool) -> None:
        """Compact buckets that span too many commits; with `whole`, unbucketed tables too."""
        live_commits = self._live_commits()
        buckets, bucket_commits = self._bucketing(live_commits)
        if fragmented := [
            name
            for name in bucket_commits
            if len(bucket_commits[name]) > MAX_PARTIAL_COMMITS
        ]:
            self._write(
                self._merged(live_commits, fragmented), "rewrite", None, fragmented
            )
        elif whole and not buckets and len(live_commits) > MAX_PARTIAL_COMMITS:
            self.replace(self.read())

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        rewritten_buckets: Sequence[str] = (),
    ) -> DataFrame:
        if label is not None and (existing_commit := self.find(validate_label(label))):
            return self.rows_of(existing_commit)
        prior_commits = [] if kind == "replace" else self.commits()
        buckets, bucket_commits = (
            self._bucketing(prior_commits) if prior_commits else (self.buckets, {})
        )
        commit = Commit(self._next_number(), kind, label or "unlabelled")
        folder = Folder(self.spark, self.folder(commit))
        self._save(df, buckets, folder.path)

        bucket_commits = {
            name: numbers
            for name, numbers in bucket_commits.items()
            if name not in rewritten_buckets
        }
        for name in folder.names() if buckets else ():
            if name.startswith("bucket="):
                bucket_commits.setdefault(name, []).append(commit.number)
        layout = {
            "schema": df.drop(*self.order).schema.jsonValue(),
            "key": list(self.key),
            "format": asdict(self.file_format),
            "buckets": buckets,
            "parts": bucket_commits,
        }
        folder.create(_LAYOUT_FILE, json.dumps(layout))
        self._markers().create(".".join(map(str, commit)))
        log.info("committed %s (%s)", folder.path, kind)
        return self.rows_of(commit)

    def _save(self, df: DataFrame, buckets: BucketSpec | None, commit_dir: str) -> None:
        partition_cols = ["bucket"] if buckets else []
        if buckets:
            df = df.select("*", buckets.number())
        if self.order:
            df = df.orderBy(*partition_cols, *self.order).drop(*self.order)
        elif buckets:
            df = df.hint("rebalance", "bucket")
        file_format = self.file_format
        df.write.save(
            commit_dir,
            file_format.name,
            partitionBy=partition_cols,
            **file_format.options,
        )

    def _merged(
        self, live_commits: Sequence[Commit], bucket_names: Sequence[str] | None
    ) -> DataFrame:
        """Merge the commits on read, scanning the named buckets, or all buckets if None."""
        buckets, bucket_commits = self._bucketing(live_commits)
        commits_by_path = {self.folder(commit): commit for commit in live_commits}
        if buckets:
            commits_by_number = {commit.number: commit for commit in live_commits}
            commits_by_path = {
                f"{self.folder(commits_by_number[number])}/{name}": commits_by_number[
                    number
                ]
                for name in (bucket_commits if bucket_names is None else bucket_names)
                for number in bucket_commits.get(name, ())
            }
        schema = (
            self._schema(live_commits[-1])
            if self.initial is None
            else self.initial.schema
        )
        df = self._scan(list(commits_by_path), schema)
        if self.initial is not None and live_commits[0].kind != "replace":
            df = df.unionByName(self.initial.withColumn("commit", lit(0)))
        if upsert_paths := [
            path for path, commit in commits_by_path.items() if commit.kind == "upsert"
        ]:
            upserts_by_key = self._scan(upsert_paths, schema).groupBy(*self.key)
            df = lookup(
                df, upserts_by_key.agg(F.max("commit").alias("_newest")), self.key
            )
            df = df.filter(isnull("_newest") | (col("commit") >= col("_newest")))
        return df.select(*schema.names)

    def _next_number(self) -> int:
        # Interrupted writes leave directories without a marker, and their numbers can't be reused.
        names = Folder(self.spark, self.path).names()
        used_numbers = [
            int(name.removeprefix("commit="))
            for name in names
            if name.startswith("commit=")
        ]
        return max(used_numbers, default=0) + 1

    def _live_commits(self, up_to: int | None = None) -> list[Commit]:
        commits = [
            commit
            for commit in self.commits()
            if up_to is None or commit.number <= up_to
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == "replace"),
            default=0,
        )
        return commits[start:]

    def _bucketing(
        self, commits: Sequence[Commit]
    ) -> tuple[BucketSpec | None, dict[str, list[int]]]:
        """Return the bucket spec and each bucket's commit numbers as of the last given commit."""
        layout = self._layout(commits[-1]) if commits else {}
        return layout.get("buckets") and BucketSpec(*layout["buckets"]), layout.get(
            "parts", {}
        )

    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")

    def _layout(self, commit: Commit) -> dict:
        return json.loads(
            Folder(self.spark, self.folder(commit)).read_text(_LAYOUT_FILE)
        )

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(self._layout(commit)["schema"])

    def _reader(self, schema: StructType):
        reader = self.spark.read.format(self.file_format.name).schema(schema)
        return reader.options(**self.file_format.options)

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        reader = self._reader(StructType(list(schema)).add("commit", "long"))
        return (
            reader.option("basePath", self.path)
            .load(paths)
            .select(*schema.names, "commit")
        )
