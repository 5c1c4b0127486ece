"""Storage for published slices: a CSV directory per slice and a manifest of the active files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from cratebook.operators.joins import (
    anti_join,
    lookup,
    salted_lookup,
    shuffle_partitions,
)
from cratebook.session import settings_applied
from cratebook.sources.folders import Folder
from cratebook.sources.schemas import LIST_CELLS, ROW_KEYS, ddl
from cratebook.sources.scratch import materialize
from cratebook.sources.tables import QUOTED_CSV, BucketSpec, Commit, Table

_SAFE_CHARACTERS = "A-Za-z0-9_.()-"
_MAX_READABLE_LENGTH = 100
_EXTENDING = "extending"
_PARTITION_KEYS = ["slice_name", "bucket"]
# Sentinel bucket for slices published without bucketing.
_WHOLE_SLICE_BUCKET = -1
# A partition with many small slices is much slower to write than the same volume of a large slice.
_WRITERS_PER_CORE = 8


def folder_name(name_col: str) -> Column:
    """Build a portable directory name, adding a hash to sanitized names to avoid collisions."""
    flat = replace(name_col, lit("/"), lit("."))
    is_safe = flat.rlike(rf"\A[{_SAFE_CHARACTERS}]{{1,{_MAX_READABLE_LENGTH}}}\z")
    prefix = regexp_replace(flat, f"[^{_SAFE_CHARACTERS}]", "-").substr(
        1, _MAX_READABLE_LENGTH
    )
    digest = substring(sha2(name_col, 256), 1, 32)
    return when(is_safe, flat).otherwise(concat_ws("~", prefix, digest))


def _hash_records(records: DataFrame) -> DataFrame:
    """Replace the cell columns with a `hash` of each record's keys and cells."""
    return records.withColumn("hash", xxhash64(*ROW_KEYS, *LIST_CELLS)).drop(
        *LIST_CELLS
    )


def _digest(condition: Column | None = None) -> Column:
    """Aggregate record hashes into an XOR checksum, optionally filtered by `condition`."""
    return bit_xor("hash" if condition is None else when(condition, col("hash")))


def _summary() -> list[Column]:
    return [
        count("*").alias("records"),
        F.max("row_id").alias("last_row_id"),
        _digest().alias("digest"),
    ]


class SliceFolders:
    """Versioned storage for slices that can be replaced or appended to independently.

    A slice's current version is the directory `files/slice=S/edition=E/` with the highest E, which
    can be read on its own. Publishing writes the data files, then registers them in the manifest in
    a single commit. Files are immutable. The `slice=` prefix prevents Spark from skipping names
    that start with '_'.

    Streaming jobs write each slice as one directory per sheet bucket, `edition=E.B`, so buckets can
    be rewritten independently. These directories are resolved through the manifest.

    Input records must contain slice_name, sheet_id, row_id and the `LIST_CELLS` columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = f"{path}/files"
        self._editions = Folder(spark, f"{path}/_editions")
        self._manifest = Table(spark, f"{path}/manifest", key=["slice_name"])

    def is_published(self, label: str | None = None) -> bool:
        """Return whether the manifest has a commit with `label`, or any commit if it is omitted."""
        return bool(self._manifest.find(label) if label else self._manifest.commits())

    def publications(self) -> list[Commit]:
        """Return the manifest's commits, oldest first."""
        return self._manifest.commits()

    def manifest(self) -> DataFrame:
        """Return active manifest entries: slice_name, slice, edition, bucket and record count."""
        return self._manifest.read().filter(col("records") > 0)

    def sizes(self) -> DataFrame:
        """Return the record count for each slice."""
        return (
            self.manifest().groupBy("slice_name").agg(F.sum("records").alias("records"))
        )

    def folders(self, slice_name: str | None = None) -> list[str]:
        """Return the active directory paths for one slice, or for all slices by default."""
        manifest = self.manifest()
        if slice_name is not None:
            manifest = manifest.filter(col("slice_name") == slice_name)
        entries = manifest.select("slice", "edition").collect()
        return [
            f"{self._files}/slice={name}/edition={edition}" for name, edition in entries
        ]

    def read(self, slice_name: str | None = None) -> DataFrame:
        """Read slice_name and `LIST_CELLS` from one published slice, or all slices by default."""
        schema = ddl(dict.fromkeys((*LIST_CELLS, "slice", "edition"), "string"))
        reader = self._spark.read.schema(schema).options(
            basePath=self._files, **QUOTED_CSV.options
        )
        slice_names = self.manifest().select("slice", "slice_name").distinct()
        records = lookup(
            reader.csv(self.folders(slice_name)), slice_names, ["slice"], "inner"
        )
        return records.select("slice_name", *LIST_CELLS).fillna("")

    def publish(self, records: DataFrame, label: str | None = None) -> None:
        """Replace the slices present in `records`."""
        if label and self.is_published(label):
            return
        records = records.withColumn("bucket", lit(_WHOLE_SLICE_BUCKET))
        self._manifest.upsert(self._write_edition(records), label)

    def catch_up(self, records: DataFrame, slice_filter: Column) -> None:
        """Incrementally sync the slices matching `slice_filter` to `records`, minimizing writes.

        If a slice has only gained rows with higher IDs, new files are appended to its current
        edition. Any other change creates a new edition. Slices with no records are unpublished.
        """
        # An interrupted append may have left orphan files that the manifest does not track.
        can_append = not self.publications()[-1].label.startswith(_EXTENDING)
        published = self.manifest().filter(slice_filter)
        appendable = published.filter(
            lit(can_append) & (col("bucket") == _WHOLE_SLICE_BUCKET)
        )
        before = appendable.select(
            "slice_name", struct("last_row_id", "digest", "edition").alias("old")
        )
        joined = salted_lookup(_hash_records(records), before, ["slice_name"], "row_id")
        is_old = col("row_id") <= col("old.last_row_id")
        is_append = _digest(is_old) == col("old.digest")
        min_new_id = F.min(when(~is_old, col("row_id")))
        slices = materialize(
            joined.groupBy("slice_name", "old").agg(
                *_summary(),
                when(is_append, min_new_id)
                .otherwise(F.min("row_id"))
                .alias("first_unwritten"),
                when(is_append, col("old.last_row_id")).alias("written_up_to"),
                when(is_append, col("old.edition"))
                .otherwise(self._new_edition())
                .alias("edition"),
            )
        )
        changed = slices.filter(~col("last_row_id").eqNullSafe(col("written_up_to")))
        entries = changed.drop("old", "written_up_to", "first_unwritten")
        entries = entries.withColumn("bucket", lit(_WHOLE_SLICE_BUCKET))
        tombstones = anti_join(published, slices, ["slice_name"]).withColumn(
            "records", lit(0)
        )
        entries = entries.withColumn("slice", folder_name("slice_name")).unionByName(
            tombstones
        )

        self._manifest.append(
            entries.limit(0), f"{_EXTENDING}-{len(self.publications())}"
        )
        sizes = slices.withColumnRenamed("records", "count")
        min_unwritten_id = lit(changed.agg(F.min("first_unwritten")).first()[0])
        candidates = records.filter(
            isnull("row_id") | (col("row_id") >= min_unwritten_id)
        )
        with_edition = salted_lookup(
            candidates, changed, ["slice_name"], "row_id", "inner", sizes
        )
        self._write(
            with_edition.filter("written_up_to IS NULL OR row_id > written_up_to")
        )
        self._manifest.upsert(entries)

    def publish_buckets(
        self,
        records: DataFrame,
        buckets: BucketSpec,
        affected_keys: DataFrame | None,
        label: str,
    ) -> None:
        """Overwrite the buckets containing `affected_keys` (all buckets if None) with `records`.

        When `affected_keys` is given, only partitions whose records have changed are rewritten.
        """
        if self.is_published(label):
            return
        records = records.select("*", buckets.number())
        if affected_keys is None:
            self._manifest.replace(self._write_edition(records), label)
            return
        bucket_ids = affected_keys.select(buckets.number()).distinct()
        before = (
            self.manifest()
            .join(bucket_ids, "bucket", "left_semi")
            .select(*_PARTITION_KEYS, "digest")
        )
        after = (
            _hash_records(records)
            .groupBy(*_PARTITION_KEYS)
            .agg(_digest().alias("digest"))
        )
        unmatched = (
            before.union(after)
            .groupBy(*_PARTITION_KEYS, "digest")
            .count()
            .filter("count = 1")
        )
        stale = materialize(unmatched.select(*_PARTITION_KEYS).distinct())

        new_entries = self._write_edition(
            salted_lookup(records, stale, _PARTITION_KEYS, "row_id", "left_semi")
        )
        # The upsert replaces all manifest entries for a slice, so include its unchanged partitions.
        existing_entries = self.manifest().join(stale, "slice_name", "left_semi")
        tombstones = stale.withColumn("records", lit(0))
        entries = new_entries.unionByName(
            anti_join(existing_entries, stale, _PARTITION_KEYS)
        )
        self._manifest.upsert(
            entries.unionByName(tombstones, allowMissingColumns=True), label
        )

    def _new_edition(self) -> str:
        edition = f"{len(self._editions.names()) + 1:06d}"
        self._editions.create(edition)
        return edition

    def _write_edition(self, records: DataFrame) -> DataFrame:
        """Write records with a `bucket` column as a new edition and return its manifest entries."""
        bucket_suffix = nullif("bucket", lit(_WHOLE_SLICE_BUCKET))
        edition = concat_ws(".", lit(self._new_edition()), bucket_suffix)
        self._write(records.withColumn("edition", edition))
        path_cols = {"edition": edition, "slice": folder_name("slice_name")}
        return (
            _hash_records(records)
            .groupBy(*_PARTITION_KEYS)
            .agg(*_summary())
            .withColumns(path_cols)
        )

    def _write(self, records: DataFrame) -> None:
        """Append the records as CSV files partitioned by slice and `edition`.

        Range partitioning splits a large slice into many files in sheet order and keeps a small
        slice in a single file. Using several partitions per core prevents the many small slices
        from being concentrated in a few tasks.
        """
        min_partitions = _WRITERS_PER_CORE * self._spark.sparkContext.defaultParallelism
        initial_partitions = max(min_partitions, shuffle_partitions(records))
        settings = {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                initial_partitions
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(
                min_partitions
            ),
        }
        with settings_applied(self._spark, settings):
            (
                records.repartitionByRange(
                    "slice_name", "edition", "sheet_id", "row_id"
                )
                .withColumn("slice", folder_name("slice_name"))
                .sortWithinPartitions("slice", "edition", "sheet_id", "row_id")
                .select("slice", "edition", *LIST_CELLS)
                .write.partitionBy("slice", "edition")
                .options(**QUOTED_CSV.options)
                .csv(self._files, mode="append")
            )
