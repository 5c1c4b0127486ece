"""Streaming ingestion of sheet rows and raw sheet snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cratebook.functions import cells
from cratebook.operators.validation import (
    CATALOG_COLUMNS,
    catalog_entries,
    rejected_rows,
)
from cratebook.plans.sheets.ingest import merge_pulls, mirror_table
from cratebook.sources.schemas import ROW_KEYS
from cratebook.sources.workspace import Workspace
from cratebook.streaming.batches import process_available


def stream_validate_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Cast and validate sheet rows as they arrive.

    Append valid rows to `typed_rows` and invalid rows to `quarantined_rows`. Return the row counts
    across both tables by sheet and verdict.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    valid_table = workspace.table("typed_rows")
    quarantine = workspace.table("quarantined_rows")

    def validate_batch(batch_df: DataFrame, label: str) -> None:
        valid_table.append(catalog_entries(batch_df).select(*CATALOG_COLUMNS), label)
        quarantine.append(rejected_rows(batch_df), label)

    stream = workspace.arriving("sheet_rows", files_per_batch)
    process_available(workspace, "validate_rows", stream, validate_batch)
    return (
        valid_table.read()
        .select(*ROW_KEYS, lit("good").alias("verdict"))
        .union(quarantine.read().select(*ROW_KEYS, "code"))
        .groupBy("sheet_id", "verdict")
        .agg(
            count("*").alias("entries"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )


def stream_sheet_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sync `sheet_mirror` to each sheet's latest raw snapshot and return a summary per sheet.

    A newer snapshot replaces the whole sheet, further rows of the current snapshot are merged in,
    and rows of an older snapshot are ignored.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    mirror = mirror_table(workspace).in_buckets(workspace.buckets("sheet_id"))

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        merge_pulls(mirror, batch_df, label)

    stream = workspace.arriving("sheet_pulls", files_per_batch)
    process_available(workspace, "sheet_snapshots", stream, merge_batch)

    is_loaded = col("outcome") == "loaded"
    is_unrated = is_loaded & cells.is_blank("score")
    return (
        mirror.read()
        .groupBy("sheet_id", "pulled_at")
        .agg(
            count_if(is_loaded).alias("loaded_rows"),
            count_if(col("outcome") == "too_many_cells").alias("wide_rows"),
            count_if(is_unrated).alias("unrated_rows"),
            F.min(when(is_unrated, col("row_no"))).alias("next_row_no"),
        )
    )
