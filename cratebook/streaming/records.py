"""Streaming ingestion of catalogue responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cratebook.operators import responses, store
from cratebook.sources.workspace import Workspace
from cratebook.streaming.batches import process_available


def stream_record_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build a record store from the response stream, handling late and duplicate responses.

    Upsert each link's latest accepted record into `streamed_records` and append rejected responses
    to `quarantined_responses`. Return the response counts and current record for each link.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    records = workspace.bucketed("streamed_records", ["link"], key=["link"])
    counts = workspace.bucketed("response_counts", ["link"], key=["link"])
    quarantine = workspace.table("quarantined_responses")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        quarantine.append(responses.refused_responses(batch_df), label)
        versions = records.together_with(responses.accepted_versions(batch_df))
        records.upsert(store.get_latest_versions(versions), label)

        accepted_flag = responses.is_accepted().cast("long")
        increments = batch_df.filter(col("verdict") != "bad_url").select(
            "link",
            accepted_flag.alias("accepted"),
            (1 - accepted_flag).alias("refused"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("accepted", "refused")]
        counts.upsert(
            counts.together_with(increments).groupBy("link").agg(*sum_exprs), label
        )

    stream = responses.check_responses(
        workspace.arriving("catalog_responses", files_per_batch)
    )
    process_available(
        workspace, "record_store", stream.dropDuplicates(["response_id"]), process_batch
    )

    latest_records = records.read().select(
        "link", col("source_id").alias("response_id"), "fetched_at", "title"
    )
    return counts.read().join(latest_records, "link", "left")
