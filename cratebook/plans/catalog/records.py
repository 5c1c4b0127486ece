"""Jobs that maintain the record store: compaction, upserts and fetch planning."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from cratebook.functions import cells, links, records
from cratebook.operators import responses, store
from cratebook.operators.columns import alias_columns
from cratebook.operators.enrichment import with_works
from cratebook.operators.joins import semi_join, lookup
from cratebook.operators.ordering import OrderedGroups
from cratebook.operators.validation import filter_linked_rows
from cratebook.sources.schemas import RECORD_FIELDS
from cratebook.sources.scratch import materialize
from cratebook.sources.tables import Table
from cratebook.sources.workspace import Workspace

# Default reference time for staleness checks.
DEFAULT_AS_OF = datetime(2024, 7, 1)


def wall_clock(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def store_table(workspace: Workspace, fields: Iterable[str] = RECORD_FIELDS) -> Table:
    """Return the record store table, backed by the compacted fetch history until first written."""
    versions = store.fetched_versions(workspace.delivered("catalog_records"))
    compacted = store.get_latest_versions(
        versions.select("link", *store.VERSION_ORDER, *fields)
    )
    return workspace.table("record_store", ["link"], compacted)


def read_store(
    workspace: Workspace, fields: Iterable[str] = RECORD_FIELDS
) -> DataFrame:
    """Read the current records. Pass `fields` to prune other columns from the scan and shuffle."""
    return store_table(workspace, fields).read()


def take_responses(workspace: Workspace) -> DataFrame:
    """Validate and deduplicate input responses, writing rejected ones to `refused_responses`."""
    validated = responses.check_responses(workspace.delivered("catalog_responses"))
    validated = materialize(validated.dropDuplicates(["response_id"]))
    workspace.save("refused_responses", responses.refused_responses(validated))
    return validated


def current_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compact the fetch history to the latest record per link, flagging stale and defective ones.

    The full records are written to `current_records`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    versions = store.fetched_versions(workspace.delivered("catalog_records"))
    flags = {
        "is_stale": records.is_stale("fetched_at", wall_clock(as_of)),
        "defect": records.defect(),
    }
    latest_records = store.get_latest_versions(
        versions, versions=count("*")
    ).withColumns(flags)
    return workspace.save("current_records", latest_records).select(
        "link", col("source_id").alias("fetch_id"), "fetched_at", "versions", *flags
    )


def record_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert each valid record to the title, artist, artist-id, genre and style cells of a row."""
    valid_records = read_store(Workspace(spark, data_dir, out_dir)).filter(
        records.defect().isNull()
    )
    return valid_records.select("link", *alias_columns(records.sheet_cells()))


def response_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate raw catalogue responses before they are loaded into the record store.

    Rejected responses are written to `refused_responses` with their payload.
    """
    validated = take_responses(Workspace(spark, data_dir, out_dir))
    return validated.select("response_id", "link", "verdict", "key_count")


def refresh_record_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the accepted catalogue responses into the record store.

    A response replaces a link's entire record, but never a newer one, so batches may be replayed,
    split or late. The first run also writes the compacted history; later runs write only changed
    links. The result reports the outcome for every link.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = store_table(workspace)
    accepted = responses.accepted_versions(take_responses(workspace))
    if table.commits():
        existing = table.read().withColumn("outcome", lit("kept"))
        upsert_candidates = store.upsert_versions(
            table.matching(accepted, ["link"]), accepted
        )
        changed = table.upsert(upsert_candidates.filter(col("outcome") != "kept"))
        merged = changed.unionByName(existing.join(changed, "link", "left_anti"))
    else:
        merged = table.replace(store.upsert_versions(table.read(), accepted))
    return merged.select(
        "link",
        "outcome",
        "source_id",
        "fetched_at",
        "title",
        col("year").alias("release_year"),
        "main_release",
        array_size("artists").alias("artist_count"),
    )


def fetch_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """List the missing or stale records that the sheets depend on.

    A row depends directly on its own link and indirectly on its master's main release. The list is
    written to `fetch_worklist`, with the number of dependent rows and sheets for each record.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    latest_records = materialize(read_store(workspace, ["main_release"]))
    main_link = when(links.is_master("link"), links.release_link("main_release"))
    works = lookup(
        latest_records.select("link", "fetched_at", main_link.alias("main_link")),
        latest_records.select("link", "fetched_at").toDF(
            "main_link", "main_fetched_at"
        ),
        ["main_link"],
        salt="link",
    )
    direct_columns = lit(True), "link", "fetched_at"
    indirect_columns = lit(False), "main_link", "main_fetched_at"
    dependencies = with_works(
        filter_linked_rows(workspace.sheet_rows()), works, workspace.hot_links
    ).select(
        "sheet_id",
        stack(lit(2), *direct_columns, *indirect_columns).alias(
            "is_direct", "link", "fetched_at"
        ),
    )
    fetch_reason = when(isnull("fetched_at"), "absent").when(
        records.is_stale("fetched_at", wall_clock(as_of)), "stale"
    )
    worklist = (
        dependencies.filter(isnotnull("link") & fetch_reason.isNotNull())
        .groupBy("link", fetch_reason.alias("need"), "fetched_at")
        .agg(
            count_if("is_direct").alias("direct_rows"),
            count_if(~col("is_direct")).alias("indirect_rows"),
            count_distinct("sheet_id").alias("sheets"),
        )
    )
    return workspace.save("fetch_worklist", worklist)


def record_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each record's title, year and styles from its fetches.

    The validity periods are written to `record_history`. Each link's last period is open-ended.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    tracked_fields = struct(
        "title",
        col("year").alias("release_year"),
        cells.format_sorted_list_cell("styles").alias("styles"),
    )
    fetches = store.fetched_versions(workspace.delivered("catalog_records")).select(
        "link", "fetched_at", "source_id", tracked_fields.alias("content")
    )
    has_changed = ~col("content").eqNullSafe(col("content_before"))
    versioned_fetches = (
        OrderedGroups.of(fetches, ["link"], ["fetched_at", "source_id"])
        .with_previous("content_before", col("content"))
        .with_running_sum("version_no", has_changed.cast("int"))
        .rows
    )
    periods = materialize(
        versioned_fetches.groupBy("link", col("version_no").cast("int"), "content").agg(
            F.min("fetched_at").alias("valid_from"), count("*").alias("fetches")
        )
    )
    period_ends = periods.select(
        "link",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    history = periods.join(period_ends, ["link", "version_no"], "left").select(
        "link", "version_no", "valid_from", "valid_to", "fetches", "content.*"
    )
    return workspace.save("record_history", history)


def record_age_at_add(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each add request's link had a fresh record at request time.

    This as-of lookup unions requests and fetches into one timeline per link and forward-fills the
    last fetch time. A direct join would be quadratic for popular links.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    requests = (
        filter_linked_rows(workspace.delivered("add_requests"))
        .select("link", col("requested_at").alias("at"), "request_id")
        .distinct()
    )
    stored_versions = store.fetched_versions(workspace.delivered("catalog_records"))
    response_versions = responses.accepted_versions(
        responses.check_responses(workspace.delivered("catalog_responses"))
    )
    fetches = stored_versions.unionByName(response_versions).select(
        "link", col("fetched_at").alias("at")
    )
    timeline = materialize(
        requests.unionByName(
            semi_join(fetches, requests, ["link"]), allowMissingColumns=True
        )
    )
    # Fetches have a null request id and nulls sort first, so a fetch at the same timestamp counts.
    forward_filled = OrderedGroups.of(
        timeline, ["link"], ["at", "request_id"]
    ).with_running_max("last_fetched_at", when(isnull("request_id"), col("at")))
    cache_state = (
        when(isnull("last_fetched_at"), "miss")
        .when(records.is_stale("last_fetched_at", "at"), "stale")
        .otherwise("hit")
    )
    return forward_filled.rows.filter(isnotnull("request_id")).select(
        "request_id", "link", "last_fetched_at", cache_state.alias("state")
    )
