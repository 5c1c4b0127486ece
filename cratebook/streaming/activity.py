"""Event-time analytics of listener activity: rating sessions, trending links and time to rating."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    make_dt_interval,
    struct,
    timestamp_diff,
    when,
)

from cratebook.functions import cells
from cratebook.operators.duplicates import ENTRY_KEY
from cratebook.operators.ordering import OrderedGroups, top_per_group
from cratebook.operators.validation import filter_linked_rows
from cratebook.sources.workspace import Workspace
from cratebook.streaming.batches import process_available
from cratebook.streaming.commands import distinct_requests


def _quarantine_late_requests(
    workspace: Workspace, requests: DataFrame, late_table: str, max_delay_hours: int
) -> DataFrame:
    """Append late requests to `late_table` and return the deduplicated stream of on-time requests.

    Lateness compares `received_at` with `requested_at`, so it doesn't depend on processing order.
    """
    deadline = col("requested_at") + make_dt_interval(hours=lit(max_delay_hours))
    is_late = col("received_at") > deadline
    late_requests = requests.filter(is_late).dropDuplicates(["request_id"])
    process_available(
        workspace, late_table, late_requests, workspace.table(late_table).append
    )
    return requests.filter(~is_late).dropDuplicates(["request_id"])


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    max_delay_hours: int = 24,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each listener's rating requests, splitting on gaps longer than `gap_minutes`.

    Requests are pre-aggregated into tumbling windows (slots) as long as the gap, so no slot spans
    two sessions, and sessions are built from the slots. With the default gap, a sheet adds at most
    48 rows a day. Sessions are written to `rating_sessions` and late requests to `late_marks`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    slot_key = ["sheet_id", "slot"]
    slots = workspace.bucketed("rating_slots", ["sheet_id"], key=slot_key)
    sessions = workspace.bucketed("rating_sessions", ["sheet_id"], key=["sheet_id"])

    def update_sessions(batch_df: DataFrame, label: str) -> None:
        slots.upsert(batch_df, label)
        affected_slots = slots.matching(batch_df, ["sheet_id"])
        sessions.upsert(_sessionize(affected_slots, gap_minutes), label)

    requests = workspace.arriving("mark_requests", files_per_batch)
    spans = (
        _quarantine_late_requests(workspace, requests, "late_marks", max_delay_hours)
        .filter(cells.valid_score_or_null("score").isNotNull())
        .select(
            "sheet_id",
            F.window("requested_at", f"{gap_minutes} minutes")["start"].alias("slot"),
            col("requested_at").alias("started_at"),
            col("requested_at").alias("ended_at"),
            lit(1).alias("requests"),
            col("score").alias("score_sum"),
        )
    )
    process_available(
        workspace, "rating_sessions", _merge_spans(spans, slot_key), update_sessions
    )
    return sessions.read()


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("requests").alias("requests"),
        F.sum("score_sum").alias("score_sum"),
    )


def _sessionize(slots: DataFrame, gap_minutes: int) -> DataFrame:
    sheet_window = Window.partitionBy("sheet_id").orderBy("slot")
    gap = make_dt_interval(lit(0), lit(0), lit(gap_minutes))
    is_new_session = col("started_at") > lag("ended_at").over(sheet_window) + gap
    with_session_ids = slots.withColumn("after_gap", is_new_session).withColumn(
        "session", count_if("after_gap").over(sheet_window)
    )
    mean_score = (col("score_sum") / col("requests")).alias("mean_score")
    sessions = _merge_spans(with_session_ids, ["sheet_id", "session"])
    return sessions.select("sheet_id", "started_at", "ended_at", "requests", mean_score)


def stream_trending_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    window_days: int = 3,
    count: int = 10,
    max_delay_hours: int = 24,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Rank the links added by the most listeners, in sliding windows that start every midnight.

    Each micro-batch re-ranks only the affected windows. Rankings are written to `trending_links`
    and late requests to `late_adds`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    count_key = ["window_start", *ENTRY_KEY]
    add_counts = workspace.bucketed("add_tallies", ["window_start"], key=count_key)
    rankings = workspace.bucketed(
        "trending_links", ["window_start"], key=["window_start"]
    )

    def update_rankings(batch_df: DataFrame, label: str) -> None:
        add_counts.upsert(batch_df, label)
        totals = (
            add_counts.matching(batch_df, ["window_start"])
            .groupBy("window_start", "link")
            .agg(F.count("*").alias("sheets"), F.sum("requests").alias("requests"))
        )
        top_links = top_per_group(
            totals, ["window_start"], [desc("sheets"), "link"], count
        )
        rankings.upsert(
            top_links.select("window_start", "place", "link", "sheets", "requests"),
            label,
        )

    requests = workspace.arriving("add_requests", files_per_batch)
    window = F.window("requested_at", f"{window_days} days", "1 day")
    windowed_counts = (
        filter_linked_rows(
            _quarantine_late_requests(workspace, requests, "late_adds", max_delay_hours)
        )
        .withColumn("window_start", window["start"].cast("date"))
        .groupBy(*count_key)
        .agg(F.count("*").alias("requests"))
    )
    process_available(workspace, "trending_links", windowed_counts, update_rankings)
    return rankings.read()


def stream_add_to_rating(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within_days: int = 7,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each added link to its first rating on the same sheet within `within_days` days.

    Both streams feed one timeline and each micro-batch recomputes the affected entries, so either
    stream may run ahead. Matched and unmatched add requests are written to `add_ratings`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    timeline = workspace.bucketed("entry_timeline", ENTRY_KEY)
    matches = workspace.bucketed("add_ratings", ENTRY_KEY, key=["request_id"])

    def update_matches(batch_df: DataFrame, label: str) -> None:
        timeline.append(batch_df, label)
        affected_events = timeline.matching(batch_df, ENTRY_KEY)
        matches.upsert(_first_ratings(affected_events, within_days), label)

    event_cols = ("request_id", *ENTRY_KEY, "requested_at")
    adds, ratings = (
        filter_linked_rows(distinct_requests(workspace, table_name, files_per_batch))
        for table_name in ("add_requests", "mark_requests")
    )
    ratings = ratings.filter(cells.valid_score_or_null("score").isNotNull()).select(
        *event_cols, "score"
    )
    stream = adds.select(*event_cols).unionByName(ratings, allowMissingColumns=True)
    process_available(workspace, "add_to_rating", stream, update_matches)
    return matches.read()


def _first_ratings(events: DataFrame, within_days: int) -> DataFrame:
    """Match each add event (null score) to its entry's next rating within `within_days` days.

    A running minimum in reverse time order avoids a many-to-many join of adds and ratings.
    """
    is_add = isnull("score")
    newest_first = [desc("requested_at"), is_add, "request_id"]
    rating = when(~is_add, struct("requested_at", "request_id", "score"))
    with_next_rating = (
        OrderedGroups.of(events, ENTRY_KEY, newest_first)
        .with_running_min("next", rating)
        .rows
    )

    deadline = col("requested_at") + make_dt_interval(lit(within_days))
    matched_rating = when(col("next.requested_at") <= deadline, col("next"))
    return with_next_rating.filter(is_add).select(
        "request_id",
        *ENTRY_KEY,
        matched_rating["request_id"].alias("mark_request_id"),
        matched_rating["score"].alias("score"),
        timestamp_diff("SECOND", "requested_at", matched_rating["requested_at"]).alias(
            "wait_seconds"
        ),
    )
