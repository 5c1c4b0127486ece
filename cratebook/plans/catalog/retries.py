"""Jobs that use the request logs to decide which failed requests to retry, and when."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from cratebook.operators import covers, responses
from cratebook.operators.joins import last_per_key, lookup
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

# Verdicts caused by connection problems. Retrying won't fix any other failure.
_TRANSIENT_ERRORS = ("http_error", "bad_json")
_FIRST_ERROR_STATUS, _RATE_LIMITED = 400, 429


def _retry_at(failed_at_col: str, wait_seconds: Column) -> Column:
    retry_time = col(failed_at_col) + make_dt_interval(secs=wait_seconds)
    return when(col("action") == "retry", retry_time).alias("retry_at")


def fetch_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_tries: int = 5,
    wait_seconds: int = 10,
) -> DataFrame:
    """Build a retry plan for links whose latest fetches failed.

    Only failures since a link's last accepted response count. The action is to `retry` after a
    fixed delay, to `give_up` after `max_tries`, or to `inspect` a complete response that is not a
    valid record. The plan is written to `fetch_retries`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    order_cols = ["fetched_at", "response_id"]
    attempts = materialize(
        responses.check_responses(workspace.delivered("catalog_responses"))
        .select("link", *order_cols, "verdict")
        .distinct()
    ).filter(col("verdict") != "bad_url")
    accepted_by_link = attempts.filter(responses.is_accepted()).groupBy("link")
    failures = lookup(
        attempts,
        accepted_by_link.agg(F.max(struct(*order_cols)).alias("accepted")),
        ["link"],
    )
    failures = failures.filter(
        isnull("accepted") | (struct(*order_cols) > col("accepted"))
    )
    action = (
        when(~col("verdict").isin(*_TRANSIENT_ERRORS), "inspect")
        .when(col("failures") >= max_tries, "give_up")
        .otherwise("retry")
    )
    latest_failures = last_per_key(
        failures.drop("accepted"), ["link"], order_cols, failures=count("*")
    )
    retry_plan = latest_failures.withColumn("action", action).select(
        "link",
        "failures",
        "verdict",
        "action",
        _retry_at("fetched_at", lit(wait_seconds)),
    )
    return workspace.save("fetch_retries", retry_plan)


def download_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_tries: int = 3,
    rate_limit_seconds: int = 60,
) -> DataFrame:
    """Build a retry plan for cover images with no successful download, ignoring overrides.

    A `retry` uses exponential backoff, with an extra delay if the request was rate limited. After
    `max_tries` the action is to `give_up`. If the host returns any other HTTP error, the action is
    to `replace` the URL manually. The plan is written to `download_retries`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    attempts = (
        workspace.delivered("image_downloads").filter(isnull("override_key")).distinct()
    )
    latest_failures = last_per_key(
        attempts,
        ["image_url"],
        ["downloaded_at", "download_id"],
        failures=count("*"),
        downloaded=bool_or(covers.is_downloaded()),
    ).filter(~col("downloaded"))

    is_rate_limited = col("http_status").eqNullSafe(_RATE_LIMITED)
    action = (
        when((col("http_status") >= _FIRST_ERROR_STATUS) & ~is_rate_limited, "replace")
        .when(col("failures") >= max_tries, "give_up")
        .otherwise("retry")
    )
    backoff_seconds = F.pow(2, col("failures") - 1) + when(
        is_rate_limited, rate_limit_seconds
    ).otherwise(0)
    retry_plan = latest_failures.withColumn("action", action).select(
        "image_url",
        "failures",
        "http_status",
        "action",
        _retry_at("downloaded_at", backoff_seconds),
    )
    return workspace.save("download_retries", retry_plan)
