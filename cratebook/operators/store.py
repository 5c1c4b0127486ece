"""The record store, which holds the latest record version for each catalogue link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull, isnull, lit, when

from cratebook.functions import links
from cratebook.operators.columns import with_columns_once
from cratebook.operators.frequent import NO_HOT_LINKS, HotLinks
from cratebook.operators.joins import last_per_key, lookup, salt_buckets_for_key

# The latest version takes precedence. Ties prefer a response to a stored fetch, then the higher id.
VERSION_ORDER = ("fetched_at", "from_response", "source_id")


def fetched_versions(history: DataFrame) -> DataFrame:
    """Convert the fetch history to versions with link, VERSION_ORDER and the record fields."""
    flattened = history.select(
        "url",
        "fetched_at",
        lit(False).alias("from_response"),
        col("fetch_id").alias("source_id"),
        "metadata.*",
    )
    return (
        with_columns_once(flattened, link=links.link_of("url"))
        .filter(isnotnull("link"))
        .drop("url")
    )


def get_latest_versions(versions: DataFrame, /, **aggregations: Column) -> DataFrame:
    """Return each link's latest version, valid or not, with any aggregates over all its versions."""
    return last_per_key(versions, ["link"], VERSION_ORDER, **aggregations)


def upsert_versions(store: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the store with new versions upserted and an `outcome`: inserted, replaced or kept."""
    candidates = store.withColumn("_stored", lit(True)).unionByName(
        versions.withColumn("_stored", lit(False))
    )
    merged = last_per_key(
        candidates, ["link"], [*VERSION_ORDER, "_stored"], _known=bool_or("_stored")
    )
    outcome = (
        when(col("_stored"), "kept")
        .when(col("_known"), "replaced")
        .otherwise("inserted")
    )
    return merged.withColumn("outcome", outcome).drop("_stored", "_known")


def with_resolution(
    df: DataFrame, store: DataFrame, row_key: str, hot_links: HotLinks = NO_HOT_LINKS
) -> DataFrame:
    """Add `resolved_link`: the release's master if its record has one, otherwise `link` itself.

    For release links, `resolution` holds the status: resolved, no_master or no_record. Other rows
    need no record. Those rows and the rows of `hot_links` are salted by `row_key` to avoid skew.
    """
    is_release = ~links.is_master("link")
    releases = store.filter(is_release).select(
        col("link").alias("_release"),
        links.master_link("master_id").alias("resolved_link"),
        when(isnull("master_id"), "no_master")
        .otherwise("resolved")
        .alias("resolution"),
    )
    keyed = df.withColumn("_release", when(is_release, col("link")))
    salt_buckets = salt_buckets_for_key(col("_release"), hot_links)
    return lookup(
        keyed, releases, ["_release"], salt=row_key, parts=salt_buckets
    ).select(
        *df.columns,
        coalesce("resolved_link", "link").alias("resolved_link"),
        when(is_release, coalesce("resolution", lit("no_record"))).alias("resolution"),
    )


def resolve_links(
    df: DataFrame, store: DataFrame, row_key: str, hot_links: HotLinks = NO_HOT_LINKS
) -> DataFrame:
    """Replace `link` with the resolved link."""
    resolved = with_resolution(df, store, row_key, hot_links)
    return resolved.withColumn("link", col("resolved_link")).select(*df.columns)
