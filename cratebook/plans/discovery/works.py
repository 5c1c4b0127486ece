"""Artist-based recommendations and frequent style itemsets from the catalogue."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    desc_nulls_last,
    explode,
    product,
)

from cratebook.functions import cells, links, records
from cratebook.operators.charts import top_unowned_links
from cratebook.operators.joins import lookup, shuffle_partitions
from cratebook.operators.ordering import top_per_group
from cratebook.operators.validation import catalog_entries, filter_linked_rows
from cratebook.plans.catalog.records import read_store
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace


def related_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 10,
    min_score: float = 9.0,
) -> DataFrame:
    """Suggest the newest works, not yet on a listener's sheet, by artists they scored highly."""
    workspace = Workspace(spark, data_dir, out_dir)
    rows = workspace.sheet_rows()
    favourite_artists = (
        catalog_entries(rows)
        .filter(cells.valid_score_or_null("score") >= min_score)
        .select(
            "sheet_id",
            explode(records.distinct_artist_ids("main_artists")).alias("chart"),
        )
        .distinct()
    )
    discographies = materialize(
        read_store(workspace, ["title", "year", "main_release", "artists"])
        .filter(links.is_master("link") & records.defect().isNull())
        .select(
            "link",
            "year",
            explode(records.distinct_artist_ids("artists.id")).alias("chart"),
        )
        .withColumnRenamed("year", "release_year")
    )
    sheet_links = filter_linked_rows(rows).select("sheet_id", "link").distinct()

    # Limiting per artist is safe: a work in a sheet's top N is also in the top N of every
    # favourite artist it credits.
    newest_first = [desc_nulls_last("release_year"), "link"]
    candidates = (
        top_unowned_links(
            favourite_artists, discographies, newest_first, sheet_links, count
        )
        .groupBy("sheet_id", "link", "release_year")
        .agg(F.min("chart").alias("artist_id"))
    )
    recommendations = top_per_group(candidates, ["sheet_id"], newest_first, count)
    return recommendations.select(
        "sheet_id", "place", "link", "release_year", "artist_id"
    )


def style_itemsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    one_in: int = 1000,
) -> DataFrame:
    """Mine frequent style itemsets that occur in two or more works, with support >= 1/`one_in`.

    `lift` is the ratio of an itemset's support to that expected if its styles were independent.
    """
    baskets = materialize(
        read_store(Workspace(spark, data_dir, out_dir), ["styles"])
        .filter(links.is_master("link"))
        .select(array_distinct(array_compact("styles")).alias("items"))
        .filter(array_size("items") > 0)
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(2, math.ceil(num_baskets / one_in))
    fp_growth = FPGrowth(
        # Subtract 0.5 so that converting the support back to a count gives exactly min_count.
        minSupport=min((min_count - 0.5) / num_baskets, 1.0),
        numPartitions=shuffle_partitions(baskets),
    )
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    )

    styles = itemsets.select("items", "freq", explode("items").alias("style"))
    singletons = styles.filter(array_size("items") == 1)
    style_support = singletons.select(
        "style", (col("freq") / num_baskets).alias("share")
    )
    return (
        lookup(styles.filter(array_size("items") > 1), style_support, ["style"])
        .groupBy("items", "freq")
        .agg(product("share").alias("by_chance"))
        .select(
            cells.format_sorted_list_cell("items").alias("style_set"),
            array_size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / num_baskets / col("by_chance")).alias("lift"),
        )
    )
