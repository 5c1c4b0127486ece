"""Rating statistics for works, genres, styles and artists across all sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    stddev_pop,
    when,
)

from cratebook.functions import cells, dates, records
from cratebook.operators import ratings
from cratebook.operators.joins import first_per_key
from cratebook.operators.ordering import top_per_group
from cratebook.operators.validation import catalog_entries
from cratebook.plans.catalog.records import read_store
from cratebook.sources.workspace import Workspace

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def rating_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build `ratings`: one row per sheet and work, with each sheet's latest 20% as the test set."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "ratings", ratings.split_ratings(catalog_entries(workspace.sheet_rows()))
    )


def community_chart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 100,
    min_ratings: int = 3,
) -> DataFrame:
    """Rank the top-rated works of each decade, using the year in their catalogue record."""
    workspace = Workspace(spark, data_dir, out_dir)
    rating_stats = (
        ratings.first_ratings(catalog_entries(workspace.sheet_rows()))
        .groupBy("link")
        .agg(F.count("*").alias("ratings"), avg("score").alias("mean_score"))
        .filter(col("ratings") >= min_ratings)
    )
    catalog = read_store(workspace, ["title", "year"]).withColumn(
        "decade", dates.decade("year")
    )
    eligible = rating_stats.join(catalog.filter(isnotnull("decade")), "link")
    # Round to six decimals so that floating-point summation order can't break a tie.
    order_by = [F.round("mean_score", 6).desc(), desc("ratings"), "link"]
    chart = top_per_group(eligible, ["decade"], order_by, count)
    return chart.select("decade", "place", "link", "title", "ratings", "mean_score")


def genre_decade_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate listens and scores by genre and decade, with subtotals and a grand total.

    Total rows have genre '*' or decade 0. Totals across genres count a multi-genre entry once.
    Entries without a genre are grouped under genre ''.
    """
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    genres = when(array_size("genres") > 0, col("genres")).otherwise(array(lit("")))
    # Add a null genre to each entry so that the totals count it exactly once after the explode.
    genres_with_total = array_union(genres, array(lit(None).cast("string")))
    exploded = entries.select(
        dates.decade("release_year").alias("decade"),
        cells.valid_score_or_null("score").alias("score"),
        "listened",
        "dropped",
        explode(genres_with_total).alias("genre"),
    ).filter(isnotnull("decade"))
    stats = exploded.groupingSets(
        [("genre", "decade"), ("genre",)], "genre", "decade"
    ).agg(
        F.count("*").alias("entries"),
        count_if("listened").alias("listened"),
        count_if("dropped").alias("dropped"),
        avg("score").alias("mean_score"),
        stddev_pop("score").alias("sd_score"),
    )
    dimensions = [when(isnotnull(name), name) for name in ("genre", "decade")]
    grain = coalesce(nullif(concat_ws("_", *dimensions), lit("")), lit("total"))
    return stats.select(grain.alias("grain"), "*").fillna({"genre": "*", "decade": 0})


def artist_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate reach and scores per artist, using their most frequent name in the catalogue."""
    workspace = Workspace(spark, data_dir, out_dir)
    artist_stats = (
        catalog_entries(workspace.sheet_rows())
        .withColumn("artist_id", explode(records.distinct_artist_ids("main_artists")))
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("entries"),
            count_distinct("sheet_id").alias("sheets"),
            count_if("listened").alias("listened"),
            avg(cells.valid_score_or_null("score")).alias("mean_score"),
        )
    )
    name_counts = (
        read_store(workspace, ["artists"])
        .select(inline("artists"))
        .filter(isnotnull("name"))
        .groupBy(
            col("id").alias("artist_id"),
            records.artist_name("name").alias("artist_name"),
        )
        .agg(F.count("*").alias("credits"))
    )
    canonical_names = first_per_key(
        name_counts, ["artist_id"], [-col("credits"), "artist_name"]
    )
    return artist_stats.join(canonical_names, "artist_id", "left").select(
        "artist_id", "artist_name", "entries", "sheets", "listened", "mean_score"
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate p10, p50 and p90 scores per style, within a relative rank error of 1/`accuracy`."""
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    style_stats = (
        entries.filter(cells.valid_score_or_null("score").isNotNull())
        .withColumn("style", explode(array_distinct("styles")))
        .groupBy("style")
        .agg(
            F.count("*").alias("ratings"),
            percentile_approx("score", list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantiles = [
        get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return style_stats.select("style", "ratings", *quantiles)
