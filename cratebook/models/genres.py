"""Genre models: impute missing genres and cluster listeners by genre profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from cratebook.functions import links, records
from cratebook.operators.joins import first_per_key, lookup, salted_lookup
from cratebook.operators.ordering import number_rows
from cratebook.operators.validation import catalog_entries
from cratebook.plans.catalog.records import read_store
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

# Works whose year is a multiple of this are held out as the genre model's test set.
_HOLD_OUT_YEARS = 5


def impute_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict a genre for unlabelled catalogue works from their styles and artists.

    Each style and artist votes for a genre, weighted by the fraction of its works in that genre.
    Labelled works from every fifth year are held out and also scored, so accuracy can be evaluated.
    """
    genres = array_distinct(array_compact("genres"))
    is_labelled = coalesce(array_size(genres) > 0, lit(False))
    is_test = is_labelled & (col("year") % _HOLD_OUT_YEARS).eqNullSafe(0)
    works = materialize(
        read_store(
            Workspace(spark, data_dir, out_dir), ["year", "artists", "genres", "styles"]
        )
        .filter(links.is_master("link"))
        .select(
            "link",
            is_test.alias("is_test"),
            when(is_labelled & ~is_test, genres).alias("genres"),
            array_distinct(array_compact("styles")).alias("styles"),
            records.distinct_artist_ids("artists.id")
            .cast("array<string>")
            .alias("artists"),
        )
    )
    is_train = isnotnull("genres")
    keys = ["kind", "clue"]
    features = works.unpivot(["link", "genres"], ["styles", "artists"], "kind", "clue")
    features = features.withColumn("clue", explode("clue"))

    feature_counts = (
        features.filter(is_train).groupBy(*keys).agg(count("*").alias("works"))
    )
    joint_counts = (
        features.withColumn("genre", explode("genres")).groupBy(*keys, "genre").count()
    )
    # Smooth the denominator by 1 so that a feature seen once doesn't outvote a frequent one.
    vote = col("count") / (col("works") + 1)
    votes = (
        lookup(
            features.filter(~is_train),
            lookup(joint_counts, feature_counts, keys),
            keys,
            "inner",
        )
        .groupBy("link", "genre")
        .agg(F.round(F.sum(vote), 9).alias("votes"))
    )
    predictions = first_per_key(votes, ["link"], [-col("votes"), "genre"])

    genre_counts = (
        works.select(explode("genres").alias("genre")).groupBy("genre").count()
    )
    most_common = genre_counts.orderBy(desc("count"), "genre").first()
    genre = coalesce("genre", lit(most_common and most_common.genre)).alias("genre")
    return (
        works.filter(~is_train)
        .join(predictions, "link", "left")
        .select("link", "is_test", genre)
    )


def taste_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    clusters: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Cluster listeners with k-means on the genre distribution of their sheets.

    `distance` is a sheet's squared distance from its cluster centroid. The centroids' genre shares
    and the cluster sizes are written to `taste_centres`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    profiles = materialize(_genre_shares(catalog_entries(workspace.sheet_rows())))
    assignments = materialize(_cluster_profiles(profiles, clusters, seed))
    clustered = lookup(profiles, assignments, ["sheet_id"])

    cluster_sizes = assignments.groupBy("cluster_no").agg(count("*").alias("sheets"))
    share_sums = clustered.groupBy("cluster_no", "genre").agg(
        F.sum("share").alias("share")
    )
    centroids = lookup(share_sums, cluster_sizes, ["cluster_no"]).select(
        "cluster_no",
        "sheets",
        "genre",
        (col("share") / col("sheets")).alias("centre_share"),
    )
    centroids = workspace.save("taste_centres", centroids)

    # The centroid's squared norm accounts for genres missing from a sheet, so they need no rows.
    share = col("share")
    centre = col("centre_share")
    sq_norms = centroids.groupBy("cluster_no").agg(
        F.sum(centre * centre).alias("centre_length")
    )
    distance = col("centre_length") + F.sum(share * (share - 2 * centre))
    return (
        lookup(
            clustered,
            lookup(centroids, sq_norms, ["cluster_no"]),
            ["cluster_no", "genre"],
        )
        .groupBy("sheet_id", "cluster_no", "centre_length")
        .agg(greatest(distance, lit(0.0)).alias("distance"))
        .drop("centre_length")
    )


def _genre_shares(entries: DataFrame) -> DataFrame:
    genres = entries.select(
        "sheet_id", explode(array_distinct("genres")).alias("genre")
    )
    counts = genres.groupBy("sheet_id", "genre").count()
    totals = counts.groupBy("sheet_id").agg(F.sum("count").alias("total"))
    share = (col("count") / col("total")).alias("share")
    return lookup(counts, totals, ["sheet_id"], "inner").select(
        "sheet_id", "genre", share
    )


def _cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each sheet a `cluster_no`, using sparse vectors with one dimension per genre."""
    genre_index = number_rows(profiles.select("genre").distinct(), [], ["genre"])
    num_features = genre_index.count()
    if num_features == 0:
        return profiles.select("sheet_id", lit(0).alias("cluster_no"))
    entry = struct((col("place") - 1).alias("index"), col("share").alias("value"))
    features = materialize(
        salted_lookup(profiles, genre_index, ["genre"], "sheet_id")
        .groupBy("sheet_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "sheet_id", _sparse_vector(col("entries"), num_features).alias("features")
        )
    )
    model = KMeans(k=clusters, seed=seed, maxIter=100, predictionCol="cluster_no").fit(
        features
    )
    return model.transform(features).drop("features")


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build an MLlib sparse vector from entries sorted by index.

    Spark SQL has no vector constructor, so this round-trips through JSON.
    """
    udt_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    vector_json = to_json(struct(udt_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
