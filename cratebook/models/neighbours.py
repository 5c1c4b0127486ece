"""Work embeddings learned from co-occurrence, and approximate nearest neighbour search."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cratebook.operators.joins import lookup
from cratebook.operators.lists import list_links
from cratebook.operators.ordering import number_rows, position_to_page
from cratebook.operators.validation import filter_linked_rows
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

DIMENSIONS = 32
# Fraction of the mean collection vector subtracted from each collection. At 0, all vectors would
# converge; at 1, a dataset with a single collection would be left with a zero vector.
_CENTRING_FACTOR = 0.95
# Larger collections and neighbourhoods are split into pages of about this size for scoring.
_PAGE = 1024


def similar_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = 10,
    passes: int = 2,
    refinements: int = 1,
) -> DataFrame:
    """Find each work's nearest neighbours by cosine similarity of their embeddings.

    Embeddings are learned from sheets and lists and written to `work_vectors`. Similarities are
    exact, but the search is approximate: more `refinements` improve recall.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    on_sheets = filter_linked_rows(workspace.sheet_rows()).select(
        xxhash64("sheet_id"), "link"
    )
    on_lists = list_links(workspace.delivered("list_lines")).select(
        xxhash64("file_name"), "link"
    )
    members = materialize(
        on_sheets.union(on_lists).toDF("collection", "link").distinct()
    )
    vectors = workspace.save("work_vectors", learn_vectors(members, passes))
    return find_nearest_works(vectors, members, count, refinements)


def learn_vectors(members: DataFrame, passes: int) -> DataFrame:
    """Learn a unit `vector` for each link from (`collection`, `link`) membership rows.

    Collection vectors are initialized pseudo-randomly. A work's vector is the weighted sum over its
    collections, with large collections down-weighted. Each pass recomputes the collection vectors
    from their works and sums again, so works in similar contexts get similar vectors even if they
    never co-occur (Chen et al., "Fast and Accurate Network Embeddings", 2019).
    """
    signs = _vector_expr("2 * getbit(collection, {axis}) - 1")
    collections = (
        members.groupBy("collection").agg(_weight()).withColumn("vector", signs)
    )
    works = _pool_vectors(members, collections, "collection", "link")
    for _ in range(passes):
        collections = _pool_vectors(
            members, works.withColumn("weight", lit(1.0)), "link", "collection"
        )
        mean = lit(collections.agg(_vector_expr("avg(get(vector, {axis}))")).first()[0])
        centred = zip_with("vector", mean, lambda x, mu: x - _CENTRING_FACTOR * mu)
        works = _pool_vectors(
            members, collections.withColumn("vector", centred), "collection", "link"
        )
    return works.select("link", "vector")


def _expand_per_axis(template: str, separator: str = ", ") -> str:
    # Unrolled because higher-order array functions are interpreted rather than code-generated.
    return separator.join(template.format(axis=axis) for axis in range(DIMENSIONS))


def _vector_expr(template: str) -> Column:
    return expr(f"array({_expand_per_axis(template)})")


def _dot(left: str, right: str) -> Column:
    return expr(
        _expand_per_axis(f"get({left}, {{axis}}) * get({right}, {{axis}})", " + ")
    )


def _weight() -> Column:
    return (1 / sqrt(F.count("*"))).alias("weight")


def _pool_vectors(
    members: DataFrame, vectors: DataFrame, source: str, target: str
) -> DataFrame:
    """Compute the L2-normalized weighted sum of the `source` vectors for each `target`."""
    sums = _vector_expr("sum(weight * get(vector, {axis}))").alias("sums")
    unit_vector = _vector_expr("float(try_divide(get(sums, {axis}), length))")
    return materialize(
        lookup(members, vectors, [source])
        .groupBy(target)
        .agg(sums, _weight())
        .withColumn("length", sqrt(_dot("sums", "sums")))
        .select(target, "weight", unit_vector.alias("vector"))
    )


def find_nearest_works(
    vectors: DataFrame, members: DataFrame, count: int, refinements: int
) -> DataFrame:
    """Find the approximate `count` nearest neighbours of each link.

    The result has columns link, place, similar_link and similarity.

    The search starts from nearby works within each collection, then refines with two-hop neighbours
    (Dong et al., "Efficient K-Nearest Neighbor Graph Construction", 2011). Cost scales with the
    number of entries rather than pairs. Each vector is shuffled once per collection or shared
    neighbour and its pairs are scored there, so vectors are never shuffled per pair.
    """
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")
    # Use the link's rank as a surrogate key: it is more compact and breaks ties the same way.
    work_ids = number_rows(vectors.select("link"), [], ["link"], "work")
    works = materialize(work_ids.join(vectors, "link"))
    nearest = _top_neighbours(_initial_candidates(works, members, max(count, 1)), count)
    for _ in range(refinements):
        nearest = _top_neighbours(
            nearest.drop("place").union(_two_hop_candidates(works, nearest, count)),
            count,
        )
    for id_col, link_col in (("other", "similar_link"), ("work", "link")):
        nearest = lookup(
            nearest, works.select("work", "link").toDF(id_col, link_col), [id_col]
        )
    return nearest.select(
        "link", "place", "similar_link", col("similarity").cast("double")
    )


def _initial_candidates(
    works: DataFrame, members: DataFrame, window_size: int
) -> DataFrame:
    """Sort each collection by vector sign bits and score pairs at most `window_size` rows apart."""
    signs = works.select("work", transform("vector", lambda x: x > 0).alias("signs"))
    sign_ranks = materialize(
        number_rows(signs, [], ["signs", "work"], "turn").drop("signs")
    )
    member_ranks = lookup(
        members, works.select("link", "work").join(sign_ranks, "work"), ["link"]
    )
    positions = number_rows(member_ranks.drop("link"), ["collection"], ["turn"])
    # Add a global collection of all works so that every work gets enough candidates.
    global_collection = sign_ranks.select(lit(None), "turn", "work")
    positions = positions.select("collection", "place", "work").union(global_collection)

    # Replicate each page's first rows into the previous page so windows can cross page boundaries.
    own_page = col("own_page")
    page_size = max(_PAGE, window_size)
    paged = (
        lookup(positions, works.drop("link"), ["work"])
        .withColumn("own_page", position_to_page("place", page_size))
        .withColumn("behind", greatest(col("place") - window_size, lit(1)))
        .withColumn(
            "page", explode(sequence(position_to_page("behind", page_size), own_page))
        )
        .withColumn("bar", lit(None).cast("float"))
    )
    window = (
        Window.partitionBy("collection", "page")
        .orderBy("place")
        .rowsBetween(1, window_size)
    )
    candidates = paged.withColumn(
        "partners", collect_list(_candidate_struct()).over(window)
    )
    return _score_candidates(candidates.filter(col("page") == own_page))


def _two_hop_candidates(works: DataFrame, nearest: DataFrame, count: int) -> DataFrame:
    """Score each work's nearest neighbours against all its forward and reverse neighbours."""
    edges = nearest.select("work", "other", lit(True)).toDF("via", "work", "is_onward")
    edges = edges.union(nearest.select("other", "work", lit(False)))
    adjacency = edges.groupBy("via", "work").agg(
        bool_or("is_onward").alias("is_onward")
    )
    num_pages = (
        nearest.groupBy("other").agg(ceil(F.count("*") / _PAGE)).toDF("via", "pages")
    )
    adjacency = lookup(
        adjacency, materialize(num_pages.filter("pages > 1")), ["via"]
    ).fillna(1, "pages")
    pages = when(col("is_onward"), sequence(lit(0), col("pages") - 1)).otherwise(
        array(pmod(xxhash64("work"), "pages"))
    )

    thresholds = nearest.filter(col("place") == count).select(
        "work", col("similarity").alias("bar")
    )
    enriched = lookup(
        adjacency, works.drop("link").join(thresholds, "work", "left"), ["work"]
    )
    forward = collect_list(when(col("is_onward"), _candidate_struct()))
    paged = enriched.withColumn("page", explode(pages))
    return _score_candidates(
        paged.withColumn("partners", forward.over(Window.partitionBy("via", "page")))
    )


def _candidate_struct() -> Column:
    return struct("work", "vector", "bar")


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Compute the similarity between each work and its `partners`.

    Each pair is emitted in both directions. A direction is kept if its source work's similarity
    threshold (`bar`) is met or null.
    """
    partners = inline("partners").alias("other", "other_vector", "other_bar")
    pairs = candidates.select("work", "vector", "bar", partners).filter("work != other")
    both_directions = stack(
        lit(2), "work", "other", "bar", "other", "work", "other_bar"
    )
    return (
        pairs.withColumn("similarity", _dot("vector", "other_vector"))
        .select(both_directions.alias("work", "other", "bar"), "similarity")
        .filter("bar IS NULL OR similarity >= bar")
        .drop("bar")
    )


def _top_neighbours(scored_pairs: DataFrame, count: int) -> DataFrame:
    """Return the top `count` distinct neighbours per work, with their rank in `place`."""
    window = Window.partitionBy("work").orderBy(desc("similarity"), "other")
    ranked = scored_pairs.withColumn("place", dense_rank().over(window))
    return materialize(ranked.filter(col("place") <= count).distinct())
