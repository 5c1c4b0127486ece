"""Record linkage and similarity matching for sheet entries and sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    when,
)

from cratebook.functions import cells, csv_lines, records
from cratebook.operators import graph, sets, spelling
from cratebook.operators.columns import with_columns_once, alias_columns
from cratebook.operators.enrichment import with_works
from cratebook.operators.joins import first_per_key, lookup, salt_buckets_for_key
from cratebook.operators.store import resolve_links
from cratebook.operators.validation import filter_linked_rows, with_link
from cratebook.plans.catalog.records import read_store
from cratebook.sources.schemas import NAME_CELLS, ROW_KEYS
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace


def entry_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster rows across all sheets that match on resolved link or on title, artist and year.

    Matching is transitive. Rows are pre-aggregated by link and name, so the graph scales with the
    distinct (link, name) variants rather than with rows or row pairs. Rows are joined only once.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    values = {cell: cells.value(cell) for cell in NAME_CELLS}
    name = when(~array_contains(array(*NAME_CELLS), ""), csv_lines.encode(NAME_CELLS))
    rows = with_link(workspace.sheet_rows()).withColumns(values)
    rows = materialize(rows.select("row_id", "link", name.alias("name")))

    # Join rows to clusters by link, falling back to the name for unlinked rows.
    join_key = coalesce("link", "name")
    variants = (
        rows.filter(join_key.isNotNull())
        .groupBy("link", "name")
        .agg(F.min("row_id").alias("row_id"), count("*").alias("rows"))
        .withColumn("key", join_key)
    )
    variants = resolve_links(variants, read_store(workspace, ["master_id"]), "row_id")
    clusters = _clusters_by_key(materialize(variants))
    buckets = salt_buckets_for_key(col("key"), workspace.hot_links)
    return (
        lookup(
            rows.withColumn("key", join_key),
            clusters,
            ["key"],
            salt="row_id",
            parts=buckets,
        )
        .withColumn("cluster_id", coalesce("cluster_id", "row_id"))
        .select("row_id", "cluster_id", "cluster_rows", "cluster_links")
        .fillna({"cluster_rows": 1, "cluster_links": 0})
    )


def _clusters_by_key(variants: DataFrame) -> DataFrame:
    """Map each join key to its connected component in the link-name graph.

    Each variant is an edge between its link and its name. A node's ID is its minimum `row_id`.
    """
    edges = variants
    for column, node in (("link", "source"), ("name", "target")):
        node_ids = variants.groupBy(column).agg(F.min("row_id").alias(node))
        edges = lookup(edges, node_ids, [column], salt="row_id")
    edges = materialize(
        edges.drop("link", "name").withColumn("node", coalesce("source", "target"))
    )

    with_roots = lookup(edges, graph.component_roots(edges), ["node"])
    key_counts = materialize(
        with_roots.groupBy("key", coalesce("root", "node").alias("cluster_id")).agg(
            F.sum("rows").alias("rows"),
            count_if(col("row_id") == col("source")).alias("links"),
        )
    )
    clusters = key_counts.groupBy("cluster_id").agg(
        F.sum("rows").alias("cluster_rows"), F.sum("links").alias("cluster_links")
    )
    return lookup(key_counts, clusters, ["cluster_id"]).select("key", *clusters.columns)


def near_duplicate_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_edits: int = 2,
    min_title_length: int = 5,
) -> DataFrame:
    """Find pairs of near-duplicate rows within a sheet that do not share a link.

    Artists must be equal and titles within `max_edits` edits, ignoring case. Rows with the same
    title and link are matched as one variant to avoid generating pairs that would be discarded.
    """
    match_cols = {
        "artist": lower(cells.value("cover_artists")),
        "text": lower(cells.value("album_name")),
    }
    block_keys = ["sheet_id", "artist"]
    variant_cols = [*block_keys, "text", "link"]
    rows = materialize(
        with_columns_once(
            with_link(Workspace(spark, data_dir, out_dir).sheet_rows()), **match_cols
        )
        .filter((col("artist") != "") & (length("text") >= min_title_length))
        .withColumn("link", cells.stored("link"))
        .select(*variant_cols, "row_id")
    )
    variants = materialize(rows.groupBy(*variant_cols).agg(count("*").alias("copies")))
    titles = materialize(
        variants.groupBy(*block_keys, "text").agg(F.sum("copies").alias("copies"))
    )

    duplicates = titles.filter(col("copies") > 1).select(
        *block_keys, "text", "text", lit(0)
    )
    pairs = spelling.edit_distance_join(titles, block_keys, max_edits).union(duplicates)
    title_keys = [[*block_keys, f"text_{side}"] for side in "ab"]
    pairs = sets.member_pairs(pairs, variants.select(*variant_cols), *title_keys)
    pairs = pairs.filter((col("a") != col("b")) | (col("a") == ""))
    variant_keys = [[*block_keys, f"text_{side}", f"link_{side}"] for side in "ab"]
    pairs = pairs.withColumnsRenamed({"a": "link_a", "b": "link_b"})
    pairs = sets.member_pairs(pairs, rows, *variant_keys)
    return pairs.filter((col("distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("row_a"),
        greatest("a", "b").alias("row_b"),
        "sheet_id",
        "distance",
    )


def similar_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_jaccard: float = 0.5,
    min_links: int = 10,
) -> DataFrame:
    """Find all sheet pairs with similar link sets (Jaccard), such as copies of a starter sheet."""
    rows = filter_linked_rows(Workspace(spark, data_dir, out_dir).sheet_rows())
    sheet_links = rows.select("sheet_id", "link").distinct()
    pairs = sets.find_similar_sets(
        sheet_links, "sheet_id", "link", min_jaccard, min_size=min_links
    )
    return pairs.toDF("sheet_a", "sheet_b", "shared_links", "jaccard")


def _search_text() -> Column:
    text = concat_ws(" ", cells.value("album_name"), cells.value("cover_artists"))
    return lower(text).alias("text")


def _usable_cells(workspace: Workspace) -> DataFrame:
    valid_records = read_store(workspace).filter(records.defect().isNull())
    return valid_records.select("link", *alias_columns(records.sheet_cells()))


def mismatched_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_likeness: float = 0.3,
) -> DataFrame:
    """Find rows whose title or artists do not match the linked catalogue record.

    Review these before an update, which trusts the link and would overwrite the listener's input.
    Title and artists are compared separately by trigram containment, which tolerates typos, word
    order and extra words. Blank cells are ignored. `differs` is 'title', 'artists' or 'both'.
    """

    def name_cols(prefix: str) -> dict[str, Column]:
        fields = {"title": "album_name", "artists": "cover_artists"}
        return {
            f"{prefix}_{name}": lower(cells.value(cell))
            for name, cell in fields.items()
        }

    workspace = Workspace(spark, data_dir, out_dir)
    rows = with_columns_once(
        filter_linked_rows(workspace.sheet_rows()), **name_cols("typed")
    )
    catalog = materialize(
        _usable_cells(workspace).select("link", *alias_columns(name_cols("record")))
    )
    joined = with_works(
        rows.select(*ROW_KEYS, "link", *name_cols("typed")),
        catalog,
        workspace.hot_links,
    )
    scored = with_columns_once(
        joined.filter("typed_title != record_title OR typed_artists != record_artists"),
        title_likeness=spelling.trigram_containment("typed_title", "record_title"),
        artists_likeness=spelling.trigram_containment(
            "typed_artists", "record_artists"
        ),
    )
    title_differs, artists_differ = (
        col(f"{name}_likeness") <= max_likeness for name in ("title", "artists")
    )
    differs = (
        when(title_differs & artists_differ, "both")
        .when(title_differs, "title")
        .when(artists_differ, "artists")
    )
    return scored.filter(differs.isNotNull()).select(
        *ROW_KEYS,
        "link",
        differs.alias("differs"),
        *name_cols("typed"),
        *name_cols("record"),
        "title_likeness",
        "artists_likeness",
    )


def suggest_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Suggest links for unlinked entries from the record with the most similar title and artists.

    Each distinct text is looked up once: by exact match first, then by a trigram search that never
    misses a better match. Ties prefer a master over a release.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    unlinked_rows = materialize(
        with_link(workspace.sheet_rows())
        .filter(isnull("link") & (cells.value("album_name") != ""))
        .select("row_id", _search_text())
    )
    records_by_text = _usable_cells(workspace).groupBy(_search_text())
    candidates = materialize(records_by_text.agg(F.min("link").alias("link")))
    queries = unlinked_rows.select("text").filter(length("text") >= 3).distinct()
    exact_matches = queries.join(candidates, "text").withColumn("similarity", lit(1.0))
    unmatched = queries.join(candidates, "text", "anti")
    fuzzy_matches = spelling.nearest_by_trigrams(unmatched, candidates, min_similarity)
    fuzzy_matches = lookup(
        fuzzy_matches, candidates.toDF("right_text", "link"), ["right_text"]
    )
    best = first_per_key(
        fuzzy_matches.select(col("left_text").alias("text"), "link", "similarity"),
        ["text"],
        [-col("similarity"), "link"],
    )
    return lookup(
        unlinked_rows, exact_matches.unionByName(best), ["text"], "inner"
    ).drop("text")
