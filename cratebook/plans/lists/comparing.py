"""Compare published lists with the sheets that follow them and with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from cratebook.functions import cells, reasons
from cratebook.operators import sets
from cratebook.operators.joins import semi_join, lookup
from cratebook.operators.lists import classify_lines, list_links
from cratebook.operators.ordering import number_rows
from cratebook.operators.validation import catalog_entries, with_link
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

_FOLLOWED_LIST_KEYS = ["sheet_id", "file_name"]


def list_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the total, on-sheet and listened links for each list that a sheet follows.

    A sheet follows the lists that it names as reasons. `next_missing` is the list's first link that
    is not on the sheet.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    entries = catalog_entries(workspace.sheet_rows())
    links = list_links(workspace.delivered("list_lines"))
    ranked_links = materialize(
        number_rows(links, ["file_name"], ["line_id"], total="list_links")
    )
    sheet_links = materialize(
        entries.filter(isnotnull("link"))
        .groupBy("sheet_id", "link")
        .agg(bool_or("listened").alias("listened"))
    )

    file_name = reasons.file_name("reason").alias("file_name")
    exploded = entries.select(
        "sheet_id", explode(array_distinct("reasons")).alias("reason")
    )
    referenced_lists = exploded.select("sheet_id", file_name)
    list_sizes = ranked_links.filter(col("place") == 1).select(
        "file_name", "list_links"
    )
    sheet_sizes = sheet_links.groupBy("sheet_id").agg(count("*").alias("sheet_links"))
    followed = lookup(referenced_lists.distinct(), list_sizes, ["file_name"], "inner")
    followed = materialize(lookup(followed, sheet_sizes, ["sheet_id"]))

    shared_links = sets.shared_members(
        followed,
        sets.PairSide(sheet_links, "sheet_id", "sheet_links"),
        sets.PairSide(
            ranked_links.select("file_name", "link", "place"), "file_name", "list_links"
        ),
        "link",
    )
    coverage = _count_and_find_gap(followed, shared_links).join(
        followed, _FOLLOWED_LIST_KEYS
    )
    links_by_place = ranked_links.select(
        "file_name", "place", col("link").alias("next_missing")
    )
    return lookup(coverage, links_by_place, ["file_name", "place"]).select(
        *_FOLLOWED_LIST_KEYS, "list_links", "on_sheet", "listened", "next_missing"
    )


def _count_and_find_gap(followed: DataFrame, shared_links: DataFrame) -> DataFrame:
    """Compute `on_sheet`, `listened` and the first missing position (`place`) per followed list.

    The first gap is at position 1 or directly after a position that is on the sheet. Checking only
    those avoids scanning the full list, which may be far longer, for every sheet that follows it.
    """
    exploded = shared_links.select(
        *_FOLLOWED_LIST_KEYS, "place", "listened", explode(lit([0, 1])).alias("step")
    )
    candidates = exploded.select(
        *_FOLLOWED_LIST_KEYS,
        (col("place") + col("step")).alias("place"),
        when(col("step") == 0, col("listened")).alias("heard"),
    ).unionByName(
        followed.select(*_FOLLOWED_LIST_KEYS, lit(1).alias("place")),
        allowMissingColumns=True,
    )
    positions = candidates.groupBy(*_FOLLOWED_LIST_KEYS, "place").agg(
        F.max("heard").alias("heard")
    )
    return positions.groupBy(*_FOLLOWED_LIST_KEYS).agg(
        count("heard").alias("on_sheet"),
        count_if("heard").alias("listened"),
        F.min(when(isnull("heard"), col("place"))).alias("place"),
    )


def list_overlap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_jaccard: float = 0.25,
    min_shared: int = 3,
) -> DataFrame:
    """Find all pairs of lists with similar link sets, by Jaccard similarity."""
    links = list_links(Workspace(spark, data_dir, out_dir).delivered("list_lines"))
    pairs = sets.find_similar_sets(links, "file_name", "link", min_jaccard, min_shared)
    return pairs.toDF("file_a", "file_b", "shared_links", "jaccard")


def list_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report data quality and cross-file consistency metrics for each published list file.

    A link is 'missing' if a line cites a list as its reason but that list's file lacks the link,
    and 'stray' if the file has it but no line cites that list for it. Both suggest files that were
    truncated or written at different times. Findings are written to `list_findings`, each with the
    first line that shows it.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    lines = with_link(classify_lines(workspace.delivered("list_lines")))
    lines = materialize(
        lines.select("line_id", "file_name", "outcome", "link", "reasons")
    )
    findings = workspace.save("list_findings", _misfiled_links(lines))

    outcome = col("outcome")
    finding = col("finding")
    return (
        lines.unionByName(findings, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(outcome == "loaded").alias("loaded_lines"),
            count_if((outcome == "loaded") & isnull("link")).alias("unlinked_lines"),
            count_if(outcome == "repeat").alias("repeated_lines"),
            count_if(outcome == "malformed").alias("malformed_lines"),
            count_if(finding == "missing").alias("missing_links"),
            count_if(finding == "stray").alias("stray_links"),
        )
    )


def _misfiled_links(lines: DataFrame) -> DataFrame:
    join_keys = ["file_name", "link"]
    linked_lines = lines.filter(isnotnull("link"))
    actual = linked_lines.groupBy(*join_keys).agg(F.min("line_id").alias("held_at"))
    expected = (
        linked_lines.withColumn("reason", explode(cells.parts("reasons")))
        .groupBy(reasons.file_name("reason").alias("file_name"), "link")
        .agg(F.min("line_id").alias("claimed_at"))
    )
    finding = when(isnull("held_at"), "missing").when(isnull("claimed_at"), "stray")
    line_id = coalesce("held_at", "claimed_at")
    return (
        actual.join(semi_join(expected, lines, ["file_name"]), join_keys, "full")
        .select(*join_keys, finding.alias("finding"), line_id.alias("line_id"))
        .filter(isnotnull("finding"))
    )
