"""Select the top-ranked works that each sheet doesn't own from the charts it follows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, sequence

from cratebook.functions.cells import ColumnOrName
from cratebook.operators.joins import anti_join, lookup, salted_lookup
from cratebook.operators.ordering import number_rows
from cratebook.operators.sets import PairSide, shared_members
from cratebook.sources.scratch import materialize


def _rank_to_page(rank_col: str) -> Column:
    """Bucket ranks into pages that double in size: rank 1, ranks 2-3, ranks 4-7 and so on."""
    return length(F.bin(rank_col))


def top_unowned_links(
    follows: DataFrame,
    charts: DataFrame,
    order_by: Sequence[ColumnOrName],
    owned: DataFrame,
    count: int,
) -> DataFrame:
    """Return at least the top `count` unowned links from each chart that a sheet follows.

    `follows` is keyed by sheet_id and chart, `charts` by chart and link, `owned` by sheet_id and
    link. The result has the columns of `follows` and `charts`.

    Joining followers to entire charts would be quadratic for a popular chart. A sheet that owns n
    of a chart's links only needs the top n + `count`, so the join is limited to that depth.
    """
    follows = materialize(follows)
    owned = materialize(owned.select("sheet_id", "link"))
    ranked = materialize(
        number_rows(charts, ["chart"], order_by, "rank", total="chart_size")
    )

    chart_sizes = ranked.filter(col("rank") == 1).select("chart", "chart_size")
    sheet_sizes = owned.groupBy("sheet_id").agg(F.count("*").alias("sheet_size"))
    with_chart_size = salted_lookup(follows, chart_sizes, ["chart"], "sheet_id")
    with_sizes = lookup(with_chart_size, sheet_sizes, ["sheet_id"])
    overlap = shared_members(
        with_sizes,
        PairSide(owned, "sheet_id", "sheet_size"),
        PairSide(ranked.select("chart", "link"), "chart", "chart_size"),
        "link",
    )
    owned_counts = overlap.groupBy("sheet_id", "chart").agg(F.count("*").alias("taken"))

    pages = (
        follows.join(owned_counts, ["sheet_id", "chart"], "left")
        .withColumn("depth", coalesce("taken", lit(0)) + count)
        .withColumn("page", explode(sequence(lit(1), _rank_to_page("depth"))))
    )
    paged_charts = ranked.withColumn("page", _rank_to_page("rank"))
    joined = salted_lookup(
        materialize(pages), paged_charts, ["chart", "page"], "sheet_id", "inner"
    )
    columns = dict.fromkeys([*follows.columns, *charts.columns])
    candidates = joined.filter(col("rank") <= col("depth")).select(*columns)
    return anti_join(candidates, owned, ["sheet_id", "link"])
