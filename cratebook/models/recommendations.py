"""Recommend works that a listener hasn't heard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, col, desc, explode, lit, when

from cratebook.operators.charts import top_unowned_links
from cratebook.operators.joins import lookup
from cratebook.operators.ordering import top_per_group
from cratebook.operators.ratings import split_ratings
from cratebook.operators.validation import catalog_entries
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

# Key and weight of the global popularity chart. The key cannot collide with a `reasons` value, and
# the weight is relative to a list that accounts for all of a listener's plays.
_GLOBAL_KEY = ""
_GLOBAL_WEIGHT = 0.3


def recommend_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Recommend works heard by other listeners who follow the same lists.

    A work's `strength` is the highest probability of any two-hop path from the listener, through
    one of their `reasons`, to a work anyone heard for that reason. Only the training ratings are
    used, leaving the most recent 20% for evaluation.
    """
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    train = materialize(split_ratings(entries, "reasons").filter(~col("is_test")))
    chart = explode(array_union("reasons", array(lit(_GLOBAL_KEY))))
    plays = train.select("sheet_id", "link", chart.alias("chart"))

    sheet_totals = train.groupBy("sheet_id").agg(F.count("*").alias("total"))
    chart_totals = plays.groupBy("chart").agg(F.count("*").alias("total"))
    share = col("count") / col("total")
    interest = when(col("chart") == _GLOBAL_KEY, _GLOBAL_WEIGHT).otherwise(share)
    follows = lookup(
        plays.groupBy("sheet_id", "chart").count(), sheet_totals, ["sheet_id"]
    )
    charts = lookup(plays.groupBy("chart", "link").count(), chart_totals, ["chart"])

    candidates = top_unowned_links(
        follows.select("sheet_id", "chart", interest.alias("interest")),
        charts.select("chart", "link", share.alias("popularity")),
        [desc("popularity"), "link"],
        train,
        count,
    )
    strength = F.max(col("interest") * col("popularity")).alias("strength")
    scored = candidates.groupBy("sheet_id", "link").agg(strength)
    top_n = top_per_group(scored, ["sheet_id"], [desc("strength"), "link"], count)
    return top_n.select("sheet_id", "place", "link", "strength")
