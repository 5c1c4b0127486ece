"""Per-listener history and progress reports.

Window functions run after each sheet's rows are aggregated by month or day, so window partition
size is bounded by the date range rather than the sheet's row count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    max_by,
    min_by,
    month,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from cratebook.functions import cells, links
from cratebook.operators import dumps
from cratebook.operators.joins import semi_join
from cratebook.operators.validation import catalog_entries
from cratebook.sources.workspace import Workspace


def list_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report listening progress and the next pending row for each sheet and reason."""
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    is_done = col("listened") | col("dropped")
    return (
        entries.withColumn("reason", explode(array_distinct("reasons")))
        .groupBy("sheet_id", "reason")
        .agg(
            count("*").alias("entries"),
            count_if("listened").alias("listened"),
            count_if("dropped").alias("dropped"),
            count_if(~is_done).alias("pending"),
            (count_if(is_done) / count("*")).alias("done_share"),
            avg(cells.valid_score_or_null("score")).alias("mean_score"),
            F.min(when(~is_done, col("row_id"))).alias("next_row_id"),
        )
    )


def listening_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate listens per sheet and month, with a rolling 12-month count and a running total."""
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    monthly_stats = (
        entries.filter("listened")
        .groupBy("sheet_id", trunc("listened_on", "month").alias("month_start"))
        .agg(
            count("*").alias("listens"),
            # Count distinct days with a day-of-month bitmask to avoid another shuffle.
            bit_count(bit_or(expr("shiftleft(1L, day(listened_on))"))).alias(
                "active_days"
            ),
            avg(cells.valid_score_or_null("score")).alias("mean_score"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    month_window = Window.partitionBy("sheet_id").orderBy(month_index)
    return monthly_stats.withColumns(
        {
            "listens_12m": F.sum("listens").over(month_window.rangeBetween(-11, 0)),
            "listens_so_far": F.sum("listens").over(month_window),
        }
    )


def listening_streaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each listener's streaks of consecutive listening days and the gaps between them."""
    entries = catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows())
    daily_counts = entries.filter("listened").groupBy("sheet_id", "listened_on").count()
    window = Window.partitionBy("sheet_id")
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = unix_date("listened_on") - row_number().over(
        window.orderBy("listened_on")
    )
    streaks = (
        daily_counts.withColumn("streak", streak_id)
        .groupBy("sheet_id", "streak")
        .agg(
            F.min("listened_on").alias("first_day"),
            F.max("listened_on").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("count").alias("listens"),
        )
    )
    previous_end = lag("last_day").over(window.orderBy("first_day"))
    length_window = window.orderBy(desc("day_count"), "first_day")
    return streaks.drop("streak").withColumns(
        {
            "pause_days": datediff("first_day", previous_end) - 1,
            "is_longest": row_number().over(length_window) == 1,
        }
    )


def dump_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each sheet's additions, removals and score changes since its latest valid export."""
    workspace = Workspace(spark, data_dir, out_dir)
    valid_dumps = dumps.validate_dumps(workspace.delivered("dump_files")).filter(
        isnull("cause")
    )
    exported = dumps.dump_entries(valid_dumps).select(
        "sheet_id",
        "dump_id",
        "entry_no",
        links.link_of("catalog_url").alias("link"),
        "score",
    )
    latest_dumps = valid_dumps.groupBy("sheet_id").agg(
        max_by("dump_id", struct("exported_at", "dump_id")).alias("dump_id")
    )

    def get_first_scores(
        entries: DataFrame, order_col: str, output_col: str
    ) -> DataFrame:
        grouped = entries.filter(isnotnull("link")).groupBy("sheet_id", "link")
        return grouped.agg(
            struct(min_by("score", order_col).alias("score")).alias(output_col)
        )

    old = get_first_scores(
        semi_join(exported, latest_dumps, ["dump_id"]), "entry_no", "old"
    )
    current = semi_join(
        catalog_entries(workspace.sheet_rows()), latest_dumps, ["sheet_id"]
    )
    new = get_first_scores(current, "row_id", "new")
    old_score = col("old.score")
    new_score = col("new.score")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(old_score.isNull(), "rated")
        .when(new_score.isNull(), "unrated")
        .otherwise("rescored")
    )
    return (
        old.join(new, ["sheet_id", "link"], "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "sheet_id",
            "link",
            change_type.alias("kind"),
            old_score.alias("old_score"),
            new_score.alias("new_score"),
        )
    )
