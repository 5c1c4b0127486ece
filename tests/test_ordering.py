"""Test block-wise ranks and running aggregates against standard window functions."""

from random import Random

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from cratebook.operators.ordering import OrderedGroups, number_rows, top_per_group
from tests.comparing import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("spread_out")
ORDER = ["day", "id"]


def group_window() -> WindowSpec:
    return Window.partitionBy("group").orderBy(*ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame skewed towards one group and one day, with mostly null amounts."""
    rng = Random(3)
    data = [
        (
            max(rng.randint(-20, 9), 0),
            max(rng.randint(-9, 3), 0),
            row_id,
            rng.randint(-9, 9),
        )
        for row_id in range(800)
    ]
    df = spark.createDataFrame(data, "group int, day int, id int, amount int")
    return df.withColumn("amount", when(col("id") % 150 == 0, col("amount")))


def test_running_aggregates_match_window_functions(rows):
    amount = col("amount")
    amount_or_zero = coalesce("amount", lit(0))
    blockwise = (
        OrderedGroups.of(rows, ["group"], ORDER)
        .with_running_sum("sum", amount_or_zero, total="total")
        .with_running_max("max", amount)
        .with_running_min("min", amount)
        .with_previous("previous", col("id"))
    )
    window_cols = {
        "sum": F.sum(amount_or_zero).over(group_window()),
        "total": F.sum(amount_or_zero).over(Window.partitionBy("group")),
        "max": F.max(amount).over(group_window()),
        "min": F.min(amount).over(group_window()),
        "previous": lag("id").over(group_window()),
    }
    assert to_sorted_tuples(blockwise.rows, "id", *window_cols) == to_sorted_tuples(
        rows.withColumns(window_cols), "id", *window_cols
    )


def test_skewed_group_is_split_across_partitions(rows):
    sizes_df = number_rows(rows, ["group"], ORDER).groupBy(spark_partition_id()).count()
    assert (
        max(r["count"] for r in sizes_df.collect())
        < rows.filter("group = 0").count() * 0.7
    )


def test_number_rows_without_group_keys(rows):
    numbered_df = number_rows(rows, [], [desc("id")])
    assert to_sorted_tuples(numbered_df, "place", "id") == [
        (rank, 800 - rank) for rank in range(1, 801)
    ]


@pytest.mark.parametrize("count", [0, 3, 40])
def test_top_per_group_below_and_above_window_group_limit_threshold(
    rows, configured, count
):
    configured({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    expected_df = rows.withColumn("place", row_number().over(group_window())).filter(
        f"place <= {count}"
    )
    assert to_sorted_tuples(
        top_per_group(rows, ["group"], ORDER, count), *expected_df.columns
    ) == to_sorted_tuples(expected_df)
