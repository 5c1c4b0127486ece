"""Ranking and running aggregates within groups that may be too large for one task.

A regular window function sends a whole group to one task. Here the rows are first range-partitioned
into blocks of similar size. Windows run within each block, and a summary with one row per group and
block carries forward the contribution of the preceding blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sort_array,
    spark_partition_id,
    struct,
)

from cratebook.functions.cells import ColumnOrName, to_column
from cratebook.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows range-partitioned into blocks. Needs non-null `keys` and no ties in `order`."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Range-partition the rows into blocks, materialized because Spark samples the bounds."""
        partitioned = rows.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.blocks.drop(_BLOCK_COLUMN)

    def with_running_sum(
        self, name: str, value: Column, total: str | None = None
    ) -> "OrderedGroups":
        """Add the running sum of `value` and, if `total` names a column, the group total."""
        carry_columns = {"_before": F.sum("_summary").over(self._earlier_blocks())}
        if total:
            carry_columns[total] = F.sum("_summary").over(
                Window.partitionBy(*self.keys)
            )
        local_sum = F.sum(value).over(self._so_far())
        return self._add(
            name, local_sum + coalesce("_before", lit(0)), F.sum(value), carry_columns
        )

    def with_running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running maximum of `value`, ignoring nulls."""
        carry_columns = {"_before": F.max("_summary").over(self._earlier_blocks())}
        local_max = F.max(value).over(self._so_far())
        return self._add(
            name, greatest(local_max, "_before"), F.max(value), carry_columns
        )

    def with_running_min(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running minimum of `value`, ignoring nulls."""
        carry_columns = {"_before": F.min("_summary").over(self._earlier_blocks())}
        local_min = F.min(value).over(self._so_far())
        return self._add(name, least(local_min, "_before"), F.min(value), carry_columns)

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the previous row's `value`. Requires non-null values and an ascending order."""
        carry_columns = {"_before": lag("_summary").over(self._across_blocks())}
        local_lag = lag(value).over(self._in_block())
        last_in_block = max_by(value, struct(*self.order))
        return self._add(
            name, coalesce(local_lag, "_before"), last_in_block, carry_columns
        )

    def _add(
        self,
        name: str,
        result: Column,
        summary: Column,
        carry_columns: dict[str, Column],
    ) -> "OrderedGroups":
        block_key = [*self.keys, _BLOCK_COLUMN]
        summaries = self.blocks.groupBy(*block_key).agg(summary.alias("_summary"))
        joined = self.blocks.join(
            summaries.withColumns(carry_columns).drop("_summary"), block_key
        )
        return replace(self, blocks=joined.withColumn(name, result).drop("_before"))

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(*self.order)

    def _so_far(self) -> WindowSpec:
        return self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK_COLUMN)

    def _earlier_blocks(self) -> WindowSpec:
        return self._across_blocks().rowsBetween(Window.unboundedPreceding, -1)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "place",
    total: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group and, if `total` names a column, the group's row count.

    With no keys, all rows form a single group.
    """
    return (
        OrderedGroups.of(rows, keys, order).with_running_sum(name, lit(1), total).rows
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows per group, with their 1-based row number as `place`.

    Below the window group limit threshold, Spark applies the limit in each task before the shuffle,
    so a skewed group is never sent whole to one task. Otherwise, rows are numbered block by block.
    """
    if count < 0:
        raise ValueError(f"count must not be negative, got {count}")
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if count < int(threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        numbered = rows.withColumn("place", row_number)
    else:
        numbered = number_rows(rows, keys, order)
    return numbered.filter(col("place") <= count).withColumn(
        "place", col("place").cast("int")
    )


def position_to_page(position_col: str, page_size: int) -> Column:
    """Return the 1-based page number for a row position. Pagination bounds the size of a group."""
    if page_size < 1:
        raise ValueError(f"a page must hold at least one row, got {page_size}")
    return call_function("div", col(position_col) - 1, lit(page_size)) + 1


def concat_in_order(text: ColumnOrName, position_col: str, separator: str) -> Column:
    """Concatenate `text` by position. This aggregate collects its group, so use it on pages."""
    collected = collect_list(struct(position_col, to_column(text).alias("text")))
    return concat_ws(separator, sort_array(collected)["text"])
