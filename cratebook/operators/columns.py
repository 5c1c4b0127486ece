"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    explode,
    inline,
    lit,
    struct,
    when,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference, so regular
    expressions and JSON parsing would run several times per row. Spark does not push these filters
    through a generator, so a single-row generator acts as a barrier. It also starts a new method in
    the generated code, which keeps a long chain of rules within the JVM's method size limit for
    compilation.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(struct(*alias_columns(columns)))))


def explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return a generator column that yields the name of each condition that is true for a row."""
    names = array(*[when(condition, name) for name, condition in conditions.items()])
    return explode(array_except(names, array(lit(None).cast("string"))))
