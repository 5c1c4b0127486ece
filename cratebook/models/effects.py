"""An additive model: a global mean plus one effect per factor level."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
)
from pyspark.sql.types import ArrayType

from cratebook.operators.joins import lookup
from cratebook.sources.scratch import materialize
from cratebook.sources.tables import Table

_MEAN_KEY = "(mean)"


@dataclass(frozen=True)
class EffectsModel:
    """A global mean, plus a DataFrame of `level` and `effect` for each factor.

    Input rows are keyed by `row_id`. Each factor is a column holding either a string or an array of
    distinct strings whose effects are averaged. Null and unseen levels have zero effect.
    """

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, shrinkage: Mapping[str, float], default: float
    ) -> "EffectsModel":
        """Fit the factors sequentially, each on the residuals of the previous ones.

        A factor's shrinkage is a pseudo-count of zero-effect rows, which regularizes rare levels
        towards zero. If the input is empty, the model predicts `default`.
        """
        df = materialize(df.select("row_id", target, *shrinkage))
        mean = df.agg(coalesce(avg(target), lit(default))).first()[0]
        df = df.withColumn("predicted", lit(mean))
        effects = {}
        for factor, pseudo_count in shrinkage.items():
            residual_sum = F.sum(col("weight") * (col(target) - col("predicted")))
            effect = (residual_sum / (F.sum("weight") + pseudo_count)).alias("effect")
            effects[factor] = materialize(
                _explode_levels(df, factor).groupBy("level").agg(effect)
            )
            df = _add_effects(df, factor, effects[factor])
        return cls(mean, effects)

    def predict(
        self, df: DataFrame, lower_bound: float, upper_bound: float
    ) -> DataFrame:
        """Add a `predicted` column, clipped to the given bounds.

        Rounding to six decimals removes floating-point noise caused by summation order.
        """
        df = df.withColumn("predicted", lit(self.mean))
        for factor, effects in self.effects.items():
            df = _add_effects(df, factor, effects)
        clipped = least(greatest("predicted", lit(lower_bound)), lit(upper_bound))
        return df.withColumn("predicted", F.round(clipped, 6))

    def save(self, table: Table) -> None:
        """Write the model as rows of factor, level and effect."""
        mean = table.spark.range(1).select(lit(_MEAN_KEY), lit(""), lit(self.mean))
        factors = [df.select(lit(name), "*") for name, df in self.effects.items()]
        table.replace(
            reduce(DataFrame.union, factors, mean).toDF("factor", "level", "effect")
        )

    @classmethod
    def load(cls, table: Table) -> "EffectsModel":
        """Load the model most recently saved to the table."""
        df = table.read()
        means = dict(df.groupBy("factor").agg(avg("effect")).collect())
        mean = means.pop(_MEAN_KEY)
        by_factor = {name: df.filter(col("factor") == name) for name in sorted(means)}
        return cls(
            mean, {name: effects.drop("factor") for name, effects in by_factor.items()}
        )


def _is_multi_valued(df: DataFrame, factor: str) -> bool:
    return isinstance(df.schema[factor].dataType, ArrayType)


def _explode_levels(df: DataFrame, factor: str) -> DataFrame:
    """Explode each row into one row per non-null level, with weights that sum to 1."""
    if _is_multi_valued(df, factor):
        level = explode(factor)
        weight = 1 / array_size(factor)
    else:
        level, weight = col(factor), lit(1.0)
    exploded = df.withColumn("level", level).filter(isnotnull("level"))
    return exploded.withColumn("weight", weight)


def _add_effects(df: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    if _is_multi_valued(df, factor):
        matched = lookup(
            _explode_levels(df.select("row_id", factor), factor),
            effects,
            ["level"],
            "inner",
        )
        weighted_effect = F.sum(col("weight") * col("effect")).alias("effect")
        joined = df.join(
            matched.groupBy("row_id").agg(weighted_effect), "row_id", "left"
        )
    else:
        joined = lookup(df, effects.toDF(factor, "effect"), [factor], salt="row_id")
    predicted = col("predicted") + coalesce("effect", lit(0.0))
    return joined.withColumn("predicted", predicted).drop("effect")
