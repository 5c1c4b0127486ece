"""Predict listeners' scores and drop risk for sheet entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from cratebook.functions import dates, links
from cratebook.functions.cells import MAX_SCORE, MIN_SCORE
from cratebook.models.effects import EffectsModel
from cratebook.operators import ratings
from cratebook.operators.duplicates import ENTRY_KEY
from cratebook.operators.joins import first_per_key
from cratebook.operators.ordering import top_per_group
from cratebook.operators.validation import catalog_entries, is_unrated
from cratebook.sources.schemas import ROW_KEYS
from cratebook.sources.scratch import materialize
from cratebook.sources.workspace import Workspace

# Shrinkage per factor for each model, in fitting order. The dropped label is far noisier than a
# score, so its effects need stronger regularization.
SCORE_FACTORS = {"listener": 2.0, "work": 1.0, "taste": 3.0}
DROP_FACTORS = {"link_kind": 20.0, "decade": 50.0, "listener": 15.0, "work": 15.0}


def with_score_factors(entries: DataFrame) -> DataFrame:
    """Add the score model's factors: listener, work and taste (listener-genre interactions)."""
    listener = col("sheet_id").cast("string")
    taste = transform(
        array_distinct("genres"), lambda genre: concat_ws(":", listener, genre)
    )
    return entries.withColumns(
        {"listener": listener, "work": col("link"), "taste": taste}
    )


def _fit_score_model(rated: DataFrame) -> EffectsModel:
    midpoint = (MIN_SCORE + MAX_SCORE) / 2
    return EffectsModel.fit(with_score_factors(rated), "score", SCORE_FACTORS, midpoint)


def predict_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on each listener's earlier ratings and predict the most recent 20%.

    A score is modelled as the global mean plus listener, work and listener-genre effects. The model
    is saved to `score_model` and can be read back with `EffectsModel.load`.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    split = materialize(
        ratings.split_ratings(catalog_entries(workspace.sheet_rows()), "genres")
    )
    model = _fit_score_model(split.filter(~col("is_test")))
    model.save(workspace.table("score_model"))
    predictions = model.predict(
        with_score_factors(split.filter("is_test")), MIN_SCORE, MAX_SCORE
    )
    return predictions.select(*ENTRY_KEY, "row_id", "score", "predicted")


def rank_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, count: int = 10
) -> DataFrame:
    """Return the top `count` unrated works on each sheet by predicted score."""
    sheet_rows = Workspace(spark, data_dir, out_dir).sheet_rows()
    rated = materialize(ratings.first_ratings(catalog_entries(sheet_rows), "genres"))
    unrated = catalog_entries(sheet_rows.filter(is_unrated())).filter(isnotnull("link"))
    queue = first_per_key(
        unrated.select(*ENTRY_KEY, "row_id", "genres"), ENTRY_KEY, ["row_id"]
    )
    queue = materialize(
        with_score_factors(queue.join(rated, list(ENTRY_KEY), "left_anti"))
    )

    predictions = _fit_score_model(rated).predict(queue, MIN_SCORE, MAX_SCORE)
    top_n = top_per_group(
        predictions, ["sheet_id"], [desc("predicted"), "row_id"], count
    )
    return top_n.select("sheet_id", "place", "link", "row_id", "predicted")


def predict_dropped(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that an entry is dropped rather than listened to.

    The last 20% of each sheet's labelled rows are held out of training. They are scored along with
    the unlabelled rows and keep their true `dropped` label for evaluation.
    """
    link_kind = (
        when(isnull("link"), "none")
        .when(links.is_master("link"), "master")
        .otherwise("release")
    )
    entries = materialize(
        catalog_entries(Workspace(spark, data_dir, out_dir).sheet_rows()).select(
            *ROW_KEYS,
            when(col("listened") | col("dropped"), col("dropped")).alias("dropped"),
            link_kind.alias("link_kind"),
            coalesce(dates.decade("release_year").cast("string"), lit("none")).alias(
                "decade"
            ),
            col("sheet_id").cast("string").alias("listener"),
            col("link").alias("work"),
        )
    )
    labelled = ratings.hold_out_last(entries.filter(isnotnull("dropped")), ["row_id"])
    train = labelled.filter(~col("is_test")).withColumn(
        "label", col("dropped").cast("double")
    )
    model = EffectsModel.fit(train, "label", DROP_FACTORS, default=0.5)

    to_score = (
        labelled.filter("is_test")
        .drop("is_test")
        .union(entries.filter(isnull("dropped")))
    )
    risk = col("predicted").alias("risk")
    return model.predict(to_score, 0.0, 1.0).select(*ROW_KEYS, "dropped", risk)
