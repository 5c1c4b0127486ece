"""Language identification by cross-entropy under per-language character n-gram models.

Spark counts the character n-grams of all training texts. One text in ten is initially held out to
calibrate the inverse temperature that converts cross-entropies to probabilities, and the
per-language cross-entropy thresholds above which predictions are rejected. The final models are
fitted on all texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnotnull,
    length,
    lit,
    percentile_approx,
    pmod,
    size,
    substring,
    xxhash64,
)

from cratebook.llm.batches import Columns, map_texts, map_partitions, iter_text_slices
from cratebook.llm.documents import text_or_empty
from cratebook.llm.kneser_ney import ORDER, KneserNey, Spelling, discount, level
from cratebook.llm.ragged import code_points, list_array, to_python_strings, sums
from cratebook.operators.joins import lookup
from cratebook.sources.scratch import materialize

UNDETERMINED = "und"

_CALIBRATE_ONE_IN = 10
_INVERSE_TEMPERATURES = (0.125, 0.25, 0.5, 1.0, 2.0, 4.0)
# Minimum number of held-out texts required to set a language's cross-entropy threshold.
_MIN_THRESHOLD_SAMPLES = 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, sorted by language name, and their calibration parameters."""

    models: dict[str, KneserNey]
    sharpness: float = 1.0
    # Per language: the median cross-entropy and the margin allowed above it.
    limits: dict[str, tuple[float, float]] = field(default_factory=dict)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (text, language) matrix of bits per character, and per-text character counts."""
        spelling = Spelling.of(texts)
        char_counts = spelling.words.total(np.diff(spelling.offsets))
        bits = np.zeros((len(texts), max(len(self.models), 1)))
        for lang_idx, model in enumerate(self.models.values()):
            ngram_bits = -np.log2(model.chances(spelling.grams))
            bits[:, lang_idx] = spelling.words.total(
                sums(ngram_bits[spelling.codes], spelling.offsets)
            )
        return bits / np.maximum(char_counts, 1)[:, None], char_counts

    def identify(self, texts: pa.Array, min_score: float) -> Columns:
        """Predict the language of each text. See `identify_languages` for the output columns."""
        entropies, char_counts = self.cross_entropies(texts)
        is_scorable = (char_counts > 0) & bool(self.models)
        languages = np.array([*self.models, UNDETERMINED], object)
        best_idx = np.where(is_scorable, entropies.argmin(axis=1), -1)
        min_entropy = entropies.min(axis=1)
        scores = (
            _posteriors(entropies, char_counts, self.sharpness).max(axis=1)
            * is_scorable
        )
        median, margin = np.array(
            [self.limits.get(lang, (np.inf, 0.0)) for lang in languages]
        )[best_idx].T
        is_outlier = min_entropy > median + margin * _entropy_scale(char_counts)
        return {
            "lang_pred": languages[best_idx],
            "score": scores,
            "cross_entropy": pa.array(min_entropy, mask=~is_scorable),
            "rejected": ~is_scorable | (scores < min_score) | is_outlier,
        }


def _entropy_scale(char_counts):
    """Return the relative spread of cross-entropy at a given text length. Accepts Columns too."""
    return 0.1 + (char_counts + 1.0) ** -0.5


def _posteriors(
    entropies: np.ndarray, char_counts: np.ndarray, inv_temp: float
) -> np.ndarray:
    entropy_gaps = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp(-inv_temp * entropy_gaps * np.sqrt(char_counts)[:, None])
    return odds / odds.sum(axis=1, keepdims=True)


def fit_language_identifier(
    docs: DataFrame, *, model_grams: int = 1_000_000, reject_rate: float = 0.002
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a non-null `lang`, including duplicates.

    The models are estimated from all n-grams. Because they are broadcast, they are then pruned to a
    combined `model_grams` n-grams per order, ranked by relative frequency within their language.
    Pruned probability mass backs off to shorter contexts. Cross-entropy thresholds are calibrated
    to reject a fraction `reject_rate` of each language's own texts.
    """
    labelled_df = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled_df = labelled_df.withColumn(
        "left_out", pmod(xxhash64("text"), _CALIBRATE_ONE_IN) == 0
    )
    counts_df = materialize(
        map_partitions(
            labelled_df,
            _count_ngrams,
            "lang string, gram string, count long, left_in long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"), F.sum("left_in").alias("left_in"))
    )
    ngrams_df = materialize(_add_continuation_counts(counts_df))
    uncalibrated = LanguageIdentifier(
        _estimate_models(ngrams_df, "left_in", model_grams)
    )
    calibrated = _calibrate(uncalibrated, labelled_df.filter("left_out"), reject_rate)
    return replace(calibrated, models=_estimate_models(ngrams_df, "count", model_grams))


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_score: float = 0.6,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `carry` columns with `lang_pred`, `score`, `cross_entropy` and `rejected`.

    `lang_pred` is the language with the lowest cross-entropy, with ties broken by name, and `score`
    is its calibrated probability. A text is `rejected` if its score is below `min_score` or its
    cross-entropy exceeds that language's threshold, as is typical for unknown languages.

    Texts that are null or have no letters are labelled `und` with score 0, as are all texts if the
    identifier has no models. Each row is scored only on its full text, so IDs and duplicates do not
    affect the result.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return map_texts(
        docs,
        lambda texts: identifier_bc.value.identify(texts, min_score),
        schema,
        carry,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in iter_text_slices(batches):
        for lang in batch["lang"].unique():
            lang_rows = batch.filter(pc.equal(batch["lang"], lang))
            spelling = Spelling.of(lang_rows["text"])
            words = spelling.words
            columns = {
                "lang": pa.repeat(lang, len(spelling.grams)),
                "gram": np.ascontiguousarray(spelling.grams).view(f"<U{ORDER}").ravel(),
            }
            train_mask = np.repeat(
                ~lang_rows["left_out"].to_numpy(zero_copy_only=False), words.lengths
            )
            for count_col, word_codes in (
                ("count", words.codes),
                ("left_in", words.codes[train_mask]),
            ):
                frequencies = np.repeat(
                    np.bincount(word_codes, minlength=len(words.distinct)),
                    np.diff(spelling.offsets),
                )
                columns[count_col] = np.bincount(
                    spelling.codes, frequencies, len(spelling.grams)
                ).astype(np.int64)
            yield columns


def _add_continuation_counts(counts_df: DataFrame) -> DataFrame:
    """Add n-gram suffixes, counted once per distinct preceding character, and a `length` column."""
    continuation_aggs = [
        count_if(col(name) > 0).alias(name) for name in ("count", "left_in")
    ]
    suffix = substring("gram", 2, ORDER).alias("gram")
    ngrams_df = counts_df
    for _ in range(ORDER - 1):
        counts_df = counts_df.groupBy("lang", suffix).agg(*continuation_aggs)
        ngrams_df = ngrams_df.unionByName(counts_df)
    return ngrams_df.withColumn("length", length("gram"))


def _estimate_models(
    ngrams_df: DataFrame, count_col: str, model_grams: int
) -> dict[str, KneserNey]:
    """Fit per-language models, computing discounts, context totals and alphabet before pruning."""
    count = col("count")
    context = col("gram").substr(lit(1), col("length") - 1)
    observed_df = ngrams_df.filter(col(count_col) > 0).select(
        "lang",
        "length",
        "gram",
        context.alias("context"),
        col(count_col).alias("count"),
    )
    unigrams_df = observed_df.filter(col("length") == 1)
    languages, alphabet_size = unigrams_df.agg(
        collect_set("lang"), size(collect_set("gram")) + 1
    ).first()
    order_stats_df = observed_df.groupBy("lang", "length").agg(
        discount(count_if(count == 1), count_if(count == 2)).alias("discount"),
        F.sum(count).alias("overall"),
    )
    context_totals_df = observed_df.groupBy("lang", "context").agg(
        F.sum(count).alias("total")
    )
    ngram_stats_df = materialize(
        lookup(
            lookup(observed_df, context_totals_df, ["lang", "context"]),
            order_stats_df,
            ["lang", "length"],
        )
    )

    levels_by_lang = {lang: [] for lang in sorted(languages)}
    for order in range(1, ORDER + 1):
        ranked_df = ngram_stats_df.filter(col("length") == order).orderBy(
            -count / col("overall"), "lang", "gram"
        )
        top_ngrams = ranked_df.limit(model_grams).toArrow()
        for lang, levels in levels_by_lang.items():
            lang_rows = top_ngrams.filter(pc.field("lang") == lang)
            ngrams = code_points(
                "".join(to_python_strings(lang_rows["gram"].combine_chunks()))
            )
            stats = (
                lang_rows[name].to_numpy() for name in ("count", "total", "discount")
            )
            levels.append(level(ngrams.reshape(-1, order), *stats))
    return {
        lang: KneserNey(levels, alphabet_size)
        for lang, levels in levels_by_lang.items()
    }


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, reject_rate: float
) -> LanguageIdentifier:
    """Fit the inverse temperature (by log loss) and rejection thresholds on all held-out texts."""
    languages = list(identifier.models)
    if not languages:
        return identifier
    identifier_bc = holdout_df.sparkSession.sparkContext.broadcast(identifier)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_text_slices(batches):
            entropies, char_counts = identifier_bc.value.cross_entropies(batch["text"])
            label_idx = (
                np.arange(len(batch)),
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy(),
            )
            label_probs = [
                _posteriors(entropies, char_counts, inv_temp)[label_idx]
                for inv_temp in _INVERSE_TEMPERATURES
            ]
            losses = -np.log(np.column_stack(label_probs) + 1e-6)
            yield {
                "lang": batch["lang"],
                "entropy": entropies[label_idx],
                "characters": char_counts,
                "losses": list_array(
                    losses.ravel(),
                    np.arange(len(batch) + 1) * len(_INVERSE_TEMPERATURES),
                ),
            }

    schema = "lang string, entropy double, characters long, losses array<double>"
    scored_df = map_partitions(
        holdout_df.filter(col("lang").isin(languages)), score_partition, schema
    )
    scored_df = materialize(scored_df.filter(col("characters") > 0))
    losses = scored_df.agg(
        *[F.sum(col("losses")[i]) for i in range(len(_INVERSE_TEMPERATURES))]
    ).first()
    # Regularise weakly towards 1 in case the held-out texts are too few or too easy to classify.
    regularised_losses = np.abs(np.log(_INVERSE_TEMPERATURES)) + [
        loss or 0 for loss in losses
    ]
    best_inv_temp = _INVERSE_TEMPERATURES[regularised_losses.argmin()]

    medians_df = scored_df.groupBy("lang").agg(
        percentile_approx("entropy", 0.5).alias("usual")
    )
    scaled_deviation = (col("entropy") - col("usual")) / _entropy_scale(
        col("characters")
    )
    thresholds_df = (
        lookup(scored_df, medians_df, ["lang"])
        .groupBy("lang", "usual")
        .agg(
            percentile_approx(scaled_deviation, 1 - reject_rate).alias("leeway"),
            F.count("*").alias("texts"),
        )
        .filter(col("texts") >= _MIN_THRESHOLD_SAMPLES)
    )
    return replace(
        identifier,
        sharpness=best_inv_temp,
        limits={row.lang: (row.usual, row.leeway) for row in thresholds_df.collect()},
    )
