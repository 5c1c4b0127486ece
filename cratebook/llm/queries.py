"""Queries that run the operators with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from cratebook.llm import toxicity
from cratebook.llm.decontamination import contamination
from cratebook.llm.documents import in_fold, read_table, normalize_whitespace
from cratebook.llm.exact_dedup import exact_duplicates
from cratebook.llm.jaccard_join import near_duplicates
from cratebook.llm.language_id import fit_language_identifier, identify_languages
from cratebook.llm.licenses import scan_licenses
from cratebook.llm.lm_scoring import fit_language_model, score_texts
from cratebook.llm.packing import pack_documents
from cratebook.llm.quality import score_quality
from cratebook.llm.secret_scan import PATTERNS, scan_secrets
from cratebook.llm.unigrams import Unigrams


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(name).alias("label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, width=3, percent=90).drop("row_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece with a CRC-32 of its ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log10 probabilities with unigram and attention models trained on 80% of the texts."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    unigrams = Unigrams.of(docs.filter(~held_out))
    model = fit_language_model(docs.filter(~held_out), unigrams)
    return score_texts(docs, model, unigrams).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with two co-trained views, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 5)
    is_high_quality = col("score") >= 0.5
    return score_quality(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        is_high_quality.cast("int").alias("predicted"),
        is_high_quality.alias("kept"),
        "content_score",
        "metadata_score",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with character models trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    return identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the record to keep, and its text's SHA-256."""
    digest = {"text_sha256": sha2(normalize_whitespace(), 256)}
    return exact_duplicates(
        read_table(spark, data_dir, "documents"), carry=digest
    ).drop("row_key")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence phrase matches (the baseline) and all its licence labels."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning counts and a hash of pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(array_distinct(spans), ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
