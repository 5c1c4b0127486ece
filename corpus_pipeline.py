"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory, from
which it may read `labels` or `benchmark`. Every stage except the last is a filter that returns
unmodified `documents` rows with no extra columns. Null text is treated as empty, text is never
truncated, rows with a null or duplicate id are evaluated on their own text, and empty input
produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cratebook.llm import toxicity
from cratebook.llm.decontamination import contamination
from cratebook.llm.documents import DOCUMENT_COLUMNS, read_table, filter_by_row_keys
from cratebook.llm.exact_dedup import exact_duplicates
from cratebook.llm.jaccard_join import near_duplicates
from cratebook.llm.packing import pack_documents
from cratebook.session import build_session
from cratebook.sources.scratch import materialize, temporary_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier fit on `labels`. Keep all if none is labeled toxic."""
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    model = toxicity.fit_toxicity(docs, labels)
    scored_df = toxicity.score_toxicity(docs, model, carry=DOCUMENT_COLUMNS)
    return scored_df.filter(col("score") < toxicity.THRESHOLD).drop("score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep one row with the lowest id."""
    return filter_by_row_keys(
        docs.select(*DOCUMENT_COLUMNS), exact_duplicates(docs).filter("kept"), once=True
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each cluster of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles reaches 80%.
    """
    return filter_by_row_keys(
        docs.select(*DOCUMENT_COLUMNS), near_duplicates(docs).filter("kept"), once=True
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a whole benchmark item or ten consecutive words of one.

    The remaining rows are not deduplicated.
    """
    contamination_df = contamination(
        docs, read_table(spark, sf_dir, "benchmark"), slop=0
    )
    return filter_by_row_keys(
        docs.select(*DOCUMENT_COLUMNS), contamination_df.filter(~col("contaminated"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return segments with token ids and a CRC-32."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed segments as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    args = parser.parse_args()
    spark = build_session()
    with temporary_steps(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
