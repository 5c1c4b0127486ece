"""Tests for the query plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from cratebook.operators import validation
from cratebook.operators.joins import lookup, salted_lookup
from cratebook.plans.catalog.records import read_store
from cratebook.plans.reports.queue import next_unlistened
from cratebook.sources.workspace import Workspace
from tests.builders import master, row

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD = 8000


@pytest.fixture
def explained(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def workspace(spark, small_dir) -> Workspace:
    return Workspace(spark, small_dir)


def test_type_conversion_does_not_shuffle(workspace, explained):
    assert "Exchange" not in explained(
        validation.catalog_entries(workspace.sheet_rows())
    )


def test_queue_prunes_columns_and_limits_rows_before_shuffle(
    spark, small_dir, explained
):
    plan = explained(next_unlistened(spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "release_year" in read_schema and "catalog_url" not in read_schema
    assert "row_number(), 10, Partial" in plan


def test_read_store_prunes_nested_fields(workspace, explained):
    assert "metadata:struct<master_id:bigint>" in explained(
        read_store(workspace, ["master_id"])
    )


@pytest.mark.usefixtures("spread_out")
def test_lookup_uses_skew_join_between_aggregations(spark, configured, explained):
    configured(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = when(col("id") % 9 == 0, col("id")).otherwise(-1)
    df = spark.range(0, 90_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
    assert len(totals_df.collect()) == 10_001
    assert "skew=true" in explained(totals_df)


@pytest.mark.usefixtures("spread_out")
def test_salted_lookup_salts_keys_in_proportion_to_frequency(spark, configured):
    configured(
        {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(9000).withColumn("key", skewed_key)
    joined_df = salted_lookup(
        df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"], "id"
    )
    partitions = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("last").alias("rows"))
        .collect()
    )
    assert (
        sum(p.rows for p in partitions) == 9000
        and max(p.rows for p in partitions) < 1000
    )
