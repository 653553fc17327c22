"""Tests that joins stay correct and balanced when one hot key holds a third of the rows."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tests.support.compare import assert_same_rows, get_physical_plan
from tillroll.operators.joins import with_copies, with_returned
from tillroll.operators.skew import HotKeys, skew_left_join
from tillroll.reports.returns import return_reason_breakdown
from tillroll.schemas import LINE_KEY

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def shuffled_joins(configure):
    """Scale Spark's size thresholds down so that small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(
        key.alias("key"), xxhash64("id").alias("v")
    )


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_only_keys_exceeding_rows_per_slice_are_hot(skewed):
    hot_keys = HotKeys.measure(skewed, ["key"], rows_per_slice=1_050)
    assert (len(hot_keys.labels), hot_keys.slices) == (1, 10)
    assert not HotKeys.measure(skewed, ["key"]).labels
    assert not HotKeys.measure(skewed.limit(0), ["key"]).labels


@pytest.mark.parametrize("exact_copies", [False, True])
def test_skew_left_join_spreads_right_side_hot_key_across_tasks(
    spark, skewed, exact_copies
):
    right = skewed.withColumn("v", col("key")) if exact_copies else skewed
    left = spark.range(-5, NUM_ROWS).toDF("key").union(spark.sql("VALUES (NULL)"))
    baseline = left.join(right, "key", "left")
    salted = skew_left_join(left, right, ["key"], 500)

    assert_same_rows(salted, baseline)
    assert largest_task_share(salted) < 0.12 < 0.25 < largest_task_share(baseline)


@pytest.mark.parametrize("attach", [with_copies, with_returned])
def test_return_lookups_allow_aqe_skew_join(skewed, attach):
    lines = skewed.select(
        col("key").alias("order_id"), col("key").alias("product_id"), "v"
    )
    returns = lines.withColumnRenamed("v", "return_reason")
    assert "skew=true" in get_physical_plan(attach(lines, returns), executed=True)


def test_hot_key_on_both_sides_is_counted_without_join_explosion(spark):
    hot_key_df = spark.range(1_000_000).withColumns(dict.fromkeys(LINE_KEY, lit("hot")))
    lines = hot_key_df.withColumns(
        dict.fromkeys(["region", "year_of_sale", "sales"], lit(1))
    )
    returns = hot_key_df.withColumn("return_reason", lit("Late"))
    assert return_reason_breakdown(lines, returns).first().return_count == 10**12
