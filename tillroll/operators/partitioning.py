"""Helpers for choosing partition counts."""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PARTITION = 1_000_000


def repartition_across_cores(
    df: DataFrame, *columns: str, unless_per_core: int = 1
) -> DataFrame:
    """Repartition `df` across all cores before work that costs far more than the shuffle.

    Inputs that already have at least `unless_per_core` partitions per core are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions >= num_cores * unless_per_core:
        return df
    return df.repartition(max(num_cores, num_partitions), *columns)


def get_state_partition_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the partition count for table buckets and streaming state, which is set only once.

    Uses `spark.sql.shuffle.partitions` if explicitly set, otherwise one partition per core. If that
    is too few for the expected `rows`, returns the smallest multiple with enough capacity.
    """
    configured_count = spark.conf.get("spark.sql.shuffle.partitions", None)
    base_count = int(configured_count or spark.sparkContext.defaultParallelism)
    return base_count * max(1, math.ceil(rows / ROWS_PER_PARTITION / base_count))
