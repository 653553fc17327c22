"""Joins that preserve parallelism when join keys are skewed.

Adaptive query execution splits skewed join partitions, but has two limitations that this module
works around: it skips joins where one side is aggregated on the join keys (`aggregate_by_key`),
and it cannot split the right side of a left join (`HotKeys`, `skew_left_join`).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

ROWS_PER_SLICE = 100_000

# Any key outside the top 1,000 accounts for under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1_000
_MAX_SLICES = 4_096

# The error of a frequent-items sketch is less than this factor * row count / number of counters.
_SKETCH_ERROR_FACTOR = 6
_SKETCH_MERGE_GROUPS = 512


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining back to a larger DataFrame.

    Grouping on a struct hides the partitioning from the planner, forcing an extra shuffle of this
    smaller side. That allows adaptive query execution to split hot keys on the other side.
    """
    key = struct(*keys).alias("key")
    grouped_df = (
        df.groupBy(key).agg(*aggregates) if aggregates else df.select(key).distinct()
    )
    return grouped_df.select("key.*", *grouped_df.columns[1:])


def frequent_values(df: DataFrame, value: Column, error: float) -> DataFrame:
    """Return frequent non-null values as `item`, each with an approximate `count`.

    Counts are accurate to within `error` times the row count, and omitted values occur at most that
    often. Fixed-size sketches are merged in parallel groups and their counts summed, so no single
    task receives a sketch from every partition of a large input.
    """
    capacity = lit(math.ceil(_SKETCH_ERROR_FACTOR / error))
    sketches = (
        df.select(
            value.alias("item"),
            (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger"),
        )
        .filter(col("item").isNotNull())
        .groupBy("merger")
        .agg(
            call_function("approx_top_k", col("item"), capacity, capacity).alias(
                "items"
            )
        )
    )
    return (
        sketches.select(inline("items"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets (`slices`) to use.

    Apply `scatter` to the skewed side and `replicate` to the other, then join on the keys and the
    salt column. Each matching pair of rows is joined exactly once, whichever keys are salted.

    Attributes:
        keys: The join key columns.
        labels: The hot key values, each encoded as a single string.
    """

    keys: Sequence[str]
    labels: Sequence[str] = ()
    slices: int = 1

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
    ) -> "HotKeys":
        """Detect hot keys in a single pass over the key columns of `df`, ignoring null keys."""
        key_counts = frequent_values(
            df, _encode_join_key(keys), error=1 / _MAX_HOT_KEYS
        )
        hot_keys_df = key_counts.filter(col("count") > rows_per_slice)
        hot_key_counts = dict(hot_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS))
        num_slices = math.ceil(max(hot_key_counts.values(), default=1) / rows_per_slice)
        return cls(list(keys), sorted(hot_key_counts), min(num_slices, _MAX_SLICES))

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return coalesce(_encode_join_key(self.keys).isin(list(self.labels)), lit(False))

    def scatter(self, df: DataFrame, column: str) -> DataFrame:
        """Add a salt `column`, hash-based for rows with a hot key and 0 for all other rows.

        The salt depends on the row and its input partition, so exact duplicates are distributed
        too, and a retried task assigns the same salts regardless of row order.
        """
        if not self.labels:
            return df.withColumn(column, lit(0))
        row_hash = xxhash64(struct("*").cast("string"), spark_partition_id())
        salt = pmod(row_hash, lit(self.slices)).cast("int")
        return df.withColumn(column, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame, column: str) -> DataFrame:
        """Add a salt `column`, replicating hot-key rows once per salt. Other rows get salt 0."""
        if not self.labels:
            return df.withColumn(column, lit(0))
        max_salt = when(self.is_hot(), self.slices - 1).otherwise(0)
        return df.withColumn(column, explode(sequence(lit(0), max_salt)))


def skew_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Left join on `keys`, distributing hot keys from either side across multiple tasks.

    Eagerly scans the key columns of `right` to detect hot keys. Falls back to a plain join if
    there are none.
    """
    hot_keys = HotKeys.measure(right, keys, rows_per_slice)
    if not hot_keys.labels:
        return left.join(right, list(keys), "left")
    salted_df = hot_keys.scatter(right.dropna(subset=list(keys)), "_slice")
    joined_df = hot_keys.replicate(left, "_slice").join(
        salted_df.withColumn("_matched", lit(True)), [*keys, "_slice"], "left"
    )
    # Hot keys always have a match, so drop replicas that only joined to an empty salt bucket.
    return joined_df.filter(col("_matched") | ~hot_keys.is_hot()).drop(
        "_slice", "_matched"
    )


def _encode_join_key(keys: Sequence[str]) -> Column:
    """Encode the key as a unique, length-prefixed string, or null if any part is null."""
    key_parts = [col(key).cast("string") for key in keys]
    return concat(*(concat(octet_length(part), lit(":"), part) for part in key_parts))
