"""Rankings and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillroll.storage.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per group by `order_by`, numbered from 1 in `rank_column`.

    Spark limits each task to its top `n` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def most_frequent(value: str, count_column: str) -> Column:
    """Aggregate to the non-null `value` with the highest count, choosing the smallest on ties."""
    sort_key = struct((-col(count_column)).alias("rarity"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), sort_key))["value"]


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value: str
) -> DataFrame:
    """Add a 1-based `rank` and sums of `value` over preceding (`before`) and all (`overall`) rows.

    Rows are range partitioned on `order_by`. Ranks and sums are computed within each partition,
    then offset by the preceding partitions' totals, using a summary with one row per partition.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    stats = partitioned_df.groupBy("range").agg(
        count("*").alias("rows"), F.sum(value).alias("subtotal")
    )
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_ranges = preceding_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = stats.select(
        "range",
        _sum_over("rows", preceding_ranges).alias("rank"),
        _sum_over("subtotal", preceding_ranges).alias("before"),
        _sum_over("subtotal", all_ranges).alias("overall"),
    )
    partition_window = Window.partitionBy("range").orderBy(*order_by)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    global_columns = {
        "rank": col("rank") + F.row_number().over(partition_window),
        "before": col("before") + _sum_over(value, preceding_rows),
    }
    return (
        partitioned_df.join(offsets, "range").withColumns(global_columns).drop("range")
    )


def _sum_over(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))
