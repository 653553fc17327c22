"""Streaming jobs for the order feeds. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import days_between
from tillroll.plans.central import clean_catalog_orders
from tillroll.plans.lines import combine_feeds, order_lines
from tillroll.schemas import ORDER_LINE
from tillroll.sources.dataset import Feeds
from tillroll.streaming.distinct import deduplicate_stream
from tillroll.streaming.sinks import StreamTarget, create_batch_appender

LATE_AFTER_DAYS = 30


def start_clean_orders(central_df: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Start a query that cleans Central's order lines with the catalog job's rules and appends them."""
    return target.append(clean_catalog_orders(central_df))


def start_dedup_orders(feeds: Feeds, target: StreamTarget) -> StreamingQuery:
    """Start a query that appends each order line once, dropping duplicates and redeliveries.

    Lines are compared after cleaning, on all columns except the arrival time.
    """
    lines_df = order_lines(feeds).select("feed", *ORDER_LINE.names)
    # Adding zero normalizes -0.0 to 0.0; they compare equal but serialize differently.
    key_columns = (
        (col(name) + 0.0 if dtype == "double" else col(name)).alias(str(index))
        for index, (name, dtype) in enumerate(lines_df.dtypes)
    )
    return target.append(deduplicate_stream(lines_df, to_json(struct(*key_columns))))


def aggregate_daily_sales(
    lines_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Aggregate line count, late line count, sales and quantity by region and order date.

    Supports both batch and streaming DataFrames.
    """
    delay_days = days_between(col("order_date"), col("loaded_at").cast("date"))
    return lines_df.groupBy("region", "order_date").agg(
        count("*").alias("lines"),
        count_if(delay_days > late_after_days).alias("late_lines"),
        F.sum("sales").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
    )


def start_daily_sales(feeds: Feeds, target: StreamTarget) -> StreamingQuery:
    """Start a query that maintains `aggregate_daily_sales` results, including late-arriving lines.

    The table has one row per region and day regardless of input volume, so each micro-batch
    overwrites it from state. It has a single partition, which a failed batch leaves unchanged.
    """
    totals_df = aggregate_daily_sales(combine_feeds(feeds))
    write_partition = create_batch_appender(
        totals_df.sparkSession, target.table, totals_df.schema
    )
    return target.for_each_batch(
        totals_df, "complete", lambda batch_df, _: write_partition(batch_df, 0)
    )
