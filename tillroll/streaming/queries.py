"""Streaming queries over a data directory. Each processes all available input into a new table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import RETURN
from tillroll.storage.workspace import create_temp_database, generate_temp_path
from tillroll.streaming import orders, returns, workbooks
from tillroll.streaming.sinks import StreamTarget
from tillroll.streaming.sources import StreamingDataset


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Central's order lines incrementally and return the result."""
    central_df = StreamingDataset(spark, data_dir).feed("central")
    target = _create_stream_target(spark, "orders")
    return _await_and_read(spark, orders.start_clean_orders(central_df, target), target)


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines from all feeds with exact duplicates and redeliveries removed."""
    dataset = StreamingDataset(spark, data_dir)
    feeds = dataset.feeds()
    target = _create_stream_target(spark, "distinct_orders", dataset.landed_lines())
    return _await_and_read(spark, orders.start_dedup_orders(feeds, target), target)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by region, attributing late-arriving lines to their order date."""
    feeds = StreamingDataset(spark, data_dir).feeds()
    target = _create_stream_target(spark, "daily_sales")
    return _await_and_read(spark, orders.start_daily_sales(feeds, target), target)


def stream_returns_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their returns where the two arrive within 90 days of each other."""
    parallelism = spark.sparkContext.defaultParallelism
    dataset = StreamingDataset(spark, data_dir, files_per_batch=parallelism)
    target = _create_stream_target(spark, "matched_returns")
    query = returns.start_returns_match(dataset.feeds(), dataset.returns(), target)
    return _await_and_read(spark, query, target)


def stream_return_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from the returns workbooks, skipping duplicate uploads."""
    dataset = StreamingDataset(spark, data_dir)
    target = _create_stream_target(spark, "returns")
    files_df = dataset.workbook_landing("returns").file_stream(dataset.reader())
    query = workbooks.start_workbook_load(
        files_df, RETURN, target, f"{target.table}_unreadable"
    )
    return _await_and_read(spark, query, target)


def _create_stream_target(
    spark: SparkSession, table: str, expected_rows: int = 0
) -> StreamTarget:
    qualified_name = f"{create_temp_database(spark)}.{table}"
    checkpoint = generate_temp_path(spark, "stream")
    return StreamTarget(qualified_name, checkpoint, expected_rows=expected_rows)


def _await_and_read(
    spark: SparkSession, query: StreamingQuery, target: StreamTarget
) -> DataFrame:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return target.read(spark)
