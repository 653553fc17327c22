"""Incremental jobs over a data directory. Each backfills the full history into a new database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.incremental import (
    current_orders,
    return_status,
    running_totals,
    year_rebuild,
)
from tillroll.incremental.arrivals import process_new_files
from tillroll.incremental.changes import net_changes, publish_changes
from tillroll.incremental.ledger import Ledger
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans.catalog_job import DETAIL_TABLE
from tillroll.plans.sales_data import SalesData
from tillroll.schemas import LINE_KEY
from tillroll.storage.catalog import scan_table
from tillroll.storage.workspace import create_temp_database
from tillroll.streaming.sources import StreamingDataset


def order_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in order and return the current order lines."""
    data = StreamingDataset(spark, data_dir)
    ledger = Ledger(spark, create_temp_database(spark))
    process_new_files(
        ledger, current_orders.merge_delivery, {"loaded_at": data.lines()}
    )
    return current_orders.current_lines(ledger)


def late_returns_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordered product's return status, after merging lines and returns as they arrived."""
    data = StreamingDataset(spark, data_dir)
    ledger = Ledger(spark, create_temp_database(spark))
    sources = {"loaded_at": data.lines(), "received_at": data.returns()}
    process_new_files(ledger, return_status.merge_arrivals, sources)
    return return_status.current_status(ledger)


def incremental_regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines and returns in arrival order into totals per region and year."""
    data = StreamingDataset(spark, data_dir)
    ledger = Ledger(spark, create_temp_database(spark))
    sources = {"loaded_at": data.lines(), "received_at": data.returns()}
    process_new_files(ledger, running_totals.add_arrivals, sources)
    return running_totals.current_totals(ledger)


def sales_detail_year_rebuild(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Publish the sales detail as of the end of `year`, then backfill that year with late data.

    Returns the resulting row count, returned row count and total sales per region and year.
    """
    data = SalesData(spark, data_dir)
    table = f"{create_temp_database(spark)}.{DETAIL_TABLE}"
    feeds, returns = data.feeds(), data.returns()
    year_rebuild.publish_by_year(
        feeds, returns, table, arrived_before=datetime(year + 1, 1, 1)
    )
    year_rebuild.rebuild_year(feeds, returns, table, year)
    return (
        scan_table(spark, table)
        .groupBy(*REGION_YEAR)
        .agg(
            count("*").alias("detail_rows"),
            count("return_reason").alias("returned_rows"),
            F.sum("sales").alias("total_sales"),
        )
    )


def sales_detail_changes(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Return the net inserts and deletes in the sales detail since the end of `year`."""
    data = SalesData(spark, data_dir)
    database = create_temp_database(spark)
    old, new, changes = (
        f"{database}.{DETAIL_TABLE}_{role}" for role in ("old", "new", "changes")
    )
    feeds, returns = data.feeds(), data.returns()
    year_rebuild.publish_by_year(
        feeds, returns, old, arrived_before=datetime(year + 1, 1, 1)
    )
    year_rebuild.publish_by_year(feeds, returns, new)
    publish_changes(spark, old, new, changes)
    line_cols = [
        "region",
        "order_date",
        "ship_date",
        "sales",
        "quantity",
        "profit",
        "loaded_at",
    ]
    columns = [*LINE_KEY, *line_cols, "return_reason", "received_at"]
    return net_changes(scan_table(spark, changes), columns)
