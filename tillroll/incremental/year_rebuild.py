"""Partition the sales detail by year so late-arriving data can be backfilled one year at a time."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.incremental.arrivals import timestamp_ntz_literal
from tillroll.plans.catalog_job import sales_detail
from tillroll.rules import DEFAULT_RULES, SalesRules
from tillroll.sources.dataset import Feeds
from tillroll.storage.catalog import (
    overwrite_partition,
    overwrite_table,
    unsorted_writes,
)


def publish_by_year(
    feeds: Feeds,
    returns: DataFrame,
    table: str,
    arrived_before: datetime | None = None,
    rules: SalesRules = DEFAULT_RULES,
) -> None:
    """Overwrite `table` with the sales detail, partitioned by year of sale.

    If `arrived_before` is given, publish a snapshot as of that time, e.g. for a year-end close.
    """
    if arrived_before:
        cutoff = timestamp_ntz_literal(arrived_before)
        feeds = {
            name: feed.filter(col("loaded_at") < cutoff) for name, feed in feeds.items()
        }
        returns = returns.filter(col("received_at") < cutoff)
    with unsorted_writes(sales_detail(feeds, returns, rules), table) as df:
        overwrite_table(df, table, partition_by=["year_of_sale"])


def rebuild_year(
    feeds: Feeds,
    returns: DataFrame,
    table: str,
    year: int,
    rules: SalesRules = DEFAULT_RULES,
) -> None:
    """Recompute the `year` partition from all lines and returns, leaving other years untouched."""
    # Filter on the source columns so the predicates are pushed down to the Parquet scans.
    in_year = col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    feeds = {
        name: feed.filter(col("order_year") == year if name == "central" else in_year)
        for name, feed in feeds.items()
    }
    detail = sales_detail(feeds, returns, rules).filter(col("year_of_sale") == year)
    with unsorted_writes(detail, table) as df:
        overwrite_partition(df, table, "year_of_sale", year)
