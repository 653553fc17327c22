"""Order lines combined from the four feeds, used as the input to most jobs and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.functions.dates import days_between, year_of
from tillroll.operators.cleaning import (
    cast_columns,
    exclude_range,
    null_to_zero,
    set_constant,
)
from tillroll.operators.joins import with_copies
from tillroll.operators.reshape import union_by_name
from tillroll.plans.central import clean_catalog_orders
from tillroll.rules import DEFAULT_RULES, SalesRules
from tillroll.sources.dataset import Feeds


def combine_feeds(feeds: Feeds, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Clean the Central feed and union it by column name with the other, unmodified feeds.

    Supports batch and streaming. Raises SchemaError if a feed lacks a column that another has.
    """
    feed_dfs = {"central": clean_catalog_orders(feeds["central"], rules.state_codes)}
    feed_dfs |= {name: df for name, df in feeds.items() if name != "central"}
    return union_by_name(list(feed_dfs.values()), [f"feed {name}" for name in feed_dfs])


def order_lines(feeds: Feeds, rules: SalesRules = DEFAULT_RULES) -> DataFrame:
    """Combine the feeds, adding `feed` and `year_of_sale` to each line."""
    tagged_feeds = {name: set_constant(df, "feed", name) for name, df in feeds.items()}
    return combine_feeds(tagged_feeds, rules).withColumn("year_of_sale", year_of_sale())


def year_of_sale() -> Column:
    """Return the reporting year, taken from the order date."""
    return year_of(col("order_date"))


def days_to_ship() -> Column:
    """Return the days from order date to ship date, negative if the ship date is earlier."""
    return days_between(col("order_date"), col("ship_date"))


def with_known_discount(lines: DataFrame) -> DataFrame:
    """Cast `discount` to double, treating null as no discount (0)."""
    return null_to_zero(cast_columns(lines, {"discount": "double"}), "discount")


def filter_publishable(
    lines: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the lines that the catalog job publishes: those outside the excluded discount range."""
    return exclude_range(
        with_known_discount(lines), "discount", *rules.excluded_discounts
    )


def published_lines(
    lines: DataFrame, returns: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Return the publishable lines with `copies`, each line's row count in the sales detail.

    To reconcile with the published totals, reports sum `weight_by_copies` over these lines.
    """
    return with_copies(filter_publishable(lines, rules), returns)


def weight_by_copies(measure: str) -> Column:
    """Multiply `measure` by `copies` to get a line's contribution to the published total."""
    return col(measure) * col("copies")
