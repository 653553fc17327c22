"""Entry points for running pattern mining on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.mining import affinity, bundles, prices
from tillroll.plans.sales_data import SalesData


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of products that are frequently ordered together."""
    return bundles.product_bundles(SalesData(spark, data_dir).lines())


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are linked by co-purchases, directly or transitively."""
    return affinity.product_affinity_groups(SalesData(spark, data_dir).lines())


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's typical unit price and summarize its outlier lines."""
    return prices.unit_price_outliers(SalesData(spark, data_dir).lines())
