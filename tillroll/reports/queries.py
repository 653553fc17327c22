"""Report queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.sales_data import SalesData
from tillroll.reports import (
    estimates,
    orders,
    products,
    quotas,
    regions,
    returns,
    shipping,
)


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published regional totals with a subtotal per region and a grand total."""
    return regions.regional_rollup(SalesData(spark, data_dir).published())


def regional_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each region's published monthly sales."""
    return regions.regional_growth(SalesData(spark, data_dir).published())


def sales_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot published sales to one row per region and one column per year."""
    return regions.sales_crosstab(SalesData(spark, data_dir).published())


def state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by state and year, with state names normalized across all feeds."""
    return regions.state_performance(SalesData(spark, data_dir).lines())


def quota_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's yearly quota attainment and variance."""
    data = SalesData(spark, data_dir)
    return quotas.quota_attainment(data.published(), data.quotas())


def quota_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly progress toward its yearly quota."""
    data = SalesData(spark, data_dir)
    return quotas.quota_pacing(data.published(), data.quotas())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by sales for each region and year."""
    return products.top_products(SalesData(spark, data_dir).lines())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign each an ABC class."""
    return products.product_abc_classes(SalesData(spark, data_dir).lines())


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order, with its value, dates and return status."""
    data = SalesData(spark, data_dir)
    return orders.order_summary(data.lines(), data.returns())


def net_sales_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's yearly sales and profit net of returns."""
    data = SalesData(spark, data_dir)
    return orders.net_sales_after_returns(data.lines(), data.returns())


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin and counts of loss-making and returned lines by region and discount bin."""
    data = SalesData(spark, data_dir)
    return orders.discount_profitability(data.lines(), data.returns())


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rate and most frequent return reason."""
    data = SalesData(spark, data_dir)
    return returns.product_return_rates(data.lines(), data.returns())


def return_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate return counts and returned sales by region, year and reason."""
    data = SalesData(spark, data_dir)
    return returns.return_reason_breakdown(data.lines(), data.returns())


def approver_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns by approver and year."""
    return returns.approver_workload(SalesData(spark, data_dir).returns())


def return_lag_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative return rates by monthly order cohort and months since ordering."""
    data = SalesData(spark, data_dir)
    return returns.return_lag_cohorts(data.lines(), data.returns())


def shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median, 90th percentile and maximum days to ship by region and year."""
    return shipping.shipping_times(SalesData(spark, data_dir).lines())


def shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unshipped order lines for each feed."""
    return shipping.shipping_backlog(SalesData(spark, data_dir).lines())


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and product counts by region and year."""
    return estimates.approx_distinct_orders(SalesData(spark, data_dir).lines())


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of order line sales by region and year."""
    return estimates.approx_sales_quantiles(SalesData(spark, data_dir).lines())


def approx_most_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products account for at least half a percent of all returns."""
    return estimates.approx_most_returned_products(SalesData(spark, data_dir).returns())
