"""Order and discount profitability reports. Each line counts once, even with multiple returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    floor,
    lit,
    try_multiply,
    when,
)

from tillroll.functions.numbers import ratio_to_positive, sum_or_zero
from tillroll.operators.joins import REGION_YEAR, with_returned
from tillroll.plans.lines import with_known_discount
from tillroll.plans.purchases import aggregate_purchases


def order_summary(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Summarize each order's counts, dates, sales and return status (none, partial or full)."""
    purchases = aggregate_purchases(
        lines.filter(col("order_id") != ""),
        returns,
        count("*").alias("lines"),
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("ship_date"),
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
    )
    return_status = (
        when(bool_and("returned"), "full")
        .when(bool_or("returned"), "partial")
        .otherwise("none")
    )
    return purchases.groupBy("order_id").agg(
        F.sum("lines").alias("lines"),
        count("product_id").alias("products"),
        F.min("order_date").alias("first_order_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.round(F.sum("sales"), 6).alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        return_status.alias("return_status"),
    )


def net_sales_after_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute gross, returned and net sales, and net profit, by region and year."""
    is_returned = col("returned")
    return (
        with_returned(lines, returns)
        .groupBy(*REGION_YEAR)
        .agg(
            count("*").alias("lines"),
            count_if(is_returned).alias("returned_lines"),
            sum_or_zero("sales").alias("gross_sales"),
            sum_or_zero(when(is_returned, col("sales"))).alias("returned_sales"),
            sum_or_zero(when(~is_returned, col("sales"))).alias("net_sales"),
            sum_or_zero(when(~is_returned, col("profit"))).alias("net_profit"),
        )
    )


def discount_profitability(
    lines: DataFrame, returns: DataFrame, bin_width: int = 5
) -> DataFrame:
    """Compute margin and counts of loss-making and returned lines by region and discount bin.

    `bin_width` is in percentage points.
    """
    discount_from = try_multiply(floor(col("discount") / bin_width), lit(bin_width))
    bin_totals = (
        with_returned(with_known_discount(lines), returns)
        .groupBy("region", discount_from.alias("discount_from"))
        .agg(
            count("*").alias("lines"),
            count_if(col("profit") < 0).alias("loss_lines"),
            count_if("returned").alias("returned_lines"),
            F.sum("sales").alias("total_sales"),
            F.sum("profit").alias("total_profit"),
        )
    )
    margin = ratio_to_positive(col("total_profit"), col("total_sales"))
    return bin_totals.withColumn("margin", margin)
