"""Single-pass approximate aggregates that use fixed-size sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, percentile_approx

from tillroll.operators.joins import REGION_YEAR
from tillroll.operators.skew import frequent_values

# Relative standard error of distinct counts. Unlike hll_sketch_agg, approx_count_distinct depends
# only on the set of values, not on how they are partitioned.
_DISTINCT_ERROR = 0.0125

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_500
_SALES_QUANTILES = {"p50_sales": 0.5, "p90_sales": 0.9, "p99_sales": 0.99}


def approx_distinct_orders(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct order and product counts by region and year."""
    return lines.groupBy(*REGION_YEAR).agg(
        count("*").alias("lines"),
        approx_count_distinct("order_id", _DISTINCT_ERROR).alias("approx_orders"),
        approx_count_distinct("product_id", _DISTINCT_ERROR).alias("approx_products"),
    )


def approx_sales_quantiles(lines: DataFrame) -> DataFrame:
    """Count non-null sales values and estimate their p50, p90 and p99 by region and year."""
    quantiles = percentile_approx(
        "sales", list(_SALES_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    sales_stats = lines.groupBy(*REGION_YEAR).agg(
        count("sales").alias("lines"),
        *(quantiles[index].alias(name) for index, name in enumerate(_SALES_QUANTILES)),
    )
    return sales_stats.filter(col("lines") > 0)


def approx_most_returned_products(
    returns: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least `min_share` of returns and estimate their return counts.

    Returns with a null product ID are ignored. There are no false negatives, and no product below
    `min_share` - `tolerance` is included: the sketch error is less than half the tolerance, and
    the threshold is the midpoint of that range.
    """
    products = frequent_values(returns, col("product_id"), error=tolerance / 2).select(
        col("item").alias("product_id"),
        col("count").alias("approx_returns"),
        returns.agg(count("product_id")).scalar().alias("total_returns"),
    )
    threshold = col("total_returns") * (min_share - tolerance / 2)
    return products.filter(col("approx_returns") >= threshold)
