"""Estimate each product's typical unit price using iterative sigma clipping.

Each pass computes the mean and standard deviation of a product's remaining prices and removes the
outliers. The remaining prices always form a contiguous range, so only its `low` and `high` bounds
need to be tracked until convergence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    when,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.reshape import union_by_name
from tillroll.operators.skew import aggregate_by_key
from tillroll.storage.workspace import materialize, materialize_with_aggregate


@dataclass(frozen=True)
class OutlierRule:
    """Outlier threshold: more than `deviations * stddev + margin` from the mean price."""

    deviations: float = 4.0
    margin: float = 0.01


def unit_price_outliers(
    lines: DataFrame, rule: OutlierRule = OutlierRule()
) -> DataFrame:
    """Return `kept_lines`, `outlier_lines`, `typical_price` and `outlier_sales` per product.

    Only lines with positive sales and quantity are used. A product converges once a pass removes
    none of its prices, and is excluded from later passes. An infinite price makes the standard
    deviation undefined, so that product keeps all its lines.
    """
    is_valid = (
        col("product_id").isNotNull() & (col("sales") > 0) & (col("quantity") > 0)
    )
    prices = materialize(
        lines.filter(is_valid)
        .groupBy("product_id", (col("sales") / col("quantity")).alias("price"))
        .agg(count("*").alias("lines"), F.sum("sales").alias("sales"))
    )
    bounds = aggregate_by_key(
        prices,
        ["product_id"],
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        _weighted_mean(col("price"), col("lines")).alias("typical_price"),
    )
    converged_dfs, unconverged = [], True
    while unconverged:
        pass_stats = _run_clipping_pass(prices.join(bounds, "product_id"), rule)
        pass_stats, unconverged = materialize_with_aggregate(
            pass_stats, count_if("narrowed")
        )
        converged_dfs.append(pass_stats.filter(~col("narrowed")))
        bounds = pass_stats.filter("narrowed")
    return union_by_name(converged_dfs).drop("low", "high", "narrowed")


def _run_clipping_pass(prices_with_bounds: DataFrame, rule: OutlierRule) -> DataFrame:
    """Compute per-product statistics and new bounds, setting `narrowed` if more prices are clipped."""
    price = col("price")
    is_inlier = col("price").between(col("low"), col("high"))
    weight = when(is_inlier, col("lines"))
    # Center on the previous mean to avoid catastrophic cancellation in the variance.
    offset = price - col("typical_price")
    variance = (
        _weighted_mean(offset * offset, weight) - _weighted_mean(offset, weight) ** 2
    )
    tolerance = sqrt(greatest(variance, lit(0.0))) * rule.deviations + rule.margin
    mean = _weighted_mean(price, weight)
    inlier_price = when(is_inlier, price)
    has_outliers = (F.min(inlier_price) < mean - tolerance) | (
        F.max(inlier_price) > mean + tolerance
    )
    return prices_with_bounds.groupBy("product_id").agg(
        sum_or_zero(weight).alias("kept_lines"),
        sum_or_zero(when(~is_inlier, col("lines"))).alias("outlier_lines"),
        mean.alias("typical_price"),
        sum_or_zero(when(~is_inlier, col("sales"))).alias("outlier_sales"),
        greatest(first("low"), mean - tolerance).alias("low"),
        least(first("high"), mean + tolerance).alias("high"),
        (has_outliers & ~isnan(tolerance)).eqNullSafe(True).alias("narrowed"),
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)
