"""Per-product linear regression of profit margin on discount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from tillroll.operators.cleaning import require_not_null
from tillroll.plans.lines import with_known_discount

# A margin that falls by less than this per point of discount has no meaningful break-even.
_FLAT_SLOPE_TOLERANCE = 1e-6


def discount_margin_fit(lines: DataFrame, min_lines: int = 20) -> DataFrame:
    """Fit margin on discount by least squares and compute each product's break-even discount.

    Only lines with non-null profit and positive sales and quantity are used. A product needs at
    least `min_lines` such lines and at least two distinct discounts.
    """
    is_sale = (col("sales") > 0) & (col("quantity") > 0)
    valid_lines = with_known_discount(
        require_not_null(lines, ["product_id", "profit"]).filter(is_sale)
    )
    margin = col("profit") / col("sales")
    discount = col("discount")
    fits = valid_lines.groupBy("product_id").agg(
        count("*").alias("lines"),
        regr_intercept(margin, discount).alias("intercept"),
        regr_slope(margin, discount).alias("slope"),
        (F.min(discount) < F.max(discount)).alias("varies"),
    )
    break_even = when(
        col("slope") < -_FLAT_SLOPE_TOLERANCE, -col("intercept") / col("slope")
    )
    return (
        fits.filter((col("lines") >= min_lines) & col("varies"))
        .drop("varies")
        .withColumn("break_even_discount", break_even)
    )
