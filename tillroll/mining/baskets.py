"""Market basket helpers. A basket is the set of products that share an order ID."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, lit

from tillroll.schemas import LINE_KEY
from tillroll.storage.workspace import materialize


def basket_items(lines: DataFrame) -> DataFrame:
    """Materialize distinct (order, product) pairs, excluding null IDs and empty order IDs."""
    has_valid_ids = (col("order_id") != "") & col("product_id").isNotNull()
    return materialize(lines.filter(has_valid_ids).select(LINE_KEY).distinct())


def min_support_count(
    basket_count: Column, min_baskets: int, min_share: float
) -> Column:
    """Return the minimum support count: `max(ceil(basket_count * min_share), min_baskets)`."""
    # Use an exact fraction to avoid floating-point error, e.g. 0.07 * 100 > 7.
    share = Fraction(str(min_share))
    return greatest(
        ceil(basket_count * share.numerator / share.denominator), lit(min_baskets)
    )
