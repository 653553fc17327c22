"""Purchases: order lines grouped by order and product, the grain at which returns are recorded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import presence_flag, require_not_null
from tillroll.schemas import LINE_KEY


def aggregate_purchases(
    lines: DataFrame, returns: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate lines to one row per order and product, adding `returned` and `returned_at`.

    `returned_at` is when the first return with a reason was received. Both sides are aggregated to
    one row per key before the join, so it has no key skew and needs no additional shuffle.
    """
    first_returns = (
        require_not_null(returns, [*LINE_KEY, "return_reason"])
        .groupBy(*LINE_KEY)
        .agg(F.min("received_at").alias("returned_at"))
    )
    purchases = lines.groupBy(*LINE_KEY).agg(*aggregates)
    return presence_flag(
        purchases.join(first_returns, LINE_KEY, "left"), "returned_at", "returned"
    )
