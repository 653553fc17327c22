"""Joins between order lines and returns, and between totals and quotas.

Join keys are compared exactly and nulls never match. Neither input has a broadcast hint, so Spark
broadcasts one only if it is below the broadcast threshold. Only the Bloom filter, whose size is
bounded, is always broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tillroll.operators.cleaning import fill_missing, require_not_null
from tillroll.operators.key_filter import KeyFilter, keys_are_hash_compatible
from tillroll.operators.skew import skew_left_join, aggregate_by_key
from tillroll.schemas import LINE_KEY, forbid_columns, require_columns
from tillroll.storage.workspace import materialize

REGION_YEAR = ["region", "year_of_sale"]

# With default settings Spark broadcasts this many returns, so no order lines are shuffled.
FEW_RETURNS = 100_000


def orders_with_returns(
    orders: DataFrame, returns: DataFrame, read_once: bool = False
) -> DataFrame:
    """Left join order lines to returns, repeating a line for each matching return.

    Most lines have no return. Unless `returns` is small, a Bloom filter on its keys lets those
    lines bypass the join and its shuffle, at the cost of a second scan of the order lines.

    Args:
        read_once: Whether to materialize `orders` before the two scans so it is read only once.
    """
    _check_columns(orders, "the orders", returns, "the returns")
    if (
        not keys_are_hash_compatible(orders, returns, LINE_KEY)
        or (count := returns.count()) <= FEW_RETURNS
    ):
        return skew_left_join(orders, returns, LINE_KEY)
    key_hash = xxhash64(*LINE_KEY)
    key_filter = KeyFilter.of(require_not_null(returns, LINE_KEY), key_hash, count)
    candidates, non_matches = key_filter.split(
        materialize(orders) if read_once else orders, key_hash
    )
    # Both sides are now similar in size, so a broadcast would only add load on a single machine.
    joined_df = skew_left_join(candidates.hint("merge"), returns, LINE_KEY)
    return joined_df.unionByName(non_matches, allowMissingColumns=True)


def returns_with_orders(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join returns to order lines, repeating a return for each matching line."""
    _check_columns(returns, "the returns", orders, "the orders")
    return skew_left_join(returns, orders, LINE_KEY)


def join_quota(totals: DataFrame, quotas: DataFrame) -> DataFrame:
    """Inner join yearly regional totals to quotas, dropping unmatched rows from both sides."""
    return totals.join(quotas, REGION_YEAR)


def with_copies(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `copies`, the number of rows that `orders_with_returns` produces for each line.

    Weighting by it reproduces the joined totals without the join fan-out. Only keys with multiple
    returns affect the weight, so only a small subset of the returns is joined.
    """
    counts = aggregate_by_key(
        require_not_null(returns, LINE_KEY), LINE_KEY, F.count("*").alias("copies")
    )
    duplicate_keys = counts.filter(col("copies") > 1)
    return fill_missing(lines.join(duplicate_keys, LINE_KEY, "left"), "copies", 1)


def with_returned(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `returned`, true if the line has a return with a reason. Preserves the row count."""
    valid_returns = require_not_null(returns, [*LINE_KEY, "return_reason"])
    returned_keys = aggregate_by_key(valid_returns, LINE_KEY).withColumn(
        "returned", lit(True)
    )
    return fill_missing(lines.join(returned_keys, LINE_KEY, "left"), "returned", False)


def _check_columns(
    kept: DataFrame, kept_label: str, other: DataFrame, other_label: str
) -> None:
    require_columns(kept, LINE_KEY, kept_label)
    require_columns(other, LINE_KEY, other_label)
    forbid_columns(kept, other.drop(*LINE_KEY).columns, kept_label)
