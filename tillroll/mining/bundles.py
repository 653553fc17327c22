"""Frequent itemset mining for products that are ordered together."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    lit,
    size,
    sort_array,
    try_divide,
)

from tillroll.mining.baskets import basket_items, min_support_count
from tillroll.operators.partitioning import repartition_across_cores
from tillroll.storage.workspace import materialize, materialize_with_aggregate

_MAX_PATTERN_LENGTH = 2**31 - 1


def product_bundles(
    lines: DataFrame, min_baskets: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Find all frequent itemsets of two or more products.

    An itemset must appear in at least `min_baskets` baskets and `min_share` of all baskets.
    Returns `bundle` (sorted, comma-separated IDs), `products`, `baskets` and `support`.
    """
    items = basket_items(lines)
    basket_count = count_distinct("order_id")
    threshold = min_support_count(basket_count, min_baskets, min_share)
    total_baskets, min_support = items.agg(basket_count, threshold).first()

    # A frequent itemset can only contain frequent products. There are at most 1 / min_share times
    # the mean basket size of these, which bounds the collected array even for the largest order.
    frequent_products = materialize(
        items.groupBy("product_id").count().filter(col("count") >= min_support)
    )
    baskets = (
        items.join(frequent_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("products"))
        .filter(size("products") > 1)
    )
    itemsets = _mine_frequent_itemsets(baskets, min_support)
    return itemsets.filter(size("products") > 1).select(
        array_join(sort_array("products"), ",").alias("bundle"),
        size("products").alias("products"),
        "baskets",
        try_divide("baskets", lit(total_baskets)).alias("support"),
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the itemsets (`products`) whose count (`baskets`) is at least `min_support`.

    Each basket is mined as a single-itemset sequence. PrefixSpan keeps splitting the baskets of a
    frequent product until they fit in one task. FP-growth has no such bound, and a basket with a
    few thousand products causes a stack overflow when its tree is shuffled.
    """
    sequences = baskets.select(array("products").alias("sequence"))
    sequences, sequence_count = materialize_with_aggregate(sequences, count("*"))
    if sequence_count < min_support:
        return baskets.select("products", lit(0).cast("bigint").alias("baskets")).limit(
            0
        )
    # PrefixSpan takes support as a fraction and rounds up to a whole number of baskets.
    prefix_span = PrefixSpan(
        minSupport=(min_support - 0.5) / sequence_count,
        maxPatternLength=_MAX_PATTERN_LENGTH,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(
        repartition_across_cores(sequences)
    )
    return patterns.select(
        flatten("sequence").alias("products"), col("freq").alias("baskets")
    )
