"""Detection of order lines superseded by a later correction or redelivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.schemas import LINE_KEY
from tillroll.storage.workspace import materialize

DELIVERY_KEY = ["feed", *LINE_KEY]


def has_both_ids() -> Column:
    """Check that `order_id` and `product_id` are non-null and non-empty. Never returns null."""
    return coalesce((col("order_id") != "") & (col("product_id") != ""), lit(False))


def with_superseded(lines: DataFrame) -> DataFrame:
    """Add `superseded`, true if a line with the same feed and IDs was loaded later.

    Few keys are redelivered. Materializing them first gives the planner their actual size, so the
    lines are shuffled only if there are too many of those keys to broadcast.
    """
    first = F.min("loaded_at").alias("first_loaded")
    last = F.max("loaded_at").alias("last_loaded")
    load_times = lines.filter(has_both_ids()).groupBy(*DELIVERY_KEY).agg(first, last)
    redelivered_keys = materialize(
        load_times.filter(col("first_loaded") < col("last_loaded"))
    )
    is_superseded = coalesce(col("loaded_at") < col("last_loaded"), lit(False))
    joined_df = lines.join(redelivered_keys, DELIVERY_KEY, "left")
    return joined_df.select(*lines.columns, is_superseded.alias("superseded"))
