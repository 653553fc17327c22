"""Fuzzy matching of returns to purchases when one of the return's ids is mistyped.

Two strings that are one edit apart become equal after deleting at most one character from each.
Candidates therefore come from an equi-join on these deletion variants, which avoids comparing a
return with every purchase in a large order or of a best-selling product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tillroll.functions.text import trim_spaces
from tillroll.operators.skew import aggregate_by_key
from tillroll.plans.deliveries import has_both_ids
from tillroll.schemas import LINE_KEY
from tillroll.storage.workspace import materialize

# Columns holding the trimmed, uppercased ids.
_NORMALIZED_KEY = ["order", "product"]


def relink_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Find purchases within edit distance 1 of each unmatched return that has both ids.

    Case and surrounding spaces are ignored. If the order exists, only its purchases are considered.
    The result has the number of nearest `candidates`, their `distance`, and a `status`: 'no_match',
    'ambiguous', or 'proposed' with the single candidate's ids.
    """
    normalized_ids = {
        name: upper(trim_spaces(col(column)))
        for name, column in zip(_NORMALIZED_KEY, LINE_KEY)
    }
    purchases = materialize(lines.filter(has_both_ids()).select(LINE_KEY).distinct())
    valid_returns = returns.filter(has_both_ids()).select(*LINE_KEY, "received_at")
    unmatched_returns = materialize(
        valid_returns.join(purchases, LINE_KEY, "left_anti").withColumns(normalized_ids)
    )
    purchases = purchases.withColumns(normalized_ids)
    unmatched_keys = unmatched_returns.select(_NORMALIZED_KEY).distinct()

    same_order_purchases = materialize(
        purchases.join(
            aggregate_by_key(unmatched_keys, ["order"]), "order", "left_semi"
        )
    )
    unknown_order_keys = materialize(
        unmatched_keys.join(
            aggregate_by_key(same_order_purchases, ["order"]), "order", "left_anti"
        )
    )
    same_product_purchases = purchases.join(
        aggregate_by_key(unknown_order_keys, ["product"]), "product", "left_semi"
    )
    fuzzy_matches = _match_within_one_edit(
        unmatched_keys, same_order_purchases, mistyped="product", right="order"
    ).union(
        _match_within_one_edit(
            unknown_order_keys,
            same_product_purchases,
            mistyped="order",
            right="product",
        )
    )
    matches_by_distance = fuzzy_matches.groupBy(*_NORMALIZED_KEY, "distance").agg(
        count("*").alias("candidates"), F.min("purchase").alias("purchase")
    )
    nearest = F.min(struct("distance", "candidates", "purchase")).alias("nearest")

    candidate_count = coalesce("nearest.candidates", lit(0))
    status = when(candidate_count == 1, "proposed").when(
        candidate_count > 1, "ambiguous"
    )
    proposed_match = when(candidate_count == 1, col("nearest.purchase"))
    return unmatched_returns.join(
        aggregate_by_key(matches_by_distance, _NORMALIZED_KEY, nearest),
        _NORMALIZED_KEY,
        "left",
    ).select(
        *valid_returns.columns,
        status.otherwise("no_match").alias("status"),
        candidate_count.alias("candidates"),
        "nearest.distance",
        *(proposed_match[name].alias(f"matched_{name}") for name in LINE_KEY),
    )


def _match_within_one_edit(
    keys: DataFrame, purchases: DataFrame, mistyped: str, right: str
) -> DataFrame:
    """Join `keys` to purchases that match exactly on `right` and within one edit on `mistyped`."""
    fuzzy_id = col(mistyped)
    # The position past the last character deletes nothing, so the unmodified id is included.
    variant_hashes = transform(
        sequence(lit(1), length(fuzzy_id) + 1),
        lambda position: xxhash64(right, overlay(fuzzy_id, lit(""), position, 1)),
    )
    join_key = explode(array_distinct(variant_hashes)).alias("probe")
    purchase_variants = purchases.select(
        struct(*LINE_KEY, *_NORMALIZED_KEY).alias("purchase"), join_key
    )
    candidate_pairs = keys.select(*_NORMALIZED_KEY, join_key).join(
        purchase_variants, "probe"
    )
    distance = levenshtein(fuzzy_id, col("purchase")[mistyped], 1).alias("distance")
    matches = candidate_pairs.filter(
        (col(right) == col("purchase")[right]) & (distance >= 0)
    )
    return matches.select(*_NORMALIZED_KEY, "purchase", distance).distinct()
