"""Ranges of products that sell together, directly or through a chain of other products.

Two products are linked if the baskets they share are enough for each of them. Pairing up the
contents of every basket would be quadratic in the largest order, so links are found as in an exact
set-similarity join:

* Small baskets propose and count the pairs whose popularity is close enough for a link. That is a
  bounded number of pairs per line.
* Large baskets are looked up where they could tip a proposed pair. They propose pairs only among
  the few products that could be linked through large baskets alone. Those are first tested against
  one pivot per basket. Only products that are then still outside the basket's largest group are
  paired with its other members, in blocks over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.mining.baskets import basket_items, min_support_count
from tillroll.operators.components import component_roots
from tillroll.operators.partitioning import get_state_partition_count
from tillroll.operators.ranking import most_frequent
from tillroll.operators.skew import aggregate_by_key
from tillroll.storage.workspace import materialize

LARGE_BASKET_THRESHOLD = 32

_BLOCK_MEMBERS = 256


def product_affinity_groups(
    lines: DataFrame,
    min_baskets: int = 3,
    min_share: float = 0.05,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """For each product in a basket: its group's smallest product id and number of products.

    A link takes `min_baskets` shared baskets that are `min_share` of each product's baskets.
    `large_basket`, the size from which a basket is large, affects only the speed.
    """
    items = _with_basket_size(basket_items(lines), large_basket)
    products = materialize(
        items.groupBy("product_id").agg(
            F.count("*").alias("baskets"),
            F.count("large_size").alias("large_baskets"),
            min_support_count(F.count("*"), min_baskets, min_share).alias("needed"),
        )
    )
    roots = _find_group_roots(items, products)
    sizes = aggregate_by_key(roots, ["root"], (F.count("*") + 1).alias("size"))
    grouped = products.join(
        roots.withColumnRenamed("node", "product_id"), "product_id", "left"
    )
    grouped = grouped.select("product_id", coalesce("root", "product_id").alias("root"))
    return grouped.join(sizes, "root", "left").select(
        "product_id",
        col("root").alias("group_id"),
        nvl("size", lit(1)).alias("group_size"),
    )


def _with_basket_size(items: DataFrame, large_basket: int) -> DataFrame:
    """Add `large_size`: the size of the item's basket if that is large, else null."""
    sizes = aggregate_by_key(items, ["order_id"], F.count("*").alias("large_size"))
    large = materialize(sizes.filter(col("large_size") >= large_basket))
    return items.join(large, "order_id", "left")


def _find_group_roots(items: DataFrame, products: DataFrame) -> DataFrame:
    """The smallest product of its group, as `root`, for each other linked product as `node`."""
    # Products sort by their large baskets, so the first of a pair is the cheaper to look up.
    product = struct(
        "large_baskets", col("product_id").alias("id"), "baskets", "needed"
    )
    members = items.join(
        products.filter(col("baskets") >= col("needed")), "product_id"
    ).select("order_id", "large_size", product.alias("product"))
    is_small = col("large_size").isNull()
    stand_ins = materialize(_assign_representatives(members.filter(~is_small)))
    stands_for_itself = col("product.id") == col("stand_in")
    proposers = stand_ins.filter(stands_for_itself)
    large_items = items.filter(~is_small)

    small_pairs = _pairs_in_small_baskets(members.filter(is_small))
    pairs = materialize(small_pairs.unionByName(_pairs_with_pivots(proposers)))
    roots = component_roots(
        pairs.filter(col("missing") <= 0)
        .select("first", "second")
        .union(_verify_candidate_pairs(pairs.filter(col("missing") > 0), large_items))
        .union(stand_ins.filter(~stands_for_itself).select("product.id", "stand_in"))
    )
    links = materialize(
        _verify_candidate_pairs(_pairs_across_groups(proposers, roots), large_items)
    )
    return roots if links.isEmpty() else component_roots(roots.union(links))


def _assign_representatives(large_members: DataFrame) -> DataFrame:
    """The members of large baskets that must propose pairs there, each with its `stand_in`.

    A pair that shares only large baskets need be proposed just once, in the smallest of them. Both
    products then have all the baskets they need among those at least as large, which excuses most
    members. Products for which those baskets are the same are linked to each other, and the least
    demanding of them has every such link that the others have, so it stands in for them.
    """
    needed = col("product.needed")
    eligible = large_members.filter(col("product.large_baskets") >= needed)
    hashes = {name: bit_xor(xxhash64(lit(name), "order_id")) for name in ("one", "two")}
    # The window sorts a product's few different basket sizes, never its baskets.
    by_size = eligible.groupBy("product", "large_size").agg(
        F.count("*").alias("count"),
        *(value.alias(name) for name, value in hashes.items()),
    )
    larger = Window.partitionBy("product").orderBy(desc("large_size"))
    count = F.sum("count").over(larger).alias("count")
    baskets = struct(count, *(bit_xor(name).over(larger) for name in hashes))
    sizes = by_size.select("product", "large_size", baskets.alias("larger_baskets"))
    enough = sizes.filter(col("larger_baskets.count") >= needed)
    proposers = eligible.join(enough, ["product", "large_size"])
    alike = ["order_id", "larger_baskets"]
    least_demanding = F.min(struct(needed, "product.id"))["id"].alias("stand_in")
    return proposers.join(
        aggregate_by_key(proposers, alike, least_demanding), alike
    ).drop("larger_baskets")


def _pairs_in_small_baskets(members: DataFrame) -> DataFrame:
    """Pairs that may be linked, with how many shared baskets are `missing` after the small ones."""
    # With the same columns on both sides of the join, the members are shuffled only once.
    firsts, seconds = (
        members.select("order_id", col("product").alias(side)) for side in "ab"
    )
    pairs = firsts.join(seconds, "order_id").filter(col("a") < col("b"))
    return _proposed(pairs, counted=F.count("*"))


def _pairs_with_pivots(proposers: DataFrame) -> DataFrame:
    """Each proposer with that member of its basket which is the easiest to link."""
    ease = struct(col("product.large_baskets") / col("product.needed"), "product")
    pivots = aggregate_by_key(
        proposers, ["order_id"], F.max(ease)["product"].alias("b")
    )
    return _proposed(
        proposers.withColumnRenamed("product", "a").join(pivots, "order_id")
    )


def _pairs_across_groups(proposers: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs of a basket's proposers that `roots` does not have in one group."""
    grouped = proposers.join(roots, col("product.id") == col("node"), "left").select(
        "order_id", "product", coalesce("root", "product.id").alias("group")
    )
    baskets = aggregate_by_key(
        grouped.groupBy("order_id", "group").count(),
        ["order_id"],
        most_frequent("group", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / _BLOCK_MEMBERS).alias("a_blocks"),
        ceil(F.sum("count") / _BLOCK_MEMBERS).alias("b_blocks"),
    )
    mixed = materialize(grouped.join(baskets.filter("a_blocks > 0"), "order_id"))
    tile = ["order_id", "a_block", "b_block"]
    tasks = get_state_partition_count(roots.sparkSession)

    def side(members: DataFrame, own: str, other: str) -> DataFrame:
        # A fixed number of tasks, since adaptive execution sees the small input and not the pairs.
        return members.select(
            "order_id",
            col("product").alias(own),
            col("group").alias(f"{own}_group"),
            pmod(xxhash64("product.id"), f"{own}_blocks").alias(f"{own}_block"),
            explode(sequence(lit(0), col(f"{other}_blocks") - 1)).alias(
                f"{other}_block"
            ),
        ).repartition(tasks, *tile)

    strays = side(mixed.filter(col("group") != col("largest")), "a", "b")
    return _proposed(
        strays.join(side(mixed, "b", "a"), tile).filter("a_group != b_group")
    )


def _proposed(pairs: DataFrame, counted: Column | int = 0) -> DataFrame:
    """Once each, the pairs of `a` and `b` that large baskets could give what they are `missing`."""
    needed = greatest("a.needed", "b.needed")
    first = least("a", "b")
    second = greatest("a", "b")
    return (
        pairs.filter(
            (col("a") != col("b")) & (needed <= least("a.baskets", "b.baskets"))
        )
        .groupBy(first["id"].alias("first"), second["id"].alias("second"))
        .agg(
            (F.max(needed) - counted).alias("missing"),
            F.max(first.large_baskets).alias("reach"),
        )
        .filter(col("missing") <= col("reach"))
        .drop("reach")
    )


def _verify_candidate_pairs(pairs: DataFrame, large_items: DataFrame) -> DataFrame:
    """The pairs that share as many large baskets as they were missing."""
    holds_first = large_items.select("order_id", col("product_id").alias("first"))
    holds_second = large_items.select("order_id", col("product_id").alias("second"))
    baskets_of_first = pairs.join(holds_first, "first")
    shared = baskets_of_first.join(holds_second, ["order_id", "second"], "left_semi")
    counted = shared.groupBy("first", "second", "missing").count()
    return counted.filter(col("count") >= col("missing")).select("first", "second")
