import random
from collections import Counter
from itertools import combinations
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, format_string, lit, xxhash64

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import line, write_tables
from tillroll.mining import affinity, queries
from tillroll.mining.affinity import product_affinity_groups
from tillroll.mining.bundles import product_bundles
from tillroll.mining.prices import unit_price_outliers
from tillroll.plans.sales_data import SalesData


def make_order_lines_df(spark, baskets):
    rows = [
        (f"O{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    return spark.createDataFrame(rows, "order_id string, product_id string")


def test_bundles_match_brute_force_itemset_counts(spark):
    rng = random.Random(5)
    baskets = [rng.choices("ABCDEFGé", k=rng.randint(1, 9)) for _ in range(80)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 9)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (",".join(ids), len(ids), n, n / 80) for ids, n in counts.items() if n >= 5
    ]
    assert max(size for _, size, _, _ in expected) >= 4
    assert_same_rows(
        product_bundles(make_order_lines_df(spark, [*baskets, [None]])), expected
    )


def test_bundle_min_support_is_inclusive(spark):
    baskets = ["AB"] * 7 + ["CD"] * 6 + ["E"] * 87
    bundles_df = product_bundles(make_order_lines_df(spark, baskets), min_share=0.07)
    assert_same_rows(bundles_df, [("A,B", 2, 7, 0.07)])


def test_large_basket_of_frequent_products_counts_toward_support(spark):
    products = [f"P{i}" for i in range(3000)]
    baskets = [products, *([product] for product in products), ["P1", "P2"]]
    bundles_df = product_bundles(
        make_order_lines_df(spark, baskets), min_baskets=2, min_share=0
    )
    assert_same_rows(bundles_df.select("bundle", "baskets"), [("P1,P2", 2)])


def test_affinity_edge_requires_min_confidence_in_both_directions(spark):
    baskets = (
        ["AB"] * 3 + ["A"] * 57 + ["CD"] * 3 + ["C"] * 58 + ["BE"] * 3 + ["EF"] * 2
    )
    expected = [*((p, "A", 3) for p in "ABE"), *((p, p, 1) for p in "CDF")]
    assert_same_rows(
        product_affinity_groups(make_order_lines_df(spark, baskets)), expected
    )


@pytest.mark.parametrize("large_basket", [1, 4, 20, 1000])
def test_groups_are_independent_of_large_basket_threshold(
    spark, tmp_path, large_basket
):
    rng = random.Random(large_basket)
    baskets = [rng.sample(range(240), size) for size in (25, 25, 40, 60, 80)]
    for _ in range(400):
        start = rng.randrange(0, 240, 8)
        baskets.append(rng.sample(range(start, start + 8), rng.randint(1, 4)))
    baskets += [[product] for product in range(0, 240, 30) for _ in range(70)]
    rows = [
        line(f"O{n}", f"P{product}")
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    data = SalesData(spark, write_tables(tmp_path, orders_west=rows))

    groups_df = product_affinity_groups(data.lines(), large_basket=large_basket)
    assert groups_df.filter("group_size > 1").select("group_id").distinct().count() > 5
    assert_matches_sql(groups_df, queries.product_affinity_groups, data.folder)


def test_groups_large_baskets_without_enumerating_pairs(spark):
    """Enumerating all product pairs in these four baskets would produce over ten billion rows."""
    num_products = 100_000
    order_id = explode(lit(["A", "B", "C", "D"]))
    lines_df = spark.range(num_products).select(
        "id",
        format_string("P%06d", "id").alias("product_id"),
        order_id.alias("order_id"),
    )
    lines_df = lines_df.filter(col("order_id").isin("A", "B") | (col("id") % 2 == 0))
    sizes_df = product_affinity_groups(lines_df).groupBy("group_size").count()
    assert_same_rows(
        sizes_df, [(1, num_products // 2), (num_products // 2, num_products // 2)]
    )


def test_randomly_overlapping_large_baskets_generate_few_candidate_pairs(
    spark, monkeypatch
):
    """Enumerating all product pairs in these thirty baskets would produce 240 million rows."""
    original_proposed = affinity._proposed
    pair_counts = []

    def record_pair_count(pairs_df, **options):
        pair_counts.append(pairs_df.count())
        return original_proposed(pairs_df, **options)

    monkeypatch.setattr(affinity, "_proposed", record_pair_count)
    product_id = format_string("P%04d", col("id") % 8_000).alias("product_id")
    order_id = F.hex(floor(col("id") / 8_000)).alias("order_id")
    sampled_df = spark.range(30 * 8_000).filter(xxhash64("id") % 2 == 0)
    groups_df = product_affinity_groups(sampled_df.select(product_id, order_id))
    assert_same_rows(
        groups_df.groupBy("group_id", "group_size").count(), [("P0000", 8_000, 8_000)]
    )
    assert sum(pair_counts) < 2 * 120_000


def test_product_with_infinite_price_has_no_outliers(spark):
    rows = [("P", price, 1) for price in (1.0, 2.0, 3.0, 4.0, float("inf"))]
    lines_df = spark.createDataFrame(
        rows, "product_id string, sales double, quantity int"
    )
    assert unit_price_outliers(lines_df).first()[1:3] == (5, 0)


def test_sigma_clipping_removes_outliers_until_convergence(spark):
    rng = random.Random(11)
    prices_by_product = {
        "layered": [rng.gauss(50, 1) for _ in range(200)] + [0.5, 60, 500, 5e4, 5e9],
        "repeated": [9.99] * 60 + [999.0, 9.995],
        "huge": [1e9 + rng.random() for _ in range(50)] + [1e9 + 99],
        "too few to tell": [1.0, 1.0, 100.0],
        "alone": [3.0],
    }
    expected = []
    for product, prices in prices_by_product.items():
        inliers, prev_inliers = prices, None
        while inliers != prev_inliers:
            prev_inliers, mean, max_deviation = (
                inliers,
                fmean(inliers),
                4 * pstdev(inliers) + 0.01,
            )
            inliers = [price for price in inliers if abs(price - mean) <= max_deviation]
        outliers = [price for price in prices if price not in inliers]
        expected.append(
            (product, len(inliers), len(outliers), fmean(inliers), 2.0 * sum(outliers))
        )

    rows = [
        (product, 2.0 * price, 2)
        for product, prices in prices_by_product.items()
        for price in prices
    ]
    rows += [("alone", -5.0, 1), ("alone", 5.0, 0), ("alone", None, 1), (None, 5.0, 1)]
    lines_df = spark.createDataFrame(
        rows, "product_id string, sales double, quantity int"
    )
    assert_same_rows(unit_price_outliers(lines_df), expected)
