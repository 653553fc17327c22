"""Test that approximate aggregates stay within their documented error bounds of exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, sort_array, when

from tests.support.tables import read_rows
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans.sales_data import SalesData
from tillroll.reports import estimates, queries


@pytest.fixture(params=["sample", "tangled"])
def data_dir(request, data_root, tangled_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else tangled_dir


def collect_by_group(df) -> dict:
    return {row[:2]: row[2:] for row in df.collect()}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimated = collect_by_group(queries.approx_distinct_orders(spark, data_dir))
    grouped = SalesData(spark, data_dir).lines().groupBy(REGION_YEAR)
    exact = collect_by_group(
        grouped.agg(F.count("*"), *map(count_distinct, ["order_id", "product_id"]))
    )

    assert estimated.keys() == exact.keys()
    for group, (line_count, *distinct_counts) in exact.items():
        assert estimated[group][0] == line_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_duplicate_rows_do_not_change_distinct_counts(spark, data_root):
    lines_df = SalesData(spark, str(data_root / "sf0.1")).lines()
    inputs = lines_df, lines_df.union(lines_df.filter("feed = 'west'"))
    baseline_df, duplicated_df = (
        estimates.approx_distinct_orders(df).drop("lines") for df in inputs
    )
    assert collect_by_group(baseline_df) == collect_by_group(duplicated_df)


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark):
    lines_df = spark.sql(
        "SELECT 1 region, 1 year_of_sale, '' order_id, string(NULL) product_id"
    )
    assert estimates.approx_distinct_orders(lines_df).first()[2:] == (1, 1, 0)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    estimated = collect_by_group(queries.approx_sales_quantiles(spark, data_dir))
    non_null_df = SalesData(spark, data_dir).lines().dropna(subset="sales")
    exact = collect_by_group(
        non_null_df.groupBy(REGION_YEAR).agg(sort_array(collect_list("sales")))
    )

    assert estimated.keys() == exact.keys()
    for group, (sales,) in exact.items():
        count, *quantiles = estimated[group]
        assert count == len(sales) and quantiles == sorted(quantiles)
        tolerance = count / 1000 + 1
        for prob, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(sales, value) + 1
            max_rank = bisect_right(sales, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= prob * count <= max_rank + tolerance
            )


def assert_heavy_hitters(result_df, counts: Counter):
    total = counts.total()
    rows_by_product = {row.product_id: row for row in result_df.collect()}
    assert {
        product for product, count in counts.items() if count >= total * 0.005
    } <= set(rows_by_product)
    for product, row in rows_by_product.items():
        assert counts[product] >= total * 0.004 and row.total_returns == total
        assert abs(row.approx_returns - counts[product]) <= total * 0.001


def test_most_returned_products(spark, data_dir):
    products = [row["product_id"] for row in read_rows(data_dir, "order_returns")]
    counts = Counter(product for product in products if product is not None)
    assert_heavy_hitters(queries.approx_most_returned_products(spark, data_dir), counts)


def test_most_returned_products_when_cardinality_exceeds_sketch_capacity(spark):
    offset = col("id") % 10_000
    product = when(offset < 50, "just in").when(offset < 89, "just out")
    returns_df = spark.range(500_000).select(
        product.otherwise(F.hex("id")).alias("product_id")
    )
    counts = Counter(returns_df.toArrow()["product_id"].to_pylist())
    assert_heavy_hitters(estimates.approx_most_returned_products(returns_df), counts)
