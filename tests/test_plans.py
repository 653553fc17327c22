"""Tests for physical plan properties that determine how queries scale to large inputs."""

import re

import pytest

from tests.support.compare import get_physical_plan
from tillroll.registry import QUERIES

REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]


def get_scanned_columns(plan: str, table: str) -> set[str]:
    schemas = re.findall(
        rf"{table}\.parquet\].*?ReadSchema: struct<(.*?)>", plan, re.DOTALL
    )
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


@pytest.mark.parametrize(
    "name", [*REPORTS, "scan_csv", "clean_file_orders", "orphan_returns"]
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, tangled_dir, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(QUERIES[name](spark, tangled_dir))
    assert not re.search("EvalPython|MapInArrow|Cartesian|Broadcast", plan)


def test_sales_crosstab_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["sales_crosstab"](spark, sample_dir))
    keys = {"order_id", "product_id"}
    assert get_scanned_columns(plan, "order_returns") == keys
    assert get_scanned_columns(plan, "orders_west") == keys | {
        "region",
        "order_date",
        "sales",
        "discount",
    }


def test_clean_and_union_avoid_shuffle_and_push_down_filter(spark, sample_dir):
    plan = get_physical_plan(QUERIES["union_by_name"](spark, sample_dir))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_feed_filter_is_pushed_down_to_landing_table_scan(spark, sample_dir):
    assert "EqualTo(feed,central)" in get_physical_plan(
        QUERIES["clean_file_orders"](spark, sample_dir)
    )


def test_top_products_applies_partial_window_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["top_products"](spark, sample_dir)
    )
