"""Output schema regression tests for queries that have no reference SQL."""

import pytest

from tillroll.registry import QUERIES

EXPECTED_SCHEMAS = {
    "approx_distinct_orders": (
        "region string, year_of_sale int, lines bigint, approx_orders bigint, "
        "approx_products bigint"
    ),
    "approx_most_returned_products": (
        "product_id string, approx_returns bigint, total_returns bigint"
    ),
    "approx_sales_quantiles": (
        "region string, year_of_sale int, lines bigint, p50_sales double, p90_sales double, "
        "p99_sales double"
    ),
    "file_intake_audit": (
        "file_format string, path string, feed string, size_bytes bigint, status string, "
        "records bigint, copy_of string"
    ),
    "infer_csv_schema": (
        "feed string, column_name string, inferred_type string, filled_values bigint, "
        "null_values bigint"
    ),
    "regional_sales_forecast": (
        "region string, month_start date, actual_sales double, prior_sales double, "
        "forecast_sales double"
    ),
    "return_reason_model": (
        "order_id string, product_id string, received_at timestamp_ntz, stated_reason string, "
        "predicted_reason string"
    ),
    "return_risk_model": "order_id string, product_id string, returned boolean, risk double",
    "returns_detail": (
        "order_id string, product_id string, return_reason string, notes string, "
        "product_name string, region string, state string, order_date date, ship_date date, "
        "sales double, quantity int, profit double, discount double, returned boolean, "
        "days_to_ship int, year_of_sale int"
    ),
    "returns_performance": (
        "region string, year_of_sale int, total_profit double, total_sales double, "
        "total_quantity bigint, average_discount double"
    ),
    "scan_excel": (
        "path string, order_id string, product_id string, product_name string, region string, "
        "state string, order_date date, ship_date date, sales double, quantity int, "
        "profit double, discount double"
    ),
    "scan_excel_as_text": (
        "path string, sheet_row int, order_id string, product_id string, return_reason string, "
        "notes string"
    ),
    "stream_return_workbooks": (
        "order_id string, product_id string, return_reason string, notes string"
    ),
    "unpivot_quota_workbook": "region string, quota_year string, quota double",
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_returns_expected_schema(spark, data_root, name):
    result = QUERIES[name](spark, str(data_root / "sf0.001"))
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[name]
