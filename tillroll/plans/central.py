"""Normalization of Central's raw order lines to the schema used by the other feeds.

Central splits dates across columns, sends amounts as free-form text and uses its own column names.
It arrives both as a table and as files, each with its own rules for region, sales and state.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from tillroll import schemas
from tillroll.functions.dates import date_from_parts
from tillroll.functions.numbers import parse_amount, parse_number
from tillroll.operators import cleaning
from tillroll.rules import CATALOG_STATE_CODES, CENTRAL_REGION, STATE_CODES

COMMON_NAMES = {"product": "product_name", "discounts": "discount"}
DATE_PARTS = {
    "order_date": schemas.ORDER_DATE_PARTS,
    "ship_date": schemas.SHIP_DATE_PARTS,
}

_LABEL = "feed central"


def clean_catalog_orders(
    raw_df: DataFrame, state_codes: Mapping[str, str] = CATALOG_STATE_CODES
) -> DataFrame:
    """Clean the Central table in batch or streaming mode.

    Sets every line's region to Central and strips non-numeric characters from sales strings.
    """
    lines = _to_common_schema(
        cleaning.set_constant(raw_df, "region", CENTRAL_REGION), state_codes
    )
    return _with_numeric_sales(lines, parse_amount)


def clean_file_orders(
    raw_df: DataFrame, state_codes: Mapping[str, str] = STATE_CODES
) -> DataFrame:
    """Clean the records from Central's files.

    Sets the region to Central only where it is null. Sales values must be plain numbers.
    """
    lines = cleaning.fill_missing(
        _to_common_schema(raw_df, state_codes), "region", CENTRAL_REGION
    )
    return _with_numeric_sales(lines, parse_number)


def with_dates(raw_df: DataFrame) -> DataFrame:
    """Add `order_date` and `ship_date`, built from their date part columns."""
    return raw_df.withColumns(
        {name: date_from_parts(*map(col, parts)) for name, parts in DATE_PARTS.items()}
    )


def _to_common_schema(raw_df: DataFrame, state_codes: Mapping[str, str]) -> DataFrame:
    """Apply the cleaning rules shared by table and file inputs. Extra columns pass through."""
    schemas.require_columns(raw_df, schemas.RAW_CENTRAL_LINE.names, _LABEL)
    schemas.forbid_columns(raw_df, DATE_PARTS, _LABEL)
    lines = with_dates(cleaning.require_not_null(raw_df, ["order_id"]))
    lines = cleaning.drop_columns(
        lines, schemas.ORDER_DATE_PARTS + schemas.SHIP_DATE_PARTS
    )
    lines = cleaning.rename_columns(lines, COMMON_NAMES)
    lines = cleaning.map_values(lines, "state", state_codes)
    return cleaning.move_columns_to_front(lines, schemas.ORDER_LINE.names)


def _with_numeric_sales(
    lines: DataFrame, parse_fn: Callable[[Column], Column]
) -> DataFrame:
    """Convert `sales` to double. Amounts that are already numeric keep their sign."""
    if isinstance(lines.schema["sales"].dataType, NumericType):
        return cleaning.cast_columns(lines, {"sales": "double"})
    return lines.withColumn("sales", parse_fn(col("sales")))
