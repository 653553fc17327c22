"""Audits of the raw Central rows that cleaning silently drops or modifies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from tillroll.functions.dates import date_from_parts
from tillroll.functions.numbers import parse_amount, parse_number
from tillroll.schemas import ORDER_DATE_PARTS, SHIP_DATE_PARTS, forbid_columns
from tillroll.storage.catalog import overwrite_table

QUARANTINE_TABLE = "central_quarantine"


def find_invalid_central_rows(raw_df: DataFrame) -> DataFrame:
    """Return the full raw rows that cleaning would drop or set a null in, once per `problem`."""
    forbid_columns(raw_df, ["problem"], "feed central")
    sales = col("sales")
    has_ship_date = coalesce(*SHIP_DATE_PARTS).isNotNull()
    checks = {
        "null_order_id": col("order_id").isNull(),
        "bad_order_date": date_from_parts(*map(col, ORDER_DATE_PARTS)).isNull(),
        "bad_ship_date": has_ship_date
        & date_from_parts(*map(col, SHIP_DATE_PARTS)).isNull(),
        "bad_sales": sales.isNotNull() & parse_amount(sales).isNull(),
    }
    problems = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    return raw_df.withColumn("problem", explode(problems)).filter(
        col("problem").isNotNull()
    )


def quarantine_central(raw_df: DataFrame, table: str = QUARANTINE_TABLE) -> None:
    """Overwrite `table` with the invalid rows so that they can be fixed and resubmitted."""
    overwrite_table(find_invalid_central_rows(raw_df), table)


def sales_text_audit(raw_df: DataFrame) -> DataFrame:
    """Compare parsing the sales text with and without stripping non-numeric characters.

    Outcome 'stripped_only' means it parses only when stripped; 'changed' means the amounts differ.
    """
    sales = col("sales")
    stripped = col("stripped")
    plain = col("plain")
    parsed_df = raw_df.withColumns(
        {"stripped": parse_amount(sales), "plain": parse_number(sales)}
    )
    outcome = (
        when(sales.isNull(), "missing")
        .when(stripped.isNull(), "unreadable")
        .when(plain.isNull(), "stripped_only")
        .when(stripped == plain, "same")
        .otherwise("changed")
    )
    return parsed_df.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("lines"),
        F.sum(stripped).alias("stripped_total"),
        F.sum(plain).alias("plain_total"),
    )
