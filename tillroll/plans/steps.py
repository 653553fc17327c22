"""Queries that run each job step in isolation on a dataset directory to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions import dates, numbers, text
from tillroll.operators import aggregates, cleaning, joins, reshape
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans import central, notes
from tillroll.plans.lines import combine_feeds, with_known_discount
from tillroll.plans.sales_data import SalesData
from tillroll.plans.totals import AVERAGES, SUMS
from tillroll.rules import CENTRAL_REGION, DEFAULT_RULES, STATE_CODES
from tillroll.schemas import LINE_KEY, ORDER_DATE_PARTS, SHIP_DATE_PARTS
from tillroll.sources.dataset import ORDER_TABLES
from tillroll.storage import catalog, workspace


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw Central feed through the catalog."""
    database = workspace.create_temp_database(spark)
    table = SalesData(spark, data_dir).register(ORDER_TABLES["central"], database)
    return catalog.scan_table(spark, table)


def cache_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize totals by region and then by state from a single cached scan."""
    lines = SalesData(spark, data_dir).lines().select("region", "state", *SUMS)
    with workspace.cache_shared(lines):
        by_region = workspace.materialize(
            aggregates.grouped_sum(lines, ["region"], SUMS)
        )
        by_state = workspace.materialize(aggregates.grouped_sum(lines, ["state"], SUMS))
    return cleaning.set_constant(by_region, "level", "region").unionByName(
        cleaning.set_constant(by_state, "level", "state"), allowMissingColumns=True
    )


def set_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the region on every row of the Central feed, as the catalog job does."""
    return cleaning.set_constant(
        _raw_central(spark, data_dir), "region", CENTRAL_REGION
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill only the missing regions in the Central feed, as the file job does."""
    return cleaning.fill_missing(
        _raw_central(spark, data_dir), "region", CENTRAL_REGION
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the date part columns from the Central feed."""
    return cleaning.drop_columns(
        _raw_central(spark, data_dir), ORDER_DATE_PARTS + SHIP_DATE_PARTS
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the Central feed's columns to match the other feeds."""
    return cleaning.rename_columns(_raw_central(spark, data_dir), central.COMMON_NAMES)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the Central feed's sales to double and discounts to string."""
    column_types = {"sales": "double", "discounts": "string"}
    return cleaning.cast_columns(_raw_central(spark, data_dir), column_types)


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the Central feed to rows with a non-null order ID."""
    return cleaning.require_not_null(_raw_central(spark, data_dir), ["order_id"])


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map state names in the Central feed to postal abbreviations."""
    return cleaning.map_values(_raw_central(spark, data_dir), "state", STATE_CODES)


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null discounts in the Central feed with 0."""
    return cleaning.null_to_zero(_raw_central(spark, data_dir), "discounts")


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Central feed's date parts and the dates built from them."""
    dated = central.with_dates(_raw_central(spark, data_dir))
    return dated.select(
        *LINE_KEY, *ORDER_DATE_PARTS, "order_date", *SHIP_DATE_PARTS, "ship_date"
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Central feed's raw sales strings and the amounts the catalog job parses."""
    amount = numbers.parse_amount(col("sales")).alias("amount")
    return _raw_central(spark, data_dir).select(*LINE_KEY, "sales", amount)


def exclude_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out order lines in the excluded discount range."""
    lines = with_known_discount(_orders(spark, data_dir))
    return cleaning.exclude_range(lines, "discount", *DEFAULT_RULES.excluded_discounts)


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's order date, ship date and days to ship."""
    days = dates.days_between(col("order_date"), col("ship_date")).alias("days_to_ship")
    return _orders(spark, data_dir).select(*LINE_KEY, "order_date", "ship_date", days)


def year_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's order date and year of sale."""
    year = dates.year_of(col("order_date")).alias("year_of_sale")
    return _orders(spark, data_dir).select(*LINE_KEY, "order_date", year)


def orders_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to their returns."""
    return joins.orders_with_returns(
        _orders(spark, data_dir), _returns(spark, data_dir)
    )


def returns_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join returns to their order lines."""
    return joins.returns_with_orders(
        _returns(spark, data_dir), _orders(spark, data_dir)
    )


def presence_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each return 'Yes' if it has a return reason and 'No' otherwise."""
    return cleaning.presence_label(
        _returns(spark, data_dir), "return_reason", "returned"
    )


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each return as true if it has a return reason and false otherwise."""
    return cleaning.presence_flag(
        _returns(spark, data_dir), "return_reason", "returned"
    )


def split_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two delimited fields from each return's notes, without trimming."""
    fields = (
        text.split_field(col("notes"), notes.NOTES_SEPARATOR, index).alias(name)
        for index, name in enumerate(["return_notes", "signature"])
    )
    return _returns(spark, data_dir).select(*LINE_KEY, "notes", *fields)


def trim_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each return's approver by trimming the signature in its notes."""
    approver = text.trim_spaces(col("signature")).alias("approver")
    return split_field(spark, data_dir).select(*LINE_KEY, "signature", approver)


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum profit, sales and quantity over all order lines by region and year."""
    return aggregates.grouped_sum(SalesData(spark, data_dir).lines(), REGION_YEAR, SUMS)


def grouped_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the discount over all order lines by region and year, treating nulls as 0."""
    lines = with_known_discount(SalesData(spark, data_dir).lines())
    return aggregates.grouped_avg(lines, REGION_YEAR, AVERAGES)


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot order lines to one row per measure, using the same operator as the quota sheet."""
    amounts = ["sales", "profit", "discount"]
    return reshape.unpivot_columns(
        _orders(spark, data_dir), LINE_KEY, amounts, "measure", "amount"
    )


def join_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the totals of all order lines to quotas on region and year."""
    return joins.join_quota(
        grouped_sum(spark, data_dir), SalesData(spark, data_dir).quotas()
    )


def _raw_central(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir).feed("central")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_feeds(SalesData(spark, data_dir).feeds())


def _returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesData(spark, data_dir).returns()
