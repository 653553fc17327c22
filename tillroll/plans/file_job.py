"""The file job: returned sales, from feeds delivered as CSV files and workbooks.

Unlike the catalog job, it keeps every return rather than every order line, so its totals cover
returned lines only. Unmatched returns are grouped under a null region and year.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillroll import schemas
from tillroll.concurrency import run_concurrently
from tillroll.operators.cleaning import (
    move_columns_to_front,
    presence_flag,
    set_constant,
)
from tillroll.operators.joins import returns_with_orders
from tillroll.operators.reshape import union_by_name, union_by_position
from tillroll.operators.skew import aggregate_by_key
from tillroll.plans.central import clean_file_orders
from tillroll.plans.failures import logged_failure
from tillroll.plans.lines import days_to_ship, with_known_discount, year_of_sale
from tillroll.plans.publishing import display_name, publish
from tillroll.plans.totals import regional_totals
from tillroll.rules import STATE_CODES
from tillroll.sources.csv_files import parse_csv_files
from tillroll.sources.dataset import Feeds
from tillroll.sources.landing import Landing, repartition_files
from tillroll.sources.parsed import (
    UNREADABLE_TABLE,
    select_records,
    report_unreadable,
    select_unreadable_files,
)
from tillroll.sources.workbooks import parse_workbooks
from tillroll.storage.workspace import materialize

DETAIL_TABLE = "returns_detail"
TOTALS_TABLE = "returns_performance"

CSV_SCHEMAS = {
    "central": schemas.RAW_CENTRAL_LINE,
    "west": schemas.ORDER_LINE,
    "south": schemas.ORDER_LINE,
}
WORKBOOK_SCHEMAS = {"east": schemas.ORDER_LINE, "returns": schemas.RETURN}


@dataclass(frozen=True)
class FileSources:
    """The landing location of each feed; see tillroll.sources.landing. Feeds may share a table."""

    central: str
    west: str
    east: str
    south: str
    returns: str

    def landing(self, feed: str) -> Landing:
        """Return the landing location for `feed`."""
        return Landing(getattr(self, feed), (feed,))


@dataclass(frozen=True)
class LoadedFiles:
    """Parsed returns, their matching order lines, and the corrupt files that could not be read."""

    feeds: Feeds
    returns: DataFrame
    unreadable: DataFrame


def load_files(spark: SparkSession, sources: FileSources) -> LoadedFiles:
    """Parse the five feeds with their declared schemas and materialize the rows the job needs.

    Returns are loaded first. The order feeds are then loaded concurrently, keeping only the lines
    that match a return.
    """
    returns = materialize(_parse_feed(spark, sources, "returns"))
    # Rows for unreadable files have null IDs. Structs of nulls compare equal, so this keeps them.
    null_key = spark.range(1).select(
        *(lit(None).alias(name) for name in schemas.LINE_KEY)
    )
    join_key = struct(*schemas.LINE_KEY)
    keys_df = aggregate_by_key(
        returns.select(schemas.LINE_KEY).union(null_key), schemas.LINE_KEY
    )
    lookup_df = keys_df.select(join_key.alias("wanted"))

    def load_matching_lines(feed: str) -> DataFrame:
        parsed_df = _parse_feed(spark, sources, feed)
        return materialize(
            parsed_df.join(lookup_df, join_key == col("wanted"), "left_semi")
        )

    feed_dfs = {
        **run_concurrently(spark, load_matching_lines, schemas.FEEDS),
        "returns": returns,
    }
    records = {
        feed: select_records(df).drop("path", "sheet_row")
        for feed, df in feed_dfs.items()
    }
    unreadable_dfs = [
        set_constant(select_unreadable_files(df), "feed", feed)
        for feed, df in feed_dfs.items()
    ]
    feeds = {feed: records[feed] for feed in schemas.FEEDS}
    return LoadedFiles(feeds, records["returns"], union_by_name(unreadable_dfs))


def combine_file_feeds(
    feeds: Feeds, state_codes: Mapping[str, str] = STATE_CODES
) -> DataFrame:
    """Clean the Central feed, align the other feeds to its column order, and union them all."""
    central_df = clean_file_orders(feeds["central"], state_codes)
    aligned_dfs = [central_df]
    for name, feed in feeds.items():
        if name != "central":
            schemas.require_columns(feed, central_df.columns, f"feed {name}")
            aligned_dfs.append(move_columns_to_front(feed, central_df.columns))
    return union_by_position(aligned_dfs)


def returns_detail(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Left join returns to order lines and derive days to ship and year of sale.

    No discount filter is applied. Raises SchemaError on missing columns or name collisions.
    """
    schemas.require_columns(returns, ["return_reason"], "the returns")
    detail = with_known_discount(returns_with_orders(returns, orders))
    derived_columns = {"days_to_ship": days_to_ship(), "year_of_sale": year_of_sale()}
    schemas.forbid_columns(detail, ["returned", *derived_columns], "the inputs")
    return presence_flag(detail, "return_reason", "returned").withColumns(
        derived_columns
    )


@logged_failure("The file job")
def run_file_job(
    spark: SparkSession,
    sources: FileSources,
    detail_table: str = DETAIL_TABLE,
    totals_table: str | None = TOTALS_TABLE,
    unreadable_table: str = UNREADABLE_TABLE,
    state_codes: Mapping[str, str] = STATE_CODES,
    table_format: str = "parquet",
    display_names: bool = False,
) -> None:
    """Overwrite the returns detail, totals (unless None) and unreadable files tables.

    Args:
        display_names: Whether to publish with display names such as `Order ID` and `Year of Sale`.
    """
    inputs = load_files(spark, sources)
    orders = combine_file_feeds(inputs.feeds, state_codes)
    header_fn = display_name if display_names else None
    published_df = publish(
        returns_detail(orders, inputs.returns), detail_table, table_format, header_fn
    )
    if totals_table:
        publish(regional_totals(published_df), totals_table, table_format, header_fn)
    report_unreadable(inputs.unreadable, unreadable_table, table_format)


def _parse_feed(spark: SparkSession, sources: FileSources, feed: str) -> DataFrame:
    landing = sources.landing(feed)
    if feed in CSV_SCHEMAS:
        return parse_csv_files(spark, landing, CSV_SCHEMAS[feed])
    return parse_workbooks(
        repartition_files(landing.files(spark)), WORKBOOK_SCHEMAS[feed]
    )
