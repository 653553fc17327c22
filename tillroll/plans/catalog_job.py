"""The catalog job: annual sales and quotas by region.

Unions the four order tables, joins returns, and publishes the line-level sales detail and its
yearly totals. Multiple returns for an order line duplicate that line, and the totals include the
duplicates; tillroll.audits measures the impact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import schemas
from tillroll.operators.cleaning import presence_label, standardize_names
from tillroll.operators.joins import join_quota, orders_with_returns
from tillroll.plans import notes
from tillroll.plans.failures import logged_failure
from tillroll.plans.lines import (
    combine_feeds,
    days_to_ship,
    filter_publishable,
    year_of_sale,
)
from tillroll.plans.publishing import display_name, publish
from tillroll.plans.quotas import yearly_quotas
from tillroll.plans.totals import regional_totals
from tillroll.rules import DEFAULT_RULES, SalesRules
from tillroll.sources.dataset import ORDER_TABLES, QUOTAS_TABLE, RETURNS_TABLE, Feeds
from tillroll.storage.catalog import scan_table
from tillroll.storage.releases import Releases

DETAIL_TABLE = "sales_detail"
TOTALS_TABLE = "annual_regional_performance"

_INPUT_COLUMNS = {
    *schemas.RAW_CENTRAL_LINE.names,
    *schemas.ORDER_LINE.names,
    *schemas.RETURN.names,
}


@dataclass(frozen=True)
class CatalogSources:
    """The job's input table names. Columns may use either `order_id` or `Order ID` naming."""

    central: str
    west: str
    east: str
    south: str
    returns: str
    quotas: str

    @classmethod
    def in_database(cls, database: str) -> "CatalogSources":
        """Create sources that use the default table names in `database`."""
        tables = {**ORDER_TABLES, "returns": RETURNS_TABLE, "quotas": QUOTAS_TABLE}
        return cls(
            **{source: f"{database}.{table}" for source, table in tables.items()}
        )

    def read_feeds(self, spark: SparkSession) -> Feeds:
        """Read the four order feeds."""
        return {
            feed: _read_input_table(spark, getattr(self, feed))
            for feed in schemas.FEEDS
        }

    def read_returns(self, spark: SparkSession) -> DataFrame:
        """Read the returns table."""
        return _read_input_table(spark, self.returns)

    def read_quotas(self, spark: SparkSession, rules: SalesRules) -> DataFrame:
        """Read the quotas, unpivoted to one row per source row and quota year."""
        return yearly_quotas(_read_input_table(spark, self.quotas), rules.quota_years)


def sales_detail(
    feeds: Feeds,
    returns: DataFrame,
    rules: SalesRules = DEFAULT_RULES,
    read_once: bool = False,
) -> DataFrame:
    """Join publishable order lines to returns and derive days to ship, year of sale and approver.

    Extra columns pass through unchanged. Raises SchemaError on missing input columns or column
    name collisions. For `read_once`, see tillroll.operators.joins.orders_with_returns.
    """
    schemas.require_columns(returns, schemas.RETURN.names, "the returns")
    lines = filter_publishable(combine_feeds(feeds, rules), rules)
    derived_columns = {
        "days_to_ship": days_to_ship(),
        "year_of_sale": year_of_sale(),
        "return_notes": notes.extract_free_text(col("notes")),
        "approver": notes.extract_approver(col("notes")),
    }
    for df in (lines, returns):
        schemas.forbid_columns(df, ["returned", *derived_columns], "the inputs")
    detail = orders_with_returns(lines, returns, read_once)
    return (
        presence_label(detail, "return_reason", "returned")
        .withColumns(derived_columns)
        .drop("notes")
    )


def regional_performance(detail: DataFrame, quotas: DataFrame) -> DataFrame:
    """Aggregate the sales detail by region and year, and join the totals to `quotas`."""
    return join_quota(regional_totals(detail), quotas)


@logged_failure("The catalog job")
def run_catalog_job(
    spark: SparkSession,
    sources: CatalogSources,
    detail_table: str = DETAIL_TABLE,
    totals_table: str | None = TOTALS_TABLE,
    rules: SalesRules = DEFAULT_RULES,
    table_format: str = "parquet",
    display_names: bool = False,
) -> None:
    """Overwrite the sales detail and, unless `totals_table` is None, the regional performance.

    All inputs are validated before anything is written. Totals are aggregated from the written
    detail table, so the orders are read and joined only once and the two tables are consistent.

    Args:
        display_names: Whether to publish with display names such as `Order ID` and `Returned?`.
    """
    quotas = sources.read_quotas(spark, rules) if totals_table else None
    feeds = sources.read_feeds(spark)
    returns = sources.read_returns(spark)
    detail = sales_detail(feeds, returns, rules, read_once=bool(totals_table))
    header_fn = _column_header if display_names else None
    published_df = publish(detail, detail_table, table_format, header_fn)
    if totals_table:
        publish(
            regional_performance(published_df, quotas),
            totals_table,
            table_format,
            header_fn,
        )


@logged_failure("The catalog job's release")
def release_catalog_job(
    spark: SparkSession,
    sources: CatalogSources,
    database: str,
    rules: SalesRules = DEFAULT_RULES,
) -> int:
    """Publish both tables to `database` atomically and return the release number.

    Readers see both tables from the same release. A failed run leaves the previous one in place.
    """
    quotas = sources.read_quotas(spark, rules)
    detail = sales_detail(sources.read_feeds(spark), sources.read_returns(spark), rules)
    with Releases(spark, database).draft() as release:
        staged_detail = release.add(DETAIL_TABLE, detail)
        release.add(TOTALS_TABLE, regional_performance(staged_detail, quotas))
    return release.number


def _column_header(column: str) -> str:
    return "Returned?" if column == "returned" else display_name(column)


def _read_input_table(spark: SparkSession, table: str) -> DataFrame:
    return standardize_names(scan_table(spark, table), _INPUT_COLUMNS)
