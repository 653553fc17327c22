"""Query entry points that run the audits against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.audits import (
    central,
    deliveries,
    feeds,
    files,
    relinking,
    returns,
    totals,
)
from tillroll.operators.reshape import union_by_name
from tillroll.plans.file_job import CSV_SCHEMAS
from tillroll.plans.sales_data import SalesData
from tillroll.schemas import LINE_KEY, ORDER_LINE
from tillroll.sources.csv_files import scan_csv
from tillroll.sources.dataset import ORDER_TABLES, RETURNS_TABLE
from tillroll.storage.catalog import scan_table
from tillroll.storage.workspace import create_temp_database


def file_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's read status, record count and whether it is a duplicate upload."""
    data = SalesData(spark, data_dir)
    return files.file_intake_audit(
        data.csv_landing().files(spark), data.workbook_landing().files(spark)
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts that each CSV feed has used over time."""
    return files.csv_header_drift(SalesData(spark, data_dir).csv_landing().files(spark))


def csv_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the values that fail to parse and load as null, per CSV feed and column."""
    data, reports = SalesData(spark, data_dir), []
    for feed, schema in CSV_SCHEMAS.items():
        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        # Central's sales column is read as a string, then cast during cleaning to match other feeds.
        target_schema = StructType(
            [ORDER_LINE["sales"] if f.name == "sales" else f for f in schema]
        )
        raw_df = scan_csv(spark, data.csv_landing(feed), string_schema)
        rejected_df = files.summarize_rejected_values(raw_df, target_schema)
        reports.append(rejected_df.select(lit(feed).alias("feed"), "*"))
    return union_by_name(reports)


def central_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Central rows that cleaning would drop or null out, and list their problems."""
    table = f"{create_temp_database(spark)}.{central.QUARANTINE_TABLE}"
    central.quarantine_central(
        SalesData(spark, data_dir).stored(ORDER_TABLES["central"]), table
    )
    raw_sales = col("sales").alias("raw_sales")
    return scan_table(spark, table).select(*LINE_KEY, "loaded_at", raw_sales, "problem")


def sales_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where stripping characters from Central's sales strings recovers or alters amounts."""
    return central.sales_text_audit(SalesData(spark, data_dir).feed("central"))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and max length for every feed and returns column."""
    data = SalesData(spark, data_dir)
    table_names = [*ORDER_TABLES.values(), RETURNS_TABLE]
    return feeds.feed_profile({name: data.stored(name) for name in table_names})


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with conflicting names in the feeds, and the most frequent name of each."""
    return feeds.product_name_conflicts(SalesData(spark, data_dir).lines())


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the returns that match no order line, with the cause."""
    data = SalesData(spark, data_dir)
    return returns.orphan_returns(data.lines(), data.returns())


def relink_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched returns to purchases, allowing for a mistyped id."""
    data = SalesData(spark, data_dir)
    return relinking.relink_returns(data.lines(), data.returns())


def waiting_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the returns that arrived before their order line, with final or current wait times."""
    data = SalesData(spark, data_dir)
    as_of_date = deliveries.last_arrival_date(data.feeds(), data.returns())
    return returns.waiting_returns(data.lines(), data.returns(), as_of_date)


def feed_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a feed delivered no data or an unusually low or high volume."""
    data = SalesData(spark, data_dir)
    return deliveries.feed_delivery_alerts(data.feeds(), data.returns())


def repeated_returns_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate returns inflate the published regional totals."""
    return returns.repeated_returns_inflation(SalesData(spark, data_dir).published())


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row counts: dropped, duplicated, published or missing a quota."""
    data = SalesData(spark, data_dir)
    return totals.sales_reconciliation(data.feeds(), data.returns(), data.quotas())


def discount_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of the excluded discount band per region and year."""
    return totals.discount_band_impact(SalesData(spark, data_dir).lines())


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much late-arriving data changed each region's yearly sales after year end."""
    return totals.late_arrival_restatement(SalesData(spark, data_dir).lines())


def superseded_lines_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales superseded by later corrections and redeliveries per region and year."""
    return totals.superseded_lines_impact(SalesData(spark, data_dir).lines())
