"""Batch job queries over a dataset directory.

Each publishing job writes to a new database in the shared directory and returns its output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.concurrency import run_concurrently
from tillroll.operators import reshape
from tillroll.plans import catalog_job, central, file_job
from tillroll.plans.catalog_job import CatalogSources
from tillroll.plans.lines import combine_feeds
from tillroll.plans.quotas import workbook_quotas
from tillroll.sources import dataset
from tillroll.sources.csv_files import scan_csv
from tillroll.sources.dataset import Dataset
from tillroll.storage.catalog import scan_table
from tillroll.storage.workspace import create_temp_database


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalog job and return each region's yearly totals with its quota."""
    database = _create_source_database(Dataset(spark, data_dir), dataset.QUOTAS_TABLE)
    detail_table = f"{database}.{catalog_job.DETAIL_TABLE}"
    totals_table = f"{database}.{catalog_job.TOTALS_TABLE}"
    sources = CatalogSources.in_database(database)
    catalog_job.run_catalog_job(spark, sources, detail_table, totals_table)
    return scan_table(spark, totals_table)


def sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every order line with its return, days to ship, year of sale and approver."""
    database = _create_source_database(Dataset(spark, data_dir))
    detail_table = f"{database}.{catalog_job.DETAIL_TABLE}"
    sources = CatalogSources.in_database(database)
    catalog_job.run_catalog_job(spark, sources, detail_table, totals_table=None)
    return scan_table(spark, detail_table)


def publish_tables_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales detail and totals tables atomically, and return the totals."""
    database = _create_source_database(Dataset(spark, data_dir), dataset.QUOTAS_TABLE)
    catalog_job.release_catalog_job(
        spark, CatalogSources.in_database(database), database
    )
    return scan_table(spark, f"{database}.{catalog_job.TOTALS_TABLE}")


def returns_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file job and return the yearly regional totals of returned lines."""
    database = _run_file_job(Dataset(spark, data_dir), with_totals=True)
    return scan_table(spark, f"{database}.{file_job.TOTALS_TABLE}")


def returns_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every return from the workbooks joined to its order line from the file feeds."""
    database = _run_file_job(Dataset(spark, data_dir), with_totals=False)
    return scan_table(spark, f"{database}.{file_job.DETAIL_TABLE}")


def clean_catalog_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Central table to the common order schema using the catalog job's rules."""
    return central.clean_catalog_orders(Dataset(spark, data_dir).feed("central"))


def clean_file_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the Central CSV files to the common order schema using the file job's rules."""
    landing = Dataset(spark, data_dir).csv_landing("central")
    raw_orders = scan_csv(spark, landing, schemas.RAW_CENTRAL_LINE)
    return central.clean_file_orders(raw_orders.drop("path"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned Central feed with the other three feeds by column name."""
    data = Dataset(spark, data_dir)
    return combine_feeds(
        {feed: data.stored(table) for feed, table in dataset.ORDER_TABLES.items()}
    )


def union_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the West and South feeds by stored column position, using West's column names."""
    data = Dataset(spark, data_dir)
    return reshape.union_by_position(
        [data.stored(dataset.ORDER_TABLES[feed]) for feed in ("west", "south")]
    )


def unpivot_quota_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the quota workbook to one row per region and year."""
    return workbook_quotas(
        spark, Dataset(spark, data_dir).location(dataset.QUOTA_WORKBOOKS_TABLE)
    )


def _create_source_database(data: Dataset, *extra_tables: str) -> str:
    """Create a database and register the order feeds, returns and `extra_tables` in it."""
    database = create_temp_database(data.spark)
    tables = [*dataset.ORDER_TABLES.values(), dataset.RETURNS_TABLE, *extra_tables]
    run_concurrently(data.spark, partial(data.register, database=database), tables)
    return database


def _run_file_job(data: Dataset, with_totals: bool) -> str:
    database = create_temp_database(data.spark)
    csv_files = data.location(dataset.CSV_FILES_TABLE)
    workbooks = data.location(dataset.WORKBOOKS_TABLE)
    file_job.run_file_job(
        data.spark,
        file_job.FileSources(
            central=csv_files,
            west=csv_files,
            east=workbooks,
            south=csv_files,
            returns=workbooks,
        ),
        detail_table=f"{database}.{file_job.DETAIL_TABLE}",
        totals_table=f"{database}.{file_job.TOTALS_TABLE}" if with_totals else None,
        unreadable_table=f"{database}.{file_job.UNREADABLE_TABLE}",
    )
    return database
