"""The file readers over a folder of landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.cleaning import move_columns_to_front
from tillroll.schemas import ORDER_LINE, RETURN
from tillroll.sources import csv_files, workbooks
from tillroll.sources.dataset import Dataset
from tillroll.sources.parsed import UNREADABLE_TABLE
from tillroll.storage.workspace import create_temp_database


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the West and South CSV files as typed order lines with their source file paths."""
    landing = Dataset(spark, data_dir).csv_landing("west", "south")
    return csv_files.scan_csv(spark, landing, ORDER_LINE)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV feed's column types from all of its records."""
    return csv_files.infer_column_types(spark, Dataset(spark, data_dir).csv_landing())


def scan_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the East workbooks as typed order lines with their source file paths."""
    landing = Dataset(spark, data_dir).workbook_landing("east")
    order_lines = workbooks.scan_excel(
        spark, landing, ORDER_LINE, _unreadable_table(spark)
    )
    return order_lines.drop("sheet_row")


def scan_excel_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the returns workbooks as string columns named by header, with source path and row."""
    landing = Dataset(spark, data_dir).workbook_landing("returns")
    df = workbooks.scan_excel(spark, landing, unreadable_table=_unreadable_table(spark))
    missing = {
        name: lit(None).cast("string")
        for name in RETURN.names
        if name not in df.columns
    }
    return move_columns_to_front(
        df.withColumns(missing), ["path", "sheet_row", *RETURN.names]
    )


def _unreadable_table(spark: SparkSession) -> str:
    return f"{create_temp_database(spark)}.{UNREADABLE_TABLE}"
