"""Type conversion and error reporting shared by the CSV and workbook readers.

Both readers first produce parsed rows: records, where PROBLEM_COLUMN is null, plus one error row
per unreadable file describing the problem. A single pass yields both the data and the error report.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from tillroll.functions.dates import parse_iso_date
from tillroll.functions.numbers import parse_number, parse_whole_number
from tillroll.functions.text import null_if_empty
from tillroll.schemas import SchemaError
from tillroll.storage.catalog import overwrite_table, scan_table

log = logging.getLogger(__name__)

PROBLEM_COLUMN = "_problem"
UNREADABLE_TABLE = "unreadable_files"


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records in `parsed_df`, dropping error rows and the problem column."""
    return parsed_df.filter(col(PROBLEM_COLUMN).isNull()).drop(PROBLEM_COLUMN)


def select_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the path and problem of each unreadable file in `parsed_df`."""
    problem = col(PROBLEM_COLUMN)
    return parsed_df.filter(problem.isNotNull()).select(
        "path", problem.alias("problem")
    )


def report_unreadable(
    unreadable_df: DataFrame, table: str | None = None, table_format: str = "parquet"
) -> None:
    """Log a warning if any files are unreadable, and overwrite `table`, if given, with the list."""
    if table:
        overwrite_table(unreadable_df, table, table_format)
        unreadable_df = scan_table(unreadable_df.sparkSession, table)
    skipped_count, example_path = unreadable_df.agg(count("*"), F.min("path")).first()
    if skipped_count:
        hint = f"; all are listed in {table}" if table else ""
        log.warning(
            "Skipped %d unreadable file(s), such as %s%s",
            skipped_count,
            example_path,
            hint,
        )


def forbid_reserved(schema: StructType, *reserved: str) -> None:
    """Raise SchemaError if `schema` uses a column name reserved by the reader."""
    if conflicts := [name for name in schema.names if name.lower() in reserved]:
        raise SchemaError(
            f"column names clash with those of the reader: {', '.join(conflicts)}"
        )


def parse_as_type(text: Column, kind: DataType) -> Column:
    """Parse a string column as type `kind`, returning null for empty or invalid values."""
    if isinstance(kind, StringType):
        return null_if_empty(text)
    if isinstance(kind, IntegralType):
        return parse_whole_number(text, kind.simpleString())
    if isinstance(kind, DecimalType):
        return when(parse_number(text).isNotNull(), text.try_cast(kind))
    if isinstance(kind, FractionalType):
        return parse_number(text).cast(kind.simpleString())
    if isinstance(kind, DateType):
        return parse_iso_date(text)
    return text.try_cast(kind)
