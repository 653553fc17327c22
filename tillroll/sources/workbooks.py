"""Read XLSX workbooks in parallel.

Data is read from each workbook's first sheet in tab order, with row 1 as the header. Missing cells,
empty strings and error cells are null, formulas return their cached results, and empty rows are
skipped. Corrupt workbooks produce no records and are reported. Workbooks are not splittable, so
parallelism is limited by the number of files.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from tillroll.functions.dates import date_from_day_count
from tillroll.functions.text import snake_case
from tillroll.sources import xlsx
from tillroll.sources.landing import Landing, as_landing, repartition_files
from tillroll.sources.parsed import (
    PROBLEM_COLUMN,
    forbid_reserved,
    select_records,
    report_unreadable,
    parse_as_type,
    select_unreadable_files,
)
from tillroll.storage.workspace import materialize

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DAYS_BETWEEN_DATE_SYSTEMS = 1462


def scan_excel(
    spark: SparkSession,
    source: Landing | str,
    schema: StructType | None = None,
    unreadable_table: str | None = None,
) -> DataFrame:
    """Read records as `path`, `sheet_row` and the columns of `schema`, matched by header name.

    Values that cannot be parsed become null and their rows are kept. If no schema is given, each
    distinct header name across the workbooks becomes a string column. Records are parsed eagerly,
    and only once. Unreadable files are logged and listed in `unreadable_table`, if given.
    """
    files = repartition_files(as_landing(source).files(spark))
    parsed_df = materialize(parse_workbooks(files, schema or _text_schema(files)))
    report_unreadable(select_unreadable_files(parsed_df), unreadable_table)
    return select_records(parsed_df)


def parse_workbooks(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse a workbook batch or stream into records and errors (see tillroll.sources.parsed)."""
    forbid_reserved(schema, "path", "sheet_row")
    rows = unpack_sheets(
        files.select("path", "content"), list(map(snake_case, schema.names))
    )
    typed_cols = (
        _parse_cell(index, field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    filtered = rows.where(col("sheet_row").isNotNull() | col("problem").isNotNull())
    return filtered.select(
        "path", "sheet_row", *typed_cols, col("problem").alias(PROBLEM_COLUMN)
    )


def unpack_sheets(files: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Expand each file's `content` into the rows of its first sheet.

    Each record has a `sheet_row` and string `cells` for the columns in `names`. If `names` is None,
    no records are emitted. Each file also emits one row with its `header`, or with its `problem`
    if it is unreadable.
    """
    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(xlsx.SHEET_ROW_SCHEMA)]
    )
    return files.mapInArrow(partial(xlsx.unpack_batches, names), schema)


def _parse_cell(index: int, kind: DataType) -> Column:
    text = get("cells", index)
    if not isinstance(kind, DateType):
        return parse_as_type(text, kind)
    offset = when(col("counts_from_1904"), _DAYS_BETWEEN_DATE_SYSTEMS).otherwise(0)
    date_from_serial = date_from_day_count(text.try_cast("double") + offset)
    return when(get("is_number", index), date_from_serial).otherwise(
        parse_as_type(text, kind)
    )


def _text_schema(files: DataFrame) -> StructType:
    columns = (
        unpack_sheets(files.select("path", "content"), names=None)
        .select(posexplode("header").alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .select("position", "name")
    )
    return StructType(
        [StructField(name, StringType()) for _, name in sorted(columns.collect())]
    )
