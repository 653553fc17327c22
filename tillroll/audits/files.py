"""Audits of landed files, given as DataFrames with path, feed, arrived_at and content columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    lit,
    min_by,
    nullif,
    octet_length,
    sha2,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructType

from tillroll.operators.reshape import unpivot_columns
from tillroll.operators.skew import aggregate_by_key
from tillroll.sources.csv_files import header_line, record_lines, split_fields
from tillroll.sources.landing import repartition_files
from tillroll.sources.parsed import parse_as_type
from tillroll.sources.workbooks import unpack_sheets
from tillroll.storage.workspace import materialize

_FILE_METADATA_COLUMNS = [
    "file_format",
    "path",
    "feed",
    "arrived_at",
    "size_bytes",
    "digest",
]


def file_intake_audit(csv_files: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Report each file's size, read status, record count and the file it duplicates, if any.

    Among files that have records and share a format, feed and content, the earliest arrival is the
    original. Content is compared by SHA-256 digest to avoid shuffling it for the comparison.
    """
    file_stats = materialize(
        _csv_file_stats(csv_files).unionByName(_workbook_file_stats(workbooks))
    )
    file_stats = file_stats.withColumn(
        "upload", struct("file_format", "feed", "digest")
    )
    originals = aggregate_by_key(
        file_stats.filter(col("records") > 0),
        ["upload"],
        _first_arrival()["path"].alias("original"),
    )
    status = (
        when(col("records").isNull(), "unreadable")
        .when(col("records") == 0, "no_records")
        .otherwise("ok")
    )
    return file_stats.join(originals, "upload", "left").select(
        "file_format",
        "path",
        "feed",
        "size_bytes",
        status.alias("status"),
        "records",
        nullif("original", "path").alias("copy_of"),
    )


def csv_header_drift(csv_files: DataFrame) -> DataFrame:
    """List each feed's distinct headers and count the positions that differ from its first one.

    Any changed position would make a positional load put values in the wrong column.
    """
    files_with_header = csv_files.withColumn("header", header_line(col("content")))
    layouts = (
        files_with_header.filter(col("header") != "")
        .groupBy("feed", "header")
        .agg(
            count("*").alias("files"),
            _first_arrival().alias("first"),
            F.max("arrived_at").alias("last_arrived"),
        )
    )
    baseline = min_by("header", "first").over(Window.partitionBy("feed"))
    column_names = split_fields(col("header"))
    matches_baseline = zip_with(
        column_names, split_fields(col("baseline")), lambda a, b: a.eqNullSafe(b)
    )
    return layouts.withColumn("baseline", baseline).select(
        "feed",
        "header",
        "files",
        col("first.arrived_at").alias("first_arrived"),
        "last_arrived",
        size(column_names).alias("column_count"),
        size(array_remove(matches_baseline, True)).alias("changed_positions"),
    )


def summarize_rejected_values(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Count the values per column that fail to parse and load as null, with an example of each.

    Args:
        raw_df: Records with their `path` and the columns of `schema`, read as strings.
    """
    rejected_exprs = {
        field.name: when(
            parse_as_type(col(field.name), field.dataType).isNull(), col(field.name)
        )
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    unpivoted_df = unpivot_columns(
        raw_df.withColumns(rejected_exprs),
        ["path"],
        list(rejected_exprs),
        "column_name",
        "value",
    )
    example = F.min(struct("path", "value"))
    return (
        unpivoted_df.filter(col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            count("*").alias("rejected_values"),
            example["path"].alias("example_path"),
            example["value"].alias("example_value"),
        )
    )


def _first_arrival() -> Column:
    return F.min(struct("arrived_at", "path"))


def _with_file_metadata(files: DataFrame, file_format: str) -> DataFrame:
    return files.withColumns(
        {
            "file_format": lit(file_format),
            "size_bytes": octet_length("content").cast("bigint"),
            "digest": sha2("content", 256),
        }
    )


def _csv_file_stats(files: DataFrame) -> DataFrame:
    content = col("content")
    record_count = when(
        header_line(content) != "", size(record_lines(content)).cast("bigint")
    )
    return _with_file_metadata(files, "csv").select(
        *_FILE_METADATA_COLUMNS, record_count.alias("records")
    )


def _workbook_file_stats(files: DataFrame) -> DataFrame:
    record_count = when(count("problem") == 0, count("sheet_row"))
    sheet_rows = unpack_sheets(
        _with_file_metadata(repartition_files(files), "xlsx"), names=[]
    )
    return sheet_rows.groupBy(*_FILE_METADATA_COLUMNS).agg(
        record_count.alias("records")
    )
