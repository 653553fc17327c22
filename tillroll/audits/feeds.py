"""Data quality audits for the input feeds: missing values, cardinality and name conflicts."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    ShortType,
    StringType,
    StructField,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.text import quoted_col, trim_spaces
from tillroll.operators.cleaning import require_not_null
from tillroll.operators.ranking import most_frequent
from tillroll.operators.reshape import union_by_position

# Types that can be cast to double without losing precision.
_DOUBLE_SAFE_TYPES = (ByteType, ShortType, IntegerType, FloatType, DoubleType)


def feed_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of `tables`: row, null, exact distinct and blank counts, and max length.

    Each table is scanned once. Cells are grouped by value, so partial aggregation combines
    frequent values before the shuffle and the rest are distributed evenly.
    """
    column_metadata, cell_dfs = [], []
    for table_name, table_df in tables.items():
        indexed_fields = list(enumerate(table_df.schema, start=len(column_metadata)))
        column_metadata += [
            (index, table_name, field.name, isinstance(field.dataType, StringType))
            for index, field in indexed_fields
        ]
        cell_dfs.append(
            table_df.select(
                inline(array(*(_to_cell_struct(*column) for column in indexed_fields)))
            )
        )

    count, text = col("count"), col("text")
    is_null = text.isNull() & col("number").isNull()
    profiles = (
        union_by_position(cell_dfs)
        .groupBy("column", "text", "number")
        .count()
        .groupBy("column")
        .agg(
            F.sum(count).alias("total_rows"),
            sum_or_zero(when(is_null, count)).alias("null_values"),
            count_if(~is_null).alias("distinct_values"),
            sum_or_zero(when(trim_spaces(text) == "", count)).alias("blank_values"),
            F.max(length(text)).alias("max_length"),
        )
    )
    metadata_names = ["column", "table_name", "column_name", "is_text"]
    metadata_df = profiles.sparkSession.createDataFrame(
        pa.table(list(zip(*column_metadata)), metadata_names)
    )
    text_metrics = ("blank_values", "max_length")
    return (
        metadata_df.join(profiles, "column", "left")
        .fillna(0, ["total_rows", "null_values", "distinct_values", "blank_values"])
        .withColumns({name: when(col("is_text"), col(name)) for name in text_metrics})
        .drop("column", "is_text")
    )


def product_name_conflicts(lines: DataFrame) -> DataFrame:
    """Return products that have multiple names, along with the most frequent name of each."""
    named_lines = require_not_null(lines, ["product_id", "product_name"])
    products = (
        named_lines.groupBy("product_id", "product_name")
        .count()
        .groupBy("product_id")
        .agg(
            F.count("*").alias("names"),
            F.sum("count").alias("lines"),
            most_frequent("product_name", "count").alias("usual_name"),
            (F.sum("count") - F.max("count")).alias("other_lines"),
        )
    )
    return products.filter(col("names") > 1)


def _to_cell_struct(column: int, field: StructField) -> Column:
    """Encode any value as (column, text, number). Numbers group by value, so -0.0 equals 0.0."""
    value = quoted_col(field.name)
    null_value = lit(None)
    if isinstance(field.dataType, _DOUBLE_SAFE_TYPES):
        text, number = null_value, value
    elif isinstance(field.dataType, DateType):
        text, number = null_value, unix_date(value)
    else:
        text, number = value, null_value
    return struct(
        lit(column).alias("column"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
