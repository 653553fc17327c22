"""Helpers for writing job output to tables, optionally with human-readable column names."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.storage.catalog import overwrite_table, scan_table

_TITLE_CASE_OVERRIDES = {"id": "ID", "of": "of", "to": "to"}


def display_name(column: str) -> str:
    """Convert a column name to its display name, e.g. 'year_of_sale' to 'Year of Sale'."""
    return " ".join(
        _TITLE_CASE_OVERRIDES.get(word, word[:1].upper() + word[1:])
        for word in column.split("_")
    )


def publish(
    df: DataFrame,
    table: str,
    table_format: str,
    header_fn: Callable[[str], str] | None = None,
) -> DataFrame:
    """Overwrite `table`, renaming columns with `header_fn`; read it back with original names."""
    output_df = df.toDF(*map(header_fn, df.columns)) if header_fn else df
    overwrite_table(output_df, table, table_format)
    return scan_table(df.sparkSession, table).toDF(*df.columns)
