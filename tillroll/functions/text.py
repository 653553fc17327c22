"""Helpers for splitting and normalizing strings and for formatting column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, lower, nullif, split, trim


def split_field(text: Column, pattern: str, index: int) -> Column:
    """Split `text` on `pattern` and return the field at zero-based `index`, or null if absent."""
    return get(split(text, pattern, index + 2), index)


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving tabs and line breaks."""
    return trim(text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def folded_label(text: Column) -> Column:
    """Trim and lowercase a free-text label, returning null if the result is empty."""
    return null_if_empty(lower(trim_spaces(text)))


def snake_case(name: str) -> str:
    """Convert a display name to a column name, e.g. 'Order ID' to 'order_id'."""
    return name.lower().replace(" ", "_")


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the top-level column with exactly this name, even if it contains dots."""
    return col(quoted(name))
