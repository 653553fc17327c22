"""Row-level cleaning transformations. None requires a shuffle, so all support streaming."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, nvl2
from pyspark.sql.types import DataType

from tillroll.functions.text import quoted_col, quoted, snake_case
from tillroll.schemas import SchemaError


def set_constant(df: DataFrame, column: str, value: object) -> DataFrame:
    """Add or overwrite `column` with a literal value."""
    return df.withColumn(column, lit(value))


def fill_missing(df: DataFrame, column: str, value: object) -> DataFrame:
    """Replace nulls in `column` with `value`."""
    return df.withColumn(column, coalesce(quoted_col(column), lit(value)))


def null_to_zero(df: DataFrame, column: str) -> DataFrame:
    """Replace nulls in a numeric column with 0 so that averages include them."""
    return fill_missing(df, column, 0)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop `columns`, ignoring any that do not exist."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring missing ones. Raises SchemaError on duplicate output names."""
    renamed_df = df.withColumnsRenamed(dict(column_mapping))
    lower_names = [name.lower() for name in renamed_df.columns]
    if duplicates := sorted(
        {name for name in lower_names if lower_names.count(name) > 1}
    ):
        raise SchemaError(f"column names clash after renaming: {', '.join(duplicates)}")
    return renamed_df


def standardize_names(df: DataFrame, known_columns: Iterable[str]) -> DataFrame:
    """Convert display names such as 'Order ID' to snake case if they map to `known_columns`."""
    known_columns = set(known_columns)
    column_mapping = {
        name: snake_case(name) for name in df.columns if name not in known_columns
    }
    column_mapping = {
        old: new for old, new in column_mapping.items() if new in known_columns
    }
    return rename_columns(df, column_mapping) if column_mapping else df


def move_columns_to_front(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Move `columns` to the front, preserving the order of the remaining columns."""
    ordered_columns = dict.fromkeys([*columns, *df.columns])
    return df.select(*map(quoted, ordered_columns))


def cast_columns(
    df: DataFrame, column_types: Mapping[str, DataType | str]
) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: quoted_col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def map_values(df: DataFrame, column: str, replacements: Mapping) -> DataFrame:
    """Replace exact matches in `column`, leaving other values unchanged."""
    if not replacements:
        return df
    return df.replace(dict(replacements), subset=[quoted(column)])


def presence_flag(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add `output_column`, true where `column` is not null. Empty strings count as present."""
    return df.withColumn(output_column, quoted_col(column).isNotNull())


def presence_label(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add `output_column`, set to 'Yes' where `column` is not null and 'No' otherwise."""
    return df.withColumn(output_column, nvl2(quoted_col(column), lit("Yes"), lit("No")))


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Empty strings are not treated as null."""
    for name in columns:
        df = df.filter(quoted_col(name).isNotNull())
    return df


def exclude_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Drop rows where `column` is null or between `low` and `high`, inclusive."""
    return df.filter(~quoted_col(column).between(low, high))
