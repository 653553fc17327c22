"""Union and unpivot operations for DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.text import quoted
from tillroll.schemas import SchemaError, require_columns


def union_by_name(dfs: Sequence[DataFrame], labels: Sequence[str] = ()) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows.

    Raises SchemaError, identifying the input by its label, if it lacks a column that another has.
    """
    labels = labels or [f"input {number}" for number in range(1, len(dfs) + 1)]
    all_columns = dict.fromkeys(name for df in dfs for name in df.columns)
    for df, label in zip(dfs, labels, strict=True):
        require_columns(df, all_columns, label)
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, using the column names of the first.

    Raises SchemaError if the column counts differ.
    """
    column_counts = [len(df.columns) for df in dfs]
    if len(set(column_counts)) > 1:
        raise SchemaError(f"column counts differ: {column_counts}")
    return reduce(lambda acc, df: acc.union(df), dfs)


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot `columns` into the `name` and `value` columns, keeping `id_columns` on each row.

    Rows with null values are included.
    """
    return df.unpivot(
        list(map(quoted, id_columns)), list(map(quoted, columns)), name, value
    )
