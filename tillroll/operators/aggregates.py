"""Grouped aggregations. Spark partially aggregates before the shuffle, so skewed keys are safe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tillroll.functions.text import quoted


def grouped_totals(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    averages: Mapping[str, str],
) -> DataFrame:
    """Compute sums and unweighted averages per group in a single pass.

    `sums` and `averages` map input column names to output names. Null values are ignored, a group
    with only null values yields null, and null keys form their own groups.
    """
    return df.groupBy(*map(quoted, keys)).agg(
        *(F.sum(quoted(source)).alias(output) for source, output in sums.items()),
        *(avg(quoted(source)).alias(output) for source, output in averages.items()),
    )


def grouped_sum(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Sum `measures` per group. See `grouped_totals`."""
    return grouped_totals(df, keys, sums=measures, averages={})


def grouped_avg(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Average `measures` per group. See `grouped_totals`."""
    return grouped_totals(df, keys, sums={}, averages=measures)
