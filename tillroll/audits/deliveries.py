"""Detect anomalies in daily feed volume, which would silently distort the published totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    get,
    lit,
    sequence,
    sort_array,
    when,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.reshape import union_by_name
from tillroll.sources.dataset import Feeds
from tillroll.storage.workspace import materialize_with_aggregate


def feed_delivery_alerts(
    feeds: Feeds, returns: DataFrame, window_days: int = 28, factor: float = 3
) -> DataFrame:
    """Return the days a feed was 'silent', 'low' or 'high', up to the last arrival of any feed.

    A day is flagged if `arrived_rows` differs by more than `factor` times from a positive
    `usual_rows`, the median over the preceding `window_days`. Days without rows count as 0.
    """
    day = col("arrival_date")
    offset = col("days_later")
    counts = _arrival_dates(feeds, returns).groupBy("feed", "arrival_date").count()
    counts, last_day = materialize_with_aggregate(counts, F.max(day))
    # Explode each count to every day whose window includes it, so gaps need no calendar table.
    exploded = counts.withColumn(
        "days_later", explode(sequence(lit(0), lit(window_days)))
    )
    daily_stats = exploded.groupBy(
        "feed", date_add(day, offset).alias("arrival_date")
    ).agg(
        sum_or_zero(when(offset == 0, col("count"))).alias("arrived_rows"),
        sort_array(collect_list(when(offset > 0, col("count"))), asc=False).alias(
            "before"
        ),
    )
    middle_values = (
        coalesce(get("before", (window_days - i) // 2), lit(0)) for i in (0, 1)
    )
    actual = col("arrived_rows")
    baseline = col("usual_rows")
    alert = (
        when(actual == 0, "silent")
        .when(actual * factor < baseline, "low")
        .when(actual > baseline * factor, "high")
    )
    result = daily_stats.withColumn("usual_rows", sum(middle_values) / 2).drop("before")
    result = result.withColumn("alert", alert)
    return result.filter(
        (day <= lit(last_day)) & (baseline > 0) & col("alert").isNotNull()
    )


def last_arrival_date(feeds: Feeds, returns: DataFrame) -> Column:
    """Return the latest arrival date across the order feeds and returns as a scalar subquery."""
    return _arrival_dates(feeds, returns).agg(F.max("arrival_date")).scalar()


def _arrival_dates(feeds: Feeds, returns: DataFrame) -> DataFrame:
    def select_dates(feed: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        day = col(timestamp_col).cast("date").alias("arrival_date")
        return df.select(lit(feed).alias("feed"), day)

    order_arrivals = [select_dates(feed, df, "loaded_at") for feed, df in feeds.items()]
    return union_by_name(
        [*order_arrivals, select_dates("returns", returns, "received_at")]
    )
