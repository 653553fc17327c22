"""Shipping time and backlog reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans.lines import days_to_ship
from tillroll.rules import PLANNING_YEARS
from tillroll.schemas import FEEDS

FIRST_REPORT_DAY = date(PLANNING_YEARS[0], 1, 1)
LAST_REPORT_DAY = date(PLANNING_YEARS[-1], 12, 31)


def shipping_times(lines: DataFrame) -> DataFrame:
    """Summarize days to ship by region and year, counting null and negative durations separately.

    Percentiles are exact and are computed from a histogram of whole days to avoid sorting lines.
    """
    days, count = col("days"), col("count")
    histogram = lines.groupBy(*REGION_YEAR, days_to_ship().alias("days")).count()
    n_valid = when(days >= 0, count)
    window = Window.partitionBy(*REGION_YEAR)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(n_valid).over(window.orderBy(days)),
            "in_all": F.sum(n_valid).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_all") * percent, days))

    return cumulative.groupBy(*REGION_YEAR).agg(
        sum_or_zero(when(days.isNull(), count)).alias("undated_lines"),
        sum_or_zero(when(days < 0, count)).alias("negative_lines"),
        sum_or_zero(n_valid).alias("timed_lines"),
        (F.sum(n_valid * days) / F.sum(n_valid)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        percentile(100).alias("max_days"),
    )


def shipping_backlog(
    lines: DataFrame,
    start_date: date = FIRST_REPORT_DAY,
    end_date: date = LAST_REPORT_DAY,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Count lines ordered, shipped and open at end of day for each feed and date in the period.

    Lines with no order date or a ship date before the order date are ignored; lines with no ship
    date stay open. Each line produces two events regardless of how long it is open, and the
    backlog is their running sum.
    """
    order_date = col("order_date")
    ship_date = col("ship_date")
    events = lines.filter(coalesce(ship_date, order_date) >= order_date).unpivot(
        "feed", ["order_date", "ship_date"], "event", "day"
    )
    is_order = col("event") == "order_date"
    in_period = col("day") >= start_date
    # Clamp earlier events to the start date so they count toward the opening backlog.
    daily_counts = (
        events.filter(col("day") <= end_date)
        .groupBy("feed", greatest("day", lit(start_date)).alias("report_date"))
        .agg(
            count_if(in_period & is_order).alias("ordered_lines"),
            count_if(in_period & ~is_order).alias("shipped_lines"),
            F.sum(when(is_order, 1).otherwise(-1)).alias("change"),
        )
    )
    date_spine = (
        lines.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(feeds))).alias("feed"))
        .withColumn("report_date", explode(sequence(lit(start_date), lit(end_date))))
    )
    running_window = Window.partitionBy("feed").orderBy("report_date")
    return (
        date_spine.join(daily_counts, ["feed", "report_date"], "left")
        .fillna(0)
        .withColumn("open_lines", F.sum("change").over(running_window))
        .drop("change")
    )
