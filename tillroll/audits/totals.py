"""Audits that reconcile the published totals with the source feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillroll.functions.dates import year_of
from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.joins import REGION_YEAR, with_copies
from tillroll.operators.reshape import union_by_position
from tillroll.plans.deliveries import with_superseded
from tillroll.plans.lines import order_lines, with_known_discount
from tillroll.rules import DEFAULT_RULES, SalesRules
from tillroll.sources.dataset import Feeds


def sales_reconciliation(
    feeds: Feeds,
    returns: DataFrame,
    quotas: DataFrame,
    rules: SalesRules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile each feed's row counts across the steps of the catalog job.

    rows_in - dropped_null_id - dropped_discount + added_by_returns = detail_rows, of which
    rows_without_quota are missing from the totals because their region and year have no quota row.
    """
    input_counts = union_by_position(
        [
            feed.agg(lit(name).alias("feed"), count("*").alias("rows_in"))
            for name, feed in feeds.items()
        ]
    )
    line_counts = (
        with_copies(with_known_discount(order_lines(feeds, rules)), returns)
        .groupBy("feed", *REGION_YEAR, _is_excluded(rules).alias("excluded"))
        .agg(count("*").alias("lines"), F.sum("copies").alias("copies"))
    )
    quota_counts = quotas.groupBy(*REGION_YEAR).agg(count("*").alias("quota_rows"))
    is_excluded = col("excluded")
    lines = col("lines")
    copies = col("copies")
    is_missing_quota = ~is_excluded & col("quota_rows").isNull()
    return (
        line_counts.join(quota_counts, REGION_YEAR, "left")
        .unionByName(input_counts, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            F.sum("rows_in").alias("rows_in"),
            (F.sum("rows_in") - sum_or_zero(lines)).alias("dropped_null_id"),
            sum_or_zero(when(is_excluded, lines)).alias("dropped_discount"),
            sum_or_zero(when(~is_excluded, copies - lines)).alias("added_by_returns"),
            sum_or_zero(when(~is_excluded, copies)).alias("detail_rows"),
            sum_or_zero(when(is_missing_quota, copies)).alias("rows_without_quota"),
        )
    )


def discount_band_impact(
    lines: DataFrame, rules: SalesRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lines, sales and profit in the excluded discount band per region and year."""
    is_excluded = _is_excluded(rules)
    return (
        with_known_discount(lines)
        .groupBy(*REGION_YEAR)
        .agg(
            count("*").alias("lines"),
            count_if(is_excluded).alias("excluded_lines"),
            (count_if(is_excluded) / count("*")).alias("excluded_share"),
            sum_or_zero(when(is_excluded, col("sales"))).alias("excluded_sales"),
            sum_or_zero(when(is_excluded, col("profit"))).alias("excluded_profit"),
        )
    )


def late_arrival_restatement(lines: DataFrame) -> DataFrame:
    """Split each region's yearly sales into those loaded by year end and late arrivals."""
    is_late = year_of(col("loaded_at")) > col("year_of_sale")
    return (
        lines.filter(col("year_of_sale").isNotNull())
        .groupBy(*REGION_YEAR)
        .agg(
            count_if(~is_late).alias("closed_lines"),
            sum_or_zero(when(~is_late, col("sales"))).alias("closed_sales"),
            count_if(is_late).alias("late_lines"),
            sum_or_zero(when(is_late, col("sales"))).alias("late_sales"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def superseded_lines_impact(lines: DataFrame) -> DataFrame:
    """Compute the lines and sales superseded by a later delivery per region and year.

    The batch jobs count both a line and its correction or redelivery; the merged table of current
    orders does not. Lines with a null or empty id are never superseded.
    """
    is_superseded = col("superseded")
    return (
        with_superseded(lines)
        .groupBy(*REGION_YEAR)
        .agg(
            count("*").alias("lines"),
            count_if(is_superseded).alias("superseded_lines"),
            sum_or_zero("sales").alias("delivered_sales"),
            sum_or_zero(when(is_superseded, col("sales"))).alias("superseded_sales"),
        )
    )


def _is_excluded(rules: SalesRules) -> Column:
    return col("discount").between(*rules.excluded_discounts)
