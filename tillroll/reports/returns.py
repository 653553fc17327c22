"""Reports on return rates, reasons, timing and approvers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, grouping, when

from tillroll.functions.dates import month_index, month_start, year_of
from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.text import folded_label
from tillroll.operators.cleaning import require_not_null
from tillroll.operators.joins import REGION_YEAR
from tillroll.operators.ranking import most_frequent
from tillroll.operators.skew import aggregate_by_key
from tillroll.plans import notes
from tillroll.plans.purchases import aggregate_purchases
from tillroll.schemas import LINE_KEY


def product_return_rates(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each product's line return rate and most frequent reason among matched returns."""
    lines = require_not_null(lines, ["product_id"])
    line_counts = lines.groupBy(*LINE_KEY).agg(count("*").alias("key_lines"))
    # Produce one row per returned key and reason, plus a subtotal row per key, so a single join
    # provides both the reason counts and the returned line counts.
    return_counts = (
        require_not_null(returns, ["return_reason"])
        .withColumn("reason", folded_label(col("return_reason")))
        .groupingSets([[*LINE_KEY, "reason"], LINE_KEY], *LINE_KEY, "reason")
        .agg(count("*").alias("mentions"), (grouping("reason") == 1).alias("is_key"))
    )
    matched_counts = (
        return_counts.join(line_counts, LINE_KEY)
        .groupBy("product_id", "reason")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum(when(col("is_key"), col("key_lines"))).alias("returned_lines"),
        )
    )
    lines_per_product = lines.groupBy("product_id").agg(count("*").alias("lines"))
    return (
        lines_per_product.unionByName(matched_counts, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("lines"),
            sum_or_zero("returned_lines").alias("returned_lines"),
            (sum_or_zero("returned_lines") / F.sum("lines")).alias("return_rate"),
            most_frequent("reason", "mentions").alias("top_reason"),
        )
    )


def return_reason_breakdown(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate return counts and returned sales by region, year and reason.

    Each matching pair of order line and return counts once.
    """
    reasons = returns.select(
        *LINE_KEY, folded_label(col("return_reason")).alias("reason")
    )
    # Pre-aggregate returns to get the same totals without a many-to-many join fan-out.
    reason_counts = aggregate_by_key(
        reasons, reasons.columns, count("*").alias("mentions")
    )
    totals = (
        lines.join(reason_counts, LINE_KEY)
        .groupBy(*REGION_YEAR, "reason")
        .agg(
            F.sum("mentions").alias("return_count"),
            F.sum(col("sales") * col("mentions")).alias("returned_sales"),
        )
    )
    total_returns = F.sum("return_count").over(Window.partitionBy(*REGION_YEAR))
    return totals.withColumn("share", col("return_count") / total_returns)


def approver_workload(returns: DataFrame) -> DataFrame:
    """Count returns by approver and year received, including those with no matching order."""
    return returns.groupBy(
        notes.extract_approver(col("notes")).alias("approver"),
        year_of(col("received_at")).alias("received_year"),
    ).agg(
        count("*").alias("return_count"),
        count_distinct("order_id").alias("order_count"),
        count_if(col("return_reason").isNull()).alias("without_reason"),
    )


def return_lag_cohorts(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute cumulative return rates by monthly order cohort and months since ordering.

    Comparing a recent cohort's rate with older cohorts shows how complete its totals are.
    """
    first_order_date = F.min("order_date").alias("order_date")
    purchases = aggregate_purchases(
        require_not_null(lines, LINE_KEY), returns, first_order_date
    )
    lag_months = month_index(col("returned_at")) - month_index(col("order_date"))
    counts_by_lag = (
        require_not_null(purchases, ["order_date"])
        .groupBy(
            month_start(col("order_date")).alias("cohort_month"),
            lag_months.alias("lag_months"),
        )
        .agg(
            count_if("returned").alias("returned_purchases"),
            count("*").alias("purchases"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    cohort_purchases = F.sum("purchases").over(cohort_window)
    running_returns = F.sum("returned_purchases").over(
        cohort_window.orderBy("lag_months")
    )
    rates = counts_by_lag.withColumns(
        {
            "cohort_purchases": cohort_purchases,
            "running_rate": running_returns / cohort_purchases,
        }
    )
    return require_not_null(rates, ["lag_months"]).drop("purchases")
