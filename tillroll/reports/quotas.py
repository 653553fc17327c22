"""Reports comparing published sales to quota. Quotas for duplicate regions are summed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, month, sequence, try_divide, when

from tillroll.functions.numbers import round_total
from tillroll.operators.cleaning import null_to_zero, require_not_null
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans.lines import weight_by_copies
from tillroll.rules import CATALOG_QUOTA_YEARS


def quota_attainment(
    published: DataFrame, quotas: DataFrame, years: Sequence[int] = CATALOG_QUOTA_YEARS
) -> DataFrame:
    """Compare each region's yearly sales to its quota, keeping unmatched rows from both sides."""
    sales = (
        require_not_null(published, ["region"])
        .filter(col("year_of_sale").isin(*years))
        .groupBy(*REGION_YEAR)
        .agg(F.sum(weight_by_copies("sales")).alias("total_sales"))
    )
    joined = null_to_zero(
        sales.join(_sum_quotas_by_region_year(quotas), REGION_YEAR, "full"),
        "total_sales",
    )
    variance = col("total_sales") - col("quota")
    status = (
        when(col("quota").isNull(), "no_quota")
        .when(round_total(variance) < 0, "missed")
        .otherwise("met")
    )
    return joined.withColumns(
        {
            "variance": variance,
            "attainment": try_divide("total_sales", "quota"),
            "status": status,
        }
    )


def quota_pacing(published: DataFrame, quotas: DataFrame) -> DataFrame:
    """Compare year-to-date sales to each positive quota by month, including months with no sales."""
    keys = [*REGION_YEAR, "month_of_sale"]
    month_spine = (
        _sum_quotas_by_region_year(quotas)
        .filter(round_total(col("quota")) > 0)
        .withColumn("month_of_sale", explode(sequence(lit(1), lit(12))))
    )
    sales = (
        published.withColumn("month_of_sale", month("order_date"))
        .groupBy(*keys)
        .agg(F.sum(weight_by_copies("sales")).alias("month_sales"))
    )
    ytd_window = Window.partitionBy(*REGION_YEAR).orderBy("month_of_sale")
    running_sales = F.sum("month_sales").over(ytd_window)
    return null_to_zero(month_spine.join(sales, keys, "left"), "month_sales").select(
        *keys,
        "month_sales",
        running_sales.alias("running_sales"),
        "quota",
        (running_sales / col("quota")).alias("quota_share"),
    )


def _sum_quotas_by_region_year(quotas: DataFrame) -> DataFrame:
    valid_quotas = require_not_null(quotas, ["region"])
    return valid_quotas.groupBy(*REGION_YEAR).agg(F.sum("quota").alias("quota"))
