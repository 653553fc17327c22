"""Sales reports by region, state and period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, grouping, lit, upper, when

from tillroll.functions.dates import month_index, month_start
from tillroll.functions.numbers import ratio_to_positive
from tillroll.functions.text import null_if_empty, trim_spaces
from tillroll.operators.aggregates import grouped_sum
from tillroll.operators.cleaning import map_values
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans.lines import weight_by_copies
from tillroll.plans.totals import (
    AVERAGES,
    SUMS,
    additive_totals,
    final_total_aggregates,
)
from tillroll.rules import PLANNING_YEARS, STATE_CODES


def regional_rollup(published: DataFrame) -> DataFrame:
    """Roll up the published totals to the 'region_year', 'region' and 'all' levels.

    The `level` column distinguishes subtotals from groups whose region or year is null in the data.
    """
    totals = additive_totals(published)
    level = when(grouping("year_of_sale") == 0, "region_year").otherwise("region")
    region_totals = totals.groupingSets([REGION_YEAR, ["region"]], *REGION_YEAR).agg(
        level.alias("level"), *final_total_aggregates()
    )
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = totals.agg(lit("all").alias("level"), *final_total_aggregates())
    return region_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *REGION_YEAR, *SUMS.values(), *AVERAGES.values()
    )


def regional_growth(published: DataFrame) -> DataFrame:
    """Compute year-over-year growth in each region's monthly sales."""
    monthly_sales = (
        published.dropna(subset=["region", "order_date"])
        .groupBy("region", month_start(col("order_date")).alias("month_start"))
        .agg(F.sum(weight_by_copies("sales")).alias("total_sales"))
    )
    region_window = Window.partitionBy("region").orderBy(
        month_index(col("month_start"))
    )
    prior_sales = first("total_sales").over(region_window.rangeBetween(-12, -12))
    return monthly_sales.withColumn("prior_sales", prior_sales).withColumn(
        "growth_factor", ratio_to_positive(col("total_sales"), col("prior_sales"))
    )


def sales_crosstab(
    published: DataFrame, years: Sequence[int] = PLANNING_YEARS
) -> DataFrame:
    """Pivot sales by year to match the quota sheet. Unlisted and null years go in `other_years`."""
    totals = published.groupBy(*REGION_YEAR).agg(
        F.sum(weight_by_copies("sales")).alias("sales")
    )
    sale_year = col("year_of_sale")
    conditions = {f"y{year}": sale_year == year for year in years}
    conditions["other_years"] = sale_year.isNull() | ~sale_year.isin(*years)
    return totals.groupBy("region").agg(
        *(
            F.sum(when(cond, col("sales"))).alias(name)
            for name, cond in conditions.items()
        )
    )


def state_performance(
    lines: DataFrame, state_codes: Mapping[str, str] = STATE_CODES
) -> DataFrame:
    """Compute totals by state and year, with state names trimmed, uppercased and abbreviated."""
    keys = ["state", "year_of_sale"]
    aliases = {
        "lines": "lines",
        **{name: SUMS[name] for name in ("sales", "profit", "quantity")},
    }
    # Pre-aggregate so state names are normalized once per group instead of once per line.
    raw_totals = grouped_sum(lines.withColumn("lines", lit(1)), keys, aliases)
    cleaned = raw_totals.withColumn(
        "state", null_if_empty(upper(trim_spaces(col("state"))))
    )
    mapped = map_values(
        cleaned, "state", {k.upper(): v for k, v in state_codes.items()}
    )
    return grouped_sum(mapped, keys, {name: name for name in aliases.values()})
