"""Yearly regional totals published by the catalog and file jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tillroll.operators.aggregates import grouped_totals
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans.lines import weight_by_copies

SUMS = {"profit": "total_profit", "sales": "total_sales", "quantity": "total_quantity"}
AVERAGES = {"discount": "average_discount"}

# Partial aggregates hold only sums and a row count, so they can be re-aggregated.
MEASURES = [*SUMS, *AVERAGES]
ADDITIVE_COLUMNS = [*MEASURES, "rows"]


def regional_totals(detail: DataFrame) -> DataFrame:
    """Sum profit, sales and quantity, and average the discount, by region and year of sale."""
    return grouped_totals(detail, REGION_YEAR, SUMS, AVERAGES)


def additive_totals(published: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Compute ADDITIVE_COLUMNS by region and year, weighting each line by `copies`.

    For pre-aggregated input, `rows` is the number of lines each input row represents.
    """
    return published.groupBy(*REGION_YEAR).agg(
        *(F.sum(weight_by_copies(measure)).alias(measure) for measure in MEASURES),
        F.sum(col("copies") * rows).alias("rows"),
    )


def final_total_aggregates() -> list[Column]:
    """Return aggregate expressions that merge additive totals into regional_totals columns."""
    rows = F.sum("rows")
    return [
        *(F.sum(measure).alias(name) for measure, name in SUMS.items()),
        *(
            try_divide(F.sum(measure), rows).alias(name)
            for measure, name in AVERAGES.items()
        ),
    ]
