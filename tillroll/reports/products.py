"""Product sales rankings. Totals are compared in whole cents, with ties broken by lowest ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, when

from tillroll.functions.numbers import round_total, to_cents
from tillroll.operators.cleaning import require_not_null
from tillroll.operators.joins import REGION_YEAR
from tillroll.operators.ranking import top_n_per_group, with_running_total


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by sales for each region and year."""
    totals = _product_totals(lines, *REGION_YEAR).filter(col("lines") > 0)
    ranked = top_n_per_group(totals, REGION_YEAR, _sales_rank_order(), n, "sales_rank")
    return ranked.select(
        *REGION_YEAR, "sales_rank", "product_id", "total_sales", "lines"
    )


def product_abc_classes(
    lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products with positive sales and assign each an ABC class.

    The class depends on the cumulative sales share of higher-ranked products: 'A' if it is below
    `a_share`, 'B' if it is below `b_share`, and 'C' otherwise.
    """
    totals = _product_totals(lines).filter(col("ranked_sales") > 0).drop("lines")
    ranked = with_running_total(totals, _sales_rank_order(), "total_sales")
    preceding_total = col("before")
    grand_total = col("overall")
    abc_class = (
        when(round_total(preceding_total - grand_total * a_share) < 0, "A")
        .when(round_total(preceding_total - grand_total * b_share) < 0, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_sales",
        col("rank").alias("sales_rank"),
        ((preceding_total + col("total_sales")) / grand_total).alias("running_share"),
        abc_class.alias("abc_class"),
    )


def _product_totals(lines: DataFrame, *group_columns: str) -> DataFrame:
    keys = [*group_columns, "product_id"]
    totals = (
        require_not_null(lines, keys)
        .groupBy(*keys)
        .agg(F.sum("sales").alias("total_sales"), count("sales").alias("lines"))
    )
    return totals.withColumn("ranked_sales", to_cents(col("total_sales")))


def _sales_rank_order() -> list[Column]:
    return [desc("ranked_sales"), asc("product_id")]
