"""Year-ahead forecast of monthly sales by region, used for quota planning.

The forecast is each region's level, extrapolated along a linear trend, multiplied by a seasonal
index shared by all regions. Both are fitted on all prior years using winsorized amounts, because a
single missing decimal point can outweigh a month of sales. The clipped amount is added back as a
uniform uplift.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    log2,
    make_date,
    month,
    percentile,
    signum,
    try_divide,
    when,
)

from tillroll.functions.numbers import ratio_to_positive
from tillroll.operators.joins import REGION_YEAR
from tillroll.rules import SALES_REGIONS
from tillroll.storage.workspace import materialize

_WINSORIZE_QUANTILE = 0.999

# The trend fit weights each year by its line count, decayed by this factor per year of age.
_YEARLY_DECAY = 0.8

# Just under the variance of two equally weighted years. This floor shrinks the slope when it would
# otherwise be determined by a few isolated lines.
_MIN_YEAR_VARIANCE = 0.2


def regional_sales_forecast(
    lines: DataFrame, year: int, regions: Sequence[str] = SALES_REGIONS
) -> DataFrame:
    """Return `actual_sales`, `prior_sales` and `forecast_sales` per region and month of `year`."""
    sale_year = col("year_of_sale")
    sales = col("sales")
    lines_in_scope = lines.filter(col("region").isin(*regions) & (sale_year <= year))
    monthly_sales = materialize(_sales_by_magnitude(lines_in_scope))
    actuals = monthly_sales.groupBy("region", "month").agg(
        F.sum(when(sale_year == year, sales)).alias("actual_sales"),
        F.sum(when(sale_year == year - 1, sales)).alias("prior_sales"),
    )
    history = _with_winsorized_sales(
        monthly_sales.filter((sale_year < year) & sales.isNotNull())
    )
    seasonality = _seasonal_index(history)
    uplift = history.agg(
        ratio_to_positive(F.sum(sales), F.sum("steady_sales"))
    ).scalar()
    forecast = greatest(col("level") * col("index") * uplift, lit(0.0))

    calendar = (
        lines.sparkSession.range(1, 13, numPartitions=1)
        .select(col("id").cast("int").alias("month"))
        .withColumn("region", explode(lit(list(regions))))
    )
    return (
        calendar.join(actuals, ["region", "month"], "left")
        .join(seasonality, "month", "left")
        .join(_forecast_level(year, history, seasonality), "region", "left")
        .select(
            "region",
            make_date(lit(year), "month", lit(1)).alias("month_start"),
            "actual_sales",
            "prior_sales",
            forecast.alias("forecast_sales"),
        )
        .fillna(0.0)
    )


def _sales_by_magnitude(lines: DataFrame) -> DataFrame:
    """Bucket monthly sales by `ceiling`, a line's absolute amount rounded up to a power of two."""
    sales = col("sales")
    ceiling = F.pow(lit(2), ceil(log2(greatest(F.abs(sales), lit(1))))).alias("ceiling")
    return lines.groupBy(*REGION_YEAR, month("order_date").alias("month"), ceiling).agg(
        F.sum(sales).alias("sales"),
        count(sales).alias("lines"),
        F.sum(signum(sales)).alias("signed_lines"),
    )


def _with_winsorized_sales(by_magnitude: DataFrame) -> DataFrame:
    """Aggregate the magnitude buckets into monthly raw `sales` and winsorized `steady_sales`."""
    ceiling = col("ceiling")
    cap = percentile(ceiling, _WINSORIZE_QUANTILE, col("lines"))
    cap = lit(by_magnitude.agg(cap).first()[0])
    winsorized = when(ceiling > cap, col("signed_lines") * cap).otherwise(col("sales"))
    return by_magnitude.groupBy(*REGION_YEAR, "month").agg(
        F.sum("sales").alias("sales"),
        F.sum(winsorized).alias("steady_sales"),
        F.sum("lines").alias("lines"),
    )


def _seasonal_index(history: DataFrame) -> DataFrame:
    """Compute each calendar month's `index`: its sales relative to the same years' monthly mean."""
    monthly_mean = avg("steady_sales").over(Window.partitionBy(*REGION_YEAR))
    return (
        history.withColumn("mean_month", monthly_mean)
        .groupBy("month")
        .agg(
            ratio_to_positive(F.sum("steady_sales"), F.sum("mean_month")).alias("index")
        )
    )


def _forecast_level(year: int, history: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Forecast mean monthly sales per region for `year`. One year of history gives a flat trend."""
    level = ratio_to_positive(F.sum("steady_sales"), F.sum("index")).alias("level")
    by_year = history.join(seasonality, "month").groupBy(*REGION_YEAR)
    levels = by_year.agg(level, F.sum("lines").alias("lines")).filter(
        col("level").isNotNull()
    )
    level = col("level")
    age = (year - col("year_of_sale")).cast("double")
    weight = col("lines") * F.pow(_YEARLY_DECAY, age)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    variance = greatest(
        weighted_mean(age * age) - weighted_mean(age) ** 2, lit(_MIN_YEAR_VARIANCE)
    )
    slope = (
        weighted_mean(age * level) - weighted_mean(age) * weighted_mean(level)
    ) / variance
    return levels.groupBy("region").agg(
        (weighted_mean(level) - slope * weighted_mean(age)).alias("level")
    )
