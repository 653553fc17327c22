"""Entry points for running models on a data directory. `year` defaults to the last planning year."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import forecast, margin, note_themes, return_reasons, return_risk
from tillroll.plans.sales_data import SalesData
from tillroll.rules import PLANNING_YEARS

LATEST_YEAR = PLANNING_YEARS[-1]


def return_risk_model(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Predict the return probability of each purchase in `year`, training on prior years."""
    data = SalesData(spark, data_dir)
    return return_risk.return_risk_model(data.lines(), data.returns(), year)


def return_reason_model(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Predict reasons from notes for returns from `year` onward and those with no stated reason."""
    return return_reasons.return_reason_model(
        SalesData(spark, data_dir).returns(), year
    )


def regional_sales_forecast(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Forecast monthly sales by region for `year` from prior years, alongside the actuals."""
    return forecast.regional_sales_forecast(SalesData(spark, data_dir).lines(), year)


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each product's margin on discount and compute its break-even discount."""
    return margin.discount_margin_fit(SalesData(spark, data_dir).lines())


def return_note_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring themes from return notes at a finer granularity than the stated reasons."""
    return note_themes.return_note_themes(SalesData(spark, data_dir).returns())
