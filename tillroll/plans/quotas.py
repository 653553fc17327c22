"""Unpivot the manually maintained quota sheet from one column per year to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillroll.operators.cleaning import cast_columns, rename_columns
from tillroll.operators.reshape import unpivot_columns
from tillroll.rules import WORKBOOK_QUOTA_YEARS
from tillroll.schemas import require_columns
from tillroll.sources.landing import Landing
from tillroll.sources.workbooks import scan_excel


def yearly_quotas(sheet: DataFrame, years: Sequence[int]) -> DataFrame:
    """Unpivot the sheet to one (region, year_of_sale, quota) row per input row and year.

    Year columns may be named `2015` or `y2015`. Null quotas and duplicate regions are preserved.
    """
    quotas = _unpivot_quotas(sheet, years)
    return quotas.select(
        "region", col("quota_year").cast("int").alias("year_of_sale"), "quota"
    )


def workbook_quotas(
    spark: SparkSession,
    source: Landing | str,
    years: Sequence[int] = WORKBOOK_QUOTA_YEARS,
) -> DataFrame:
    """Read the quota workbooks and unpivot them to region, quota_year (string) and quota."""
    year_fields = [StructField(str(year), DoubleType()) for year in years]
    schema = StructType([StructField("region", StringType()), *year_fields])
    return _unpivot_quotas(scan_excel(spark, source, schema), years)


def _unpivot_quotas(sheet: DataFrame, years: Sequence[int]) -> DataFrame:
    year_columns = [str(year) for year in years]
    sheet = rename_columns(sheet, {f"y{column}": column for column in year_columns})
    require_columns(sheet, ["region", *year_columns], "the quota sheet")
    sheet = cast_columns(sheet, dict.fromkeys(year_columns, "double"))
    return unpivot_columns(sheet, ["region"], year_columns, "quota_year", "quota")
