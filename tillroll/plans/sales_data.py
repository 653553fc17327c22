"""A dataset that provides the base DataFrames for reports and models."""

from pyspark.sql import DataFrame

from tillroll.plans.lines import order_lines, published_lines
from tillroll.plans.quotas import yearly_quotas
from tillroll.rules import DEFAULT_RULES
from tillroll.sources.dataset import Dataset


class SalesData(Dataset):
    """A Dataset that applies the catalog job's default rules on read."""

    def lines(self) -> DataFrame:
        """Return all order lines; see tillroll.plans.lines.order_lines."""
        return order_lines(self.feeds())

    def published(self) -> DataFrame:
        """Return the lines counted in published totals; see tillroll.plans.lines.published_lines."""
        return published_lines(self.lines(), self.returns())

    def quotas(self) -> DataFrame:
        """Unpivot the quota sheet to one row per input row and quota year."""
        return yearly_quotas(self.quota_sheet(), DEFAULT_RULES.quota_years)
