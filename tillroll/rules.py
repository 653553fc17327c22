"""Business rules for the published tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

CENTRAL_REGION = "Central"
SALES_REGIONS = (CENTRAL_REGION, "West", "East", "South")

# State postal abbreviations used by the catalog job.
CATALOG_STATE_CODES = {"California": "CA", "New York": "NY"}

# State postal abbreviations used by the file job and the state report.
STATE_CODES = {
    "California": "CA",
    "New York": "NY",
    "Texas": "TX",
    "Florida": "FL",
    "Illinois": "IL",
    "Pennsylvania": "PA",
    "Ohio": "OH",
    "Georgia": "GA",
    "North Carolina": "NC",
}

# All years in the quota sheet, and the subset that each job reads.
PLANNING_YEARS = (2014, 2015, 2016, 2017, 2018)
CATALOG_QUOTA_YEARS = (2015, 2016, 2017, 2018)
WORKBOOK_QUOTA_YEARS = (2014, 2015, 2016, 2017)


@dataclass(frozen=True)
class SalesRules:
    """Configurable rules for the catalog job and any output that must reconcile with it.

    Attributes:
        state_codes: Exact-match replacements for state names in the Central feed.
        excluded_discounts: Inclusive discount range, in percent, whose lines are not published.
        quota_years: Years whose totals are compared with a quota.
    """

    state_codes: Mapping[str, str] = field(default_factory=CATALOG_STATE_CODES.copy)
    excluded_discounts: tuple[float, float] = (17, 18)
    quota_years: tuple[int, ...] = CATALOG_QUOTA_YEARS


DEFAULT_RULES = SalesRules()
