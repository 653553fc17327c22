"""Incrementally maintain the catalog job's regional totals from new order lines and returns.

Each line is weighted by its key's return count, with a minimum of 1. New lines contribute their
amounts times the current weight. When new returns increase a weight, existing lines contribute
their amounts times the increase. Weights never decrease, so the totals need no retractions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from tillroll.incremental.changed_keys import ChangedKeys
from tillroll.incremental.ledger import Increment, Ledger
from tillroll.operators.aggregates import grouped_sum
from tillroll.operators.cleaning import require_not_null, set_constant
from tillroll.operators.joins import REGION_YEAR
from tillroll.plans.lines import filter_publishable
from tillroll.plans.totals import (
    ADDITIVE_COLUMNS,
    additive_totals,
    final_total_aggregates,
)
from tillroll.rules import DEFAULT_RULES, SalesRules
from tillroll.schemas import LINE_KEY
from tillroll.storage.workspace import materialize

TOTALS_TABLE = "regional_totals"
LINE_SUMS_TABLE = "line_sums"
RETURN_COUNTS_TABLE = "return_counts"

_ADDITIVE_COLUMN_MAP = {name: name for name in ADDITIVE_COLUMNS}


def add_arrivals(
    increment: Increment,
    lines: DataFrame,
    returns: DataFrame,
    rules: SalesRules = DEFAULT_RULES,
) -> None:
    """Update the stored totals with the deltas from new order lines and returns.

    Historical returns are looked up for the incoming keys. Historical lines are looked up only
    for the few keys whose weight increases.
    """
    ledger = increment.ledger
    valid_lines = set_constant(filter_publishable(lines, rules), "rows", 1)
    new_sums = grouped_sum(valid_lines, [*LINE_KEY, *REGION_YEAR], _ADDITIVE_COLUMN_MAP)
    new_sums = increment.append(LINE_SUMS_TABLE, new_sums, LINE_KEY)
    new_counts = require_not_null(returns, LINE_KEY).groupBy(*LINE_KEY).count()
    new_counts = increment.append(RETURN_COUNTS_TABLE, new_counts, LINE_KEY)

    changed = ChangedKeys.of(
        ledger, new_sums.select(LINE_KEY).union(new_counts.select(LINE_KEY))
    )
    old_counts = changed.rows_in(RETURN_COUNTS_TABLE, like=new_counts)
    counts = old_counts.withColumn("before", col("count"))
    counts = counts.unionByName(new_counts, allowMissingColumns=True).groupBy(*LINE_KEY)
    weight_delta = F.sum("count") - greatest(F.sum("before"), lit(1))
    weights = counts.agg(F.sum("count").alias("weight"), weight_delta.alias("rise"))
    multi_returns = materialize(weights.filter(col("weight") > 1))

    increased = multi_returns.filter(col("rise") > 0)
    old_sums = ChangedKeys.of(ledger, increased.select(LINE_KEY)).rows_in(
        LINE_SUMS_TABLE, new_sums
    )
    weighted_sums = (
        new_sums.join(multi_returns, LINE_KEY, "left")
        .withColumn("copies", coalesce("weight", lit(1)))
        .unionByName(
            old_sums.join(increased, LINE_KEY).withColumn("copies", col("rise"))
        )
    )
    deltas = additive_totals(weighted_sums, rows=col("rows"))
    totals = ledger.read(TOTALS_TABLE, like=deltas).unionByName(deltas)
    increment.replace(
        TOTALS_TABLE, grouped_sum(totals, REGION_YEAR, _ADDITIVE_COLUMN_MAP)
    )


def current_totals(ledger: Ledger) -> DataFrame:
    """Return totals per region and year, equivalent to a full recompute over all ingested data."""
    return (
        ledger.read(TOTALS_TABLE).groupBy(*REGION_YEAR).agg(*final_total_aggregates())
    )
