"""Audits of returns that are dropped or counted more than once in the join with order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, upper, when

from tillroll.functions.dates import days_between
from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.text import trim_spaces
from tillroll.operators.cleaning import require_not_null, set_constant
from tillroll.operators.joins import REGION_YEAR
from tillroll.operators.reshape import union_by_name
from tillroll.operators.skew import aggregate_by_key
from tillroll.schemas import LINE_KEY
from tillroll.storage.workspace import materialize


def orphan_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Find returns that match no order line and label each with the first applicable `cause`.

    'null_key': an id is null. 'id_spelling': the ids differ only in case or surrounding spaces.
    'product_not_in_order': the order exists without that product. Otherwise 'unknown_order'.
    """
    order_id, product_id = map(col, LINE_KEY)
    return_keys = require_not_null(returns, LINE_KEY).select(LINE_KEY).distinct()
    unmatched_keys = materialize(
        return_keys.join(lines.select(LINE_KEY).distinct(), LINE_KEY, "left_anti")
    )
    referenced_orders = aggregate_by_key(
        unmatched_keys.withColumn("named", _normalize_id(order_id)), ["named"]
    )
    candidate_lines = lines.select(LINE_KEY).join(
        referenced_orders, _normalize_id(order_id) == col("named"), "left_semi"
    )
    candidate_keys = materialize(candidate_lines.distinct())
    keys_by_cause = {
        "id_spelling": _filter_matching_keys(
            unmatched_keys,
            candidate_keys,
            _normalize_id(order_id),
            _normalize_id(product_id),
        ),
        "product_not_in_order": _filter_matching_keys(
            unmatched_keys, candidate_keys, order_id
        ),
        "unknown_order": unmatched_keys,
    }
    causes = union_by_name(
        [set_constant(keys, "cause", name) for name, keys in keys_by_cause.items()]
    )
    # The alphabetical order of the causes matches their precedence, so min picks the first.
    primary_causes = aggregate_by_key(causes, LINE_KEY, F.min("cause").alias("cause"))
    cause = when(order_id.isNull() | product_id.isNull(), "null_key").otherwise(
        col("cause")
    )
    classified_returns = returns.join(primary_causes, LINE_KEY, "left").withColumn(
        "cause", cause
    )
    orphans = require_not_null(classified_returns, ["cause"])
    return orphans.select(*LINE_KEY, "return_reason", "received_at", "cause")


def waiting_returns(
    lines: DataFrame, returns: DataFrame, as_of_date: Column
) -> DataFrame:
    """Find returns that arrived before any matching order line, which a merge must defer.

    A return is 'released' when its first line arrives; otherwise it is 'waiting' on `as_of_date`.
    Returns with a null id can never match and are excluded.
    """
    first_arrivals = aggregate_by_key(
        lines, LINE_KEY, F.min("loaded_at").alias("released_at")
    )
    received_at = col("received_at")
    released_at = col("released_at")
    joined_df = require_not_null(returns, LINE_KEY).join(
        first_arrivals, LINE_KEY, "left"
    )
    wait_end_date = coalesce(released_at.cast("date"), as_of_date)
    return joined_df.filter(released_at.isNull() | (released_at > received_at)).select(
        *LINE_KEY,
        "return_reason",
        "received_at",
        "released_at",
        when(released_at.isNull(), "waiting").otherwise("released").alias("status"),
        days_between(received_at.cast("date"), wait_end_date).alias("days_waited"),
    )


def repeated_returns_inflation(published_lines: DataFrame) -> DataFrame:
    """Compute the rows and sales that duplicate returns add to published region-year totals."""
    extra_copies = col("copies") - 1
    return published_lines.groupBy(*REGION_YEAR).agg(
        count("*").alias("lines"),
        count_if(extra_copies > 0).alias("multiplied_lines"),
        F.sum(extra_copies).alias("extra_rows"),
        sum_or_zero("sales").alias("single_sales"),
        sum_or_zero(when(extra_copies > 0, col("sales") * extra_copies)).alias(
            "extra_sales"
        ),
    )


def _normalize_id(identifier: Column) -> Column:
    return upper(trim_spaces(identifier))


def _filter_matching_keys(
    keys: DataFrame, lines: DataFrame, *join_exprs: Column
) -> DataFrame:
    """Return the `keys` that match at least one line on `join_exprs`."""
    join_columns = {f"probe_{index}": expr for index, expr in enumerate(join_exprs)}
    line_keys = aggregate_by_key(lines.withColumns(join_columns), list(join_columns))
    return (
        keys.withColumns(join_columns)
        .join(line_keys, list(join_columns), "left_semi")
        .select(LINE_KEY)
    )
