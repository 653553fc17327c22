"""The return status of each ordered product, whether its order or its return arrives first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tillroll.functions.dates import epoch_micros
from tillroll.incremental.keyed_table import KeyedTable
from tillroll.incremental.ledger import Increment, Ledger
from tillroll.operators.cleaning import cast_columns, presence_label, require_not_null
from tillroll.schemas import LINE_KEY


def merge_arrivals(increment: Increment, lines: DataFrame, returns: DataFrame) -> None:
    """Merge new order lines and returns, retaining unmatched returns for late-arriving lines."""
    orders = lines.select(
        *LINE_KEY, lit(True).alias("ordered"), lit(0).alias("return_count")
    )
    # Negate the timestamp so min() picks the latest reason, breaking ties by ascending text.
    reason = struct(
        (-epoch_micros(col("received_at"))).alias("age"),
        col("return_reason").alias("text"),
    )
    return_events = returns.select(
        *LINE_KEY,
        lit(False).alias("ordered"),
        lit(1).alias("return_count"),
        when(col("return_reason").isNotNull(), reason).alias("reason"),
        col("received_at").alias("last_received_at"),
    )
    events = orders.unionByName(return_events, allowMissingColumns=True)
    events = cast_columns(
        require_not_null(events, LINE_KEY), {"return_count": "bigint"}
    )
    RETURN_STATUS.merge(increment, events)


def current_status(ledger: Ledger) -> DataFrame:
    """Get the return count, latest return timestamp and latest reason per ordered product."""
    return _format_status(RETURN_STATUS.read(ledger).filter(col("ordered")))


def waiting_returns(ledger: Ledger) -> DataFrame:
    """Get the status of returned products that have no matching order line yet."""
    return _format_status(RETURN_STATUS.read(ledger).filter(~col("ordered")))


def _format_status(status: DataFrame) -> DataFrame:
    status = status.withColumn("last_reason", col("reason.text"))
    return presence_label(status, "last_reason", "returned").select(
        *LINE_KEY, "return_count", "returned", "last_reason", "last_received_at"
    )


def _summarize(events: DataFrame) -> DataFrame:
    return events.groupBy(*LINE_KEY).agg(
        bool_or("ordered").alias("ordered"),
        F.sum("return_count").alias("return_count"),
        F.min("reason").alias("reason"),
        F.max("last_received_at").alias("last_received_at"),
    )


RETURN_STATUS = KeyedTable("return_status", LINE_KEY, _summarize)
