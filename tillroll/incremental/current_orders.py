"""Upsert order lines so that corrections and redeliveries supersede earlier versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from tillroll.incremental.keyed_table import KeyedTable
from tillroll.incremental.ledger import Increment, Ledger
from tillroll.operators.key_filter import KeyFilter
from tillroll.plans.deliveries import DELIVERY_KEY, has_both_ids, with_superseded
from tillroll.schemas import LOADED_ORDER_LINE
from tillroll.storage.workspace import materialize_with_aggregate

QUARANTINE_TABLE = "order_lines_quarantine"


def merge_delivery(increment: Increment, lines: DataFrame) -> None:
    """Upsert delivered order lines, quarantining those with a null or empty ID."""
    lines = lines.select("feed", *LOADED_ORDER_LINE.names)
    increment.append(QUARANTINE_TABLE, lines.filter(~has_both_ids()))
    ORDER_LINES.merge(increment, lines.filter(has_both_ids()))


def current_lines(ledger: Ledger) -> DataFrame:
    """Return the distinct lines from the latest delivery for each feed, order and product."""
    return ORDER_LINES.read(ledger)


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest distinct lines per key, skipping deduplication for keys that occur once."""
    key_hash = xxhash64(*DELIVERY_KEY)
    counts = lines.groupBy(key_hash.alias("hash")).count()
    dup_hashes, num_hashes = materialize_with_aggregate(
        counts.filter(col("count") > 1).select("hash"), count("*")
    )
    duplicates, unique = KeyFilter.of(dup_hashes, col("hash"), num_hashes).split(
        lines, key_hash
    )
    latest = with_superseded(duplicates).filter(~col("superseded")).drop("superseded")
    return latest.distinct().unionByName(unique)


ORDER_LINES = KeyedTable("order_lines", DELIVERY_KEY, _get_latest_lines)
