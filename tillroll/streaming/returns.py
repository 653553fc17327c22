"""Streaming join of returns and order lines, regardless of which side arrives first.

The query is stateless and has no watermark. Each micro-batch is written to a table partitioned by
arrival period, then joined with the stored rows in the same and adjacent periods. Files can
therefore arrive out of order, and adaptive query execution handles skewed join keys in any batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import epoch_micros
from tillroll.operators.cleaning import require_not_null, set_constant
from tillroll.plans.lines import combine_feeds
from tillroll.schemas import LINE_KEY
from tillroll.sources.dataset import Feeds
from tillroll.storage.catalog import scan_table
from tillroll.streaming.sinks import BATCH_COLUMN, StreamTarget, create_batch_appender

MATCH_WINDOW = timedelta(days=90)

_COLUMNS_BY_SIDE = {
    "line": ["region", "sales", "loaded_at"],
    "return": ["return_reason", "received_at"],
}


def start_returns_match(
    feeds: Feeds,
    returns_df: DataFrame,
    target: StreamTarget,
    window: timedelta = MATCH_WINDOW,
) -> StreamingQuery:
    """Start a query that appends matching order lines and returns arriving at most `window` apart.

    Input rows are stored in `<table>_arrivals`, partitioned into periods of length `window` (at
    least one day). Drop a period's partitions once no more data can arrive for that period or the
    adjacent ones.
    """
    spark = returns_df.sparkSession
    arrivals_table = f"{target.table}_arrivals"
    lines_df, returns_df = (
        set_constant(df.select(*LINE_KEY, *columns), "side", side)
        for df, (side, columns) in zip(
            (combine_feeds(feeds), returns_df), _COLUMNS_BY_SIDE.items()
        )
    )
    events_df = require_not_null(
        lines_df.unionByName(returns_df, allowMissingColumns=True), LINE_KEY
    )
    append_matches = create_batch_appender(
        spark, target.table, events_df.drop("side").schema
    )

    arrival_micros = epoch_micros(coalesce("loaded_at", "received_at")).cast(
        "decimal(20)"
    )
    period = floor(
        arrival_micros / (max(window, timedelta(days=1)) // timedelta(microseconds=1))
    )
    events_df = events_df.withColumn("period", period.cast("int")).filter(
        col("period").isNotNull()
    )
    append_arrivals = create_batch_appender(
        spark, arrivals_table, events_df.schema, ["side", "period"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_arrivals(batch_df, batch_id)
        spark.catalog.refreshTable(arrivals_table)
        append_matches(
            find_new_matches(scan_table(spark, arrivals_table), batch_id, window),
            batch_id,
        )

    return target.for_each_batch(events_df, "append", process_batch)


def find_new_matches(
    arrivals_df: DataFrame, batch_id: int, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Return the line/return matches in `arrivals_df` that first become available in `batch_id`."""
    batch_col = col(BATCH_COLUMN)
    batch_df = arrivals_df.filter(batch_col == batch_id)
    side_periods = batch_df.select("side", "period").distinct().collect()

    def get_join_candidates(side: str) -> DataFrame:
        periods = {
            period + offset
            for row_side, period in side_periods
            if row_side == side
            for offset in (-1, 0, 1)
        }
        return arrivals_df.filter(col("period").isin(sorted(periods)))

    def join_lines_to_returns(*source_dfs: DataFrame) -> DataFrame:
        lines_df, returns_df = (
            df.filter(col("side") == side).select(*LINE_KEY, *columns)
            for df, (side, columns) in zip(source_dfs, _COLUMNS_BY_SIDE.items())
        )
        return lines_df.join(returns_df, LINE_KEY)

    new_line_matches_df = join_lines_to_returns(
        batch_df, get_join_candidates("line").filter(batch_col <= batch_id)
    )
    prior_line_matches_df = join_lines_to_returns(
        get_join_candidates("return").filter(batch_col < batch_id), batch_df
    )
    within_window = F.abs(col("received_at") - col("loaded_at")) <= lit(window)
    return new_line_matches_df.union(prior_line_matches_df).filter(within_window)
