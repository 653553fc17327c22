"""Run an incremental job on the data that has arrived since its last run.

A streaming checkpoint next to the job's tables tracks the files read from each source table.
Arrival times are only used to split new rows into increments, so late data is never dropped.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillroll.incremental.keyed_table import compact_tables
from tillroll.incremental.ledger import Ledger
from tillroll.storage.workspace import materialize

MAX_WRITES = 48


def process_new_files(
    ledger: Ledger,
    update_fn: Callable[..., None],
    input_streams: Mapping[str, DataFrame],
    increments: int = 3,
    most_writes: int = MAX_WRITES,
) -> None:
    """Apply `update_fn` to the rows of all unprocessed files, oldest first.

    Args:
        input_streams: The streams whose rows are passed to `update_fn`, in argument order, keyed
            by arrival time column name; see tillroll.streaming.sources.StreamingDataset.
        increments: The number of equal time windows to split each micro-batch into. An
            interruption loses at most one window of work.
        most_writes: All tables are compacted once any table has more live writes than this.
    """
    if not all(stream.isStreaming for stream in input_streams.values()):
        raise ValueError(
            "catch_up takes streams, which know the files that they have read"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df, ledger.spark)
        _apply_in_windows(
            ledger, update_fn, materialized_df, f"batch {batch_id} until ", increments
        )
        if any(
            len(ledger.live_writes(table)) > most_writes for table in ledger.table_keys
        ):
            ledger.apply(f"compaction after batch {batch_id}", compact_tables)

    events = _union_input_streams(input_streams)
    writer = events.writeStream.option(
        "checkpointLocation", (ledger.folder / "_progress").location
    )
    query = writer.trigger(availableNow=True).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not ledger.history:
        empty_dfs = (
            ledger.spark.createDataFrame([], stream.schema)
            for stream in input_streams.values()
        )
        ledger.apply("empty tables", update_fn, *empty_dfs)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _union_input_streams(input_streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams into rows with an arrival time (`moment`) and one struct per input.

    Only the struct for the row's own input is non-null.
    """
    events, *other_streams = (
        stream.select(
            coalesce(arrival_column, timestamp_ntz_literal(datetime(1970, 1, 1))).alias(
                "moment"
            ),
            struct("*").alias(arrival_column),
        )
        for arrival_column, stream in input_streams.items()
    )
    for other_stream in other_streams:
        events = events.unionByName(other_stream, allowMissingColumns=True)
    return events


def _apply_in_windows(
    ledger: Ledger,
    update_fn: Callable[..., None],
    events: DataFrame,
    prefix: str,
    increments: int,
) -> None:
    """Split a batch into equal time windows and apply `update_fn` to each in order.

    A replayed batch has the same rows, so it resumes after the last applied window.
    """
    applied_ends = (
        name.removeprefix(prefix) for name in ledger.applied if name.startswith(prefix)
    )
    resume_after = max(map(datetime.fromisoformat, applied_ends), default=None)
    arrival_time = col("moment")
    pending_df = (
        events.filter(arrival_time > timestamp_ntz_literal(resume_after))
        if resume_after
        else events
    )
    min_time, max_time = pending_df.agg(
        F.min(arrival_time), F.max(arrival_time)
    ).first()
    if min_time is None:
        return
    window_ends = {
        min_time + (max_time - min_time) * step // increments
        for step in range(1, increments + 1)
    }
    for window_end in sorted(window_ends):
        window_df, pending_df = pending_df.filter(
            arrival_time <= timestamp_ntz_literal(window_end)
        ), pending_df.filter(arrival_time > timestamp_ntz_literal(window_end))
        input_dfs = (
            window_df.dropna(subset=name).select(f"{name}.*")
            for name in events.columns[1:]
        )
        ledger.apply(prefix + window_end.isoformat(), update_fn, *input_dfs)
