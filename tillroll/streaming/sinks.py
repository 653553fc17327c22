"""Idempotent streaming table sinks: replaying a micro-batch after a restart adds no duplicates."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.partitioning import get_state_partition_count
from tillroll.session import default_settings
from tillroll.storage.catalog import ensure_table, overwrite_partition, scan_table

BATCH_COLUMN = "batch_id"

# State grows with the data, so keep it on disk in RocksDB rather than on the executor heap. No job
# here emits rows on state expiry, so no-data micro-batches are unnecessary.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition retains its write buffer between batches, and an executor may host many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Serialize query startup so that one thread cannot restore the session config while another copies it.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamTarget:
    """Sink and trigger configuration for a streaming query.

    Attributes:
        table: The catalog table, created if it does not exist.
        checkpoint: A shared directory for the query's offsets and state. Keep it with the table.
        interval: The trigger interval, such as '5 minutes'. If None, the query processes all
            available data and stops.
        expected_rows: The estimated number of rows in state, used to choose the state partition
            count. The checkpoint fixes that count on the first run.
    """

    table: str
    checkpoint: str
    interval: str | None = None
    expected_rows: int = 0

    def append(self, df: DataFrame) -> StreamingQuery:
        """Start appending `df` through Spark's file sink, which logs committed batches."""
        ensure_table(df.sparkSession, self.table, df.schema)
        with _STREAM_START_LOCK, _apply_stream_defaults(
            df.sparkSession, self.expected_rows
        ):
            return self._writer(df).format("parquet").toTable(self.table)

    def for_each_batch(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start passing each micro-batch and its ID to `write_batch`, which must be idempotent."""
        with _STREAM_START_LOCK, _apply_stream_defaults(
            df.sparkSession, self.expected_rows
        ):
            return (
                self._writer(df)
                .outputMode(output_mode)
                .foreachBatch(write_batch)
                .start()
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh the target table and return the rows written so far."""
        spark.catalog.refreshTable(self.table)
        return scan_table(spark, self.table).drop(BATCH_COLUMN)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def create_batch_appender(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> Callable[[DataFrame, int], None]:
    """Create `table` if it does not exist, and return a function that appends a micro-batch to it.

    The table is partitioned by batch ID, then by `partition_by`. A replayed batch overwrites its
    own partition.
    """
    table_schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
    ensure_table(spark, table, table_schema, partition_by=[BATCH_COLUMN, *partition_by])
    return lambda batch_df, batch_id: overwrite_partition(
        batch_df, table, BATCH_COLUMN, batch_id
    )


@contextmanager
def _apply_stream_defaults(spark: SparkSession, expected_rows: int) -> Iterator[None]:
    """Temporarily set missing configs and the state partition count for a query to copy at startup."""
    key = "spark.sql.shuffle.partitions"
    num_partitions = get_state_partition_count(spark, expected_rows)
    with default_settings(spark, _STREAM_DEFAULTS | {key: str(num_partitions)}):
        previous_value = spark.conf.get(key)
        spark.conf.set(key, num_partitions)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)
