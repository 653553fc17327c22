"""Streaming workbook ingestion, with uploads deduplicated by file content."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.sources.parsed import select_records, select_unreadable_files
from tillroll.sources.workbooks import parse_workbooks
from tillroll.storage.workspace import cache_shared
from tillroll.streaming.distinct import deduplicate_stream
from tillroll.streaming.sinks import StreamTarget, create_batch_appender

log = logging.getLogger(__name__)


def start_workbook_load(
    files_df: DataFrame, schema: StructType, target: StreamTarget, unreadable_table: str
) -> StreamingQuery:
    """Start a query that deduplicates workbooks by file content and appends their records.

    Unreadable workbooks are recorded in `unreadable_table` and do not fail the query.
    """
    spark = files_df.sparkSession
    parsed_df = parse_workbooks(deduplicate_stream(files_df, col("content")), schema)
    append_records = create_batch_appender(spark, target.table, schema)
    append_unreadable = create_batch_appender(
        spark, unreadable_table, select_unreadable_files(parsed_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cache_shared(batch_df):
            append_records(select_records(batch_df).select(schema.names), batch_id)
            unreadable_df = select_unreadable_files(batch_df)
            if unreadable_count := unreadable_df.count():
                append_unreadable(unreadable_df, batch_id)
                log.warning(
                    "%d unreadable workbook(s) are listed in %s",
                    unreadable_count,
                    unreadable_table,
                )

    return target.for_each_batch(parsed_df, "append", write_batch)
