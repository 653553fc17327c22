"""Streaming deduplication with a single shuffle and a few bytes of state per row."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import sha2, struct, unhex


def deduplicate_stream(df: DataFrame, dedup_key: Column) -> DataFrame:
    """Keep one row per `dedup_key`, which must be a non-null string or binary column.

    Only the key's SHA-256 digest is kept in state. Rows are partially deduplicated before the
    shuffle, so that a heavily duplicated key does not cause skew.
    """
    keyed_df = df.select(
        unhex(sha2(dedup_key, 256)).alias("digest"), struct("*").alias("row")
    )
    return (
        deduplicate_locally(keyed_df, "digest")
        .dropDuplicates(["digest"])
        .select("row.*")
    )


def deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose binary `key` already appeared in the task's current or previous Arrow batch.

    This is the only way to deduplicate a stream before a shuffle without keeping full rows in state.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = pa.array([], pa.binary())
        for batch in batches:
            keys = pc.unique(batch[key])
            new_keys = keys.filter(pc.invert(pc.is_in(keys, previous_keys)))
            yield batch.take(pc.index_in(new_keys, batch[key]))
            previous_keys = keys

    return df.mapInArrow(deduplicate_batches, df.schema)
