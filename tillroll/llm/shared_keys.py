"""Find the few duplicate keys among the dozens or hundreds generated per document.

One row per entry would be larger than the corpus itself. Entries are shuffled as arrays instead,
one row per input slice and key shard, and only those with a shared key are expanded into rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.llm.arrays import list_array, run_offsets
from tillroll.llm.workers import map_groups, map_slices

ENTRIES_PER_SHARD = 500_000

Entries = dict[str, np.ndarray]


def find_entries_with_shared_key(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    columns: dict[str, str],
    expected_entries: int,
) -> DataFrame:
    """Return the entries whose `key` occurs more than once, along with their `columns`.

    Args:
        df: A materialized table, so that a retried task reads and shards the same slices.
        extract_entries: Builds equal-length arrays from a slice of `df`: `key` (unsigned 64-bit
            hashes), the `columns`, and an optional `shared` mask of entries to always keep.
        columns: The Spark type of each additional column.
        expected_entries: Estimated total entry count, used to choose the number of shards.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = num_partitions * (
        expected_entries // (num_partitions * ENTRIES_PER_SHARD) + 1
    )
    column_types = {"key": "long", **columns}
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in column_types.items()
    )
    sharded = map_slices(
        df,
        lambda batch: _shard_entries(extract_entries(batch), list(columns), shards),
        f"shard long, shared array<boolean>, {array_fields}",
    ).repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
    return map_groups(
        sharded,
        "shard",
        _filter_shared_entries,
        ", ".join(map(" ".join, column_types.items())),
    )


def _shard_entries(entries: Entries, columns: list[str], shards: int) -> pa.RecordBatch:
    """Assign each key's first entry to its hash shard and distribute duplicates round-robin.

    Duplicates are already flagged as shared, so a hot key only needs to reach its own shard once
    per slice. This avoids skew.
    """
    keys = entries["key"]
    order = np.argsort(keys, kind="stable")
    run_bounds = run_offsets(keys[order])
    run_lengths = np.diff(run_bounds)
    is_shared = np.repeat(run_lengths > 1, run_lengths)
    if "shared" in entries:
        is_shared |= entries["shared"][order]
    occurrence_index = np.arange(len(keys)) - np.repeat(run_bounds[:-1], run_lengths)
    shard_ids = (
        (keys[order] % np.uint64(shards)).astype(np.int64) + occurrence_index
    ) % shards

    shard_order = np.argsort(shard_ids * len(keys) + order)
    order, offsets = order[shard_order], run_offsets(shard_ids[shard_order])
    values = {"shared": is_shared[shard_order], "key": keys[order].view(np.int64)}
    values |= {name: entries[name][order] for name in columns}
    list_columns = {
        name: list_array(pa.array(column), offsets) for name, column in values.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[shard_order][offsets[:-1]], **list_columns}
    )


def _filter_shared_entries(shards: pa.RecordBatch) -> pa.RecordBatch:
    entries = pa.record_batch(
        {name: shards[name].flatten() for name in shards.schema.names[1:]}
    )
    keys = entries["key"].to_numpy()
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    is_shared = entries["shared"].to_numpy(zero_copy_only=False, writable=True)
    is_shared[order[np.repeat(run_lengths > 1, run_lengths)]] = True
    return entries.drop_columns("shared").filter(is_shared)
