"""Utilities for running NumPy and Arrow kernels on executors in size-bounded batches."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import tillroll
from tillroll.storage.workspace import get_shared_directory

# A kernel's intermediate arrays can be up to 50x the size of its input text.
SLICE_BYTES = 2 << 20

Kernel = Callable[[pa.RecordBatch], pa.RecordBatch]
Resource = TypeVar("Resource")

_ROW_OVERHEAD_BYTES = 32

_ship_lock = threading.Lock()
_shipped_to = weakref.WeakSet()
_resource_cache: dict[str, Any] = {}


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(tillroll.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = (
            get_shared_directory(spark).new_temporary_child("code")
            / "tillroll-modules.zip"
        )
        zip_path.create(buffer.getvalue())
        sc.addPyFile(zip_path.location)
        _shipped_to.add(sc)


def cache_per_worker(factory: Callable[[], Resource]) -> Callable[[], Resource]:
    """Return a getter that lazily builds an expensive resource and caches it across tasks.

    Each Python worker caches one resource at a time, so memory use does not accumulate across
    operators.
    """
    cache_key = uuid.uuid4().hex
    return lambda: _get_or_create_resource(cache_key, factory)


def make_text_udf(
    spark: SparkSession, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a kernel that returns one value per input string."""
    ship_package(spark)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in arrays)
        return (kernel(batch["text"]) for batch in slices(batches))

    return arrow_udf(apply, return_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of size-bounded record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: func(slices(batches, slice_bytes)), schema)


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `kernel` to each size-bounded slice of `df`."""
    return map_partitions(df, lambda batches: map(kernel, batches), schema, slice_bytes)


def map_groups(
    partitioned_df: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_slices`, but slices are sorted by the integer `key` and never split a group.

    Small groups are batched into one kernel call. The caller must partition the input by `key`
    and ensure that each group fits in memory.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(kernel, _align_batches_to_groups(batches, key))

    return map_partitions(
        partitioned_df.sortWithinPartitions(key), apply, schema, slice_bytes
    )


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that exceed `slice_bytes` by at most one row."""
    for batch in batches:
        if batch.num_rows:
            row_bytes = sum(map(_value_bytes, batch.columns)) + _ROW_OVERHEAD_BYTES
            byte_offsets = np.cumsum(row_bytes) - row_bytes
            starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
            for start, end in pairwise([*starts.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def _value_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64) * 8
    return np.full(len(column), 8)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if keys[-1] != current_key and (buffered or last_group_start):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
        current_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _get_or_create_resource(
    cache_key: str, factory: Callable[[], Resource]
) -> Resource:
    if cache_key not in _resource_cache:
        _resource_cache.clear()
        _resource_cache[cache_key] = factory()
    return _resource_cache[cache_key]
