"""Removing every long string that a corpus holds more than once, by sorting its suffixes.

The suffix array is only needed to the depth of such a string, and only where suffixes tie:

1. Suffixes are dealt into q-gram buckets. Only the buckets' keys travel, and a bucket with a
   single segment of text is done.
2. The segments of the other buckets are cut out, and identical ones are counted.
3. Each bucket is sorted by bucket-pointer refinement, on the bytes themselves. A bucket too large
   for a task is first dealt out again by longer q-grams, and in the end by whole windows.

Hashes only decide where suffixes meet, so the result is exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tillroll.llm.documents import (
    digest,
    materialize_distinct_texts,
    evaluate_once,
    store,
    sanitize_text,
)
from tillroll.llm.shared_keys import Entries, find_entries_with_shared_key
from tillroll.llm.suffix_buckets import find_repeated_ranges, split_into_segments
from tillroll.llm.workers import map_groups, map_partitions, map_slices

# Sorting takes about a hundred bytes of memory for each byte of text.
BUCKET_BYTES = 1 << 19

# Dealing a segment out by whole windows makes it up to their length times as large.
_REBUCKET_BYTES = 1 << 16

_RANGES_SCHEMA = "owner binary, start long, end long"


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """For each row, its UTF-8 bytes without any string of `length` that also starts elsewhere.

    Every occurrence goes, the first too. Occurrences may overlap and lie in one document, but none
    crosses documents. A repeated row counts as another document. A null text counts as empty.

    Returns:
        `doc_id`; `n_bytes`; `spans`, the maximal removed runs as byte offsets `start` and `end`;
        and `kept`, the remaining bytes. A cut may fall inside a character.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = materialize_distinct_texts(docs)
    first_gram, *longer_grams = sorted(
        {max(1, 2 * length // 5), length - length // 16, length}
    )
    segments = store(_segments_in_shared_buckets(texts, length, first_gram))
    ranges = _merge_ranges(
        _find_repeats_in_segments(segments, length, longer_grams, bucket_bytes)
    )
    ordered = sort_array(collect_list(struct("start", "end"))).alias("spans")
    cuts = ranges.groupBy("owner").agg(ordered).withColumnRenamed("owner", "digest")

    content = col("text").cast("binary")
    marked = texts.filter("copies = 1").join(cuts, "digest", "left")
    singles = marked.select(
        col("first_id").cast("long"), content.alias("bytes"), "spans"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_slices(singles, _remove_repeated_spans, schema).union(
        _exact_duplicate_results(docs, texts, length)
    )


def _exact_duplicate_results(
    docs: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """The results for rows whose text has a copy: it goes whole, unless it is too short."""
    size = octet_length("text")
    whole = array(struct(lit(0).alias("start"), size.alias("end")))
    results = texts.filter("copies > 1").select(
        "digest",
        size,
        when(size >= length, whole).otherwise(array()),
        when(size >= length, "").otherwise(col("text")).cast("binary"),
    )
    rows = docs.select("doc_id", digest(sanitize_text()).alias("digest"))
    # Stored without buckets, so that adaptive execution can split the rows of a hot text.
    stored = store(results.toDF("digest", "n_bytes", "spans", "kept"))
    return rows.join(stored, "digest").drop("digest")


def _segments_in_shared_buckets(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Segments as their bucket's `key`, their `bytes`, and their `start` in the text `owner`."""

    def entries(batch: pa.RecordBatch) -> Entries:
        segments = split_into_segments(batch["text"], length, gram)
        return {**segments, "node": batch["node"].to_numpy()[segments["row"]]}

    def cut(text: Column) -> Column:
        return transform(
            "places",
            lambda place: place.withField(
                "bytes", substr(text, place.start + 1, place.size)
            ),
        )

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    columns = {"node": "long", "start": "int", "size": "int"}
    expected = 2 * total_bytes // (length - gram + 2)
    shared = find_entries_with_shared_key(
        texts.select("node", "text"), entries, columns, expected
    )
    places = collect_list(struct("key", "start", "size")).alias("places")
    wanted = (
        shared.groupBy("node").agg(places).join(texts.select("node", "digest"), "node")
    )
    placed = store(wanted.drop("node")).join(texts, "digest")
    segments = inline(evaluate_once(col("text").cast("binary"), cut))
    return placed.select(col("digest").alias("owner"), segments).drop("size")


def _find_repeats_in_segments(
    segments: DataFrame, length: int, longer_grams: list[int], bucket_bytes: int
) -> DataFrame:
    """The ranges of the segments' owners that repeated windows cover."""
    counted = segments.groupBy("key", "bytes").agg(count("*").alias("copies"))
    distinct = store(counted.withColumn("owner", digest(col("bytes"))))
    ranges = distinct.filter("copies > 1").select("owner", lit(0), F.length("bytes"))

    # Only a segment without a copy can still have windows that are not known to repeat.
    buckets = distinct.groupBy("key").agg(
        F.sum(F.length("bytes")).alias("size"), F.min("copies").alias("fewest")
    )
    too_large = (col("size") > bucket_bytes) & lit(bool(longer_grams))
    unsorted = store(
        buckets.filter("fewest = 1").select("key", too_large.alias("too_large"))
    )
    # Stored by itself, the short list of large buckets is known to be short enough to broadcast.
    large = store(unsorted.filter("too_large"))
    small = unsorted.filter("NOT too_large")
    if not large.isEmpty():
        deal = partial(_rebucket_segments, length=length, gram=longer_grams[0])
        pieces = map_partitions(
            distinct.join(large, "key", "left_semi"),
            lambda parts: map(deal, parts),
            "owner binary, key long, start int, bytes binary",
            _REBUCKET_BYTES,
        )
        ranges = ranges.union(
            _find_repeats_in_segments(
                store(pieces), length, longer_grams[1:], bucket_bytes
            )
        )
    sort = partial(_find_repeats_in_buckets, length=length)
    sortable = distinct.join(small, "key", "left_semi").repartition("key")
    ranges = map_groups(sortable, "key", sort, _RANGES_SCHEMA, BUCKET_BYTES).union(
        ranges
    )

    places = segments.select("owner", "start", digest(col("bytes"))).toDF(
        "owner", "at", "id"
    )
    found = places.join(
        store(_merge_ranges(ranges)).withColumnRenamed("owner", "id"), "id"
    )
    return found.select(
        "owner", *((col("at") + col(c)).alias(c) for c in ("start", "end"))
    )


def _rebucket_segments(batch: pa.RecordBatch, length: int, gram: int) -> pa.RecordBatch:
    pieces = split_into_segments(batch["bytes"], length, gram)
    strings = batch["bytes"].to_pylist()
    places = zip(*(pieces[name].tolist() for name in ("row", "start", "size")))
    contents = [strings[row][start : start + size] for row, start, size in places]
    return pa.record_batch(
        {
            "owner": batch["owner"].take(pieces["row"]),
            "key": pieces["key"].view(np.int64),
            "start": pieces["start"],
            "bytes": pa.array(contents, pa.binary()),
        }
    )


def _find_repeats_in_buckets(buckets: pa.RecordBatch, length: int) -> pa.RecordBatch:
    rows, starts, ends = find_repeated_ranges(buckets["bytes"], length)
    return pa.record_batch(
        {"owner": buckets["owner"].take(rows), "start": starts, "end": ends}
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join each owner's ranges where they overlap or touch."""
    in_order = Window.partitionBy("owner").orderBy("start")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opening = when(reach.isNull() | (col("start") > reach), col("start"))
    marked = ranges.withColumn("opening", opening)
    runs = marked.withColumn("start", F.max("opening").over(in_order))
    return runs.groupBy("owner", "start").agg(F.max("end").alias("end"))


def _remove_repeated_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["bytes"].to_pylist()
    spans = batch["spans"].fill_null([])
    return pa.record_batch(
        {
            "doc_id": batch["first_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": spans,
            "kept": pa.array(map(_remove_spans, texts, spans.to_pylist()), pa.binary()),
        }
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
