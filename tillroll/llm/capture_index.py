"""A two-level, ZipNum CDX-style index of archived captures.

Captures are sorted by URL key, one per line, and stored in compressed blocks. A sparse block index
records the first and last key of each block. A lookup binary-searches the block index, reads the
candidate blocks by byte range, and binary-searches their lines. Hosts are reversed in keys, so the
lines for a URL, path, host or entire domain share a prefix and are contiguous.

Captures are range-partitioned into one shard per shuffle partition. Each shard is a single file
that ends with its block index, so tasks can build and search shards independently. A hot key can
span multiple shards.
"""

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.member_files import MemberWriter, open_file, read_member
from tillroll.llm.workers import map_partitions

LINES_PER_BLOCK = 1_000
SCOPES = ("url", "prefix", "host", "domain")

CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

# Keys in the block index are truncated to this length, bounding its size regardless of URL length.
_BOUND_LENGTH = 200

_ROWS_PER_BATCH = 5_000

_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
)
_HOST_PATTERN = re.compile(r"(?:www\d*\.)?(.*?)\.?(?::(?:80|443)|(:\d+))?")


class _IndexRange(NamedTuple):
    """Key bounds of a block or shard, and the byte range of the block or the shard's index."""

    first: str
    last: str
    offset: int
    length: int
    file: str = ""


_RANGE_SCHEMA = pa.schema(
    zip(_IndexRange._fields, ["string", "string", "int64", "int64", "string"])
)
_REQUEST_SCHEMA = pa.schema({"shard": pa.int32(), "prefix": pa.string()})


def target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in `url`.

    Returns `about:blank` if `url` is null or empty.
    """
    return quote(url or "about:blank", safe=punctuation)


def url_key(url: str | None) -> str:
    """A URL's sort key: `http://www.Example.com/a?y=1&x=2#top` has `com,example)/a?x=2&y=1`."""
    authority, path, query = _URL_PATTERN.match(target_uri(url).lower()).groups("")
    host, port = _HOST_PATTERN.fullmatch(authority).groups("")
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){path or '/'}{sorted_query}"


def line_prefixes(url: str | None, scope: str) -> list[str]:
    """Return the prefixes of the index lines within `scope` of `url`. See `find_captures`."""
    key = url_key(url)
    host_key = key.partition(")")[0]
    if scope == "domain":
        return [host_key.partition(":")[0] + delimiter for delimiter in "),:"]
    return [{"url": f"{key} ", "prefix": key, "host": f"{host_key})"}[scope]]


def write_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of a materialized captures table to a new folder.

    The index is committed once its shard manifest has been written.
    """

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = batches_to_rows(batches)
        writer = None
        block_index = []
        while block := list(islice(rows, lines_per_block)):
            writer = writer or MemberWriter(f"{folder}/blocks")
            lines = "".join(" ".join(map(str, capture)) + "\n" for capture in block)
            first_key, last_key = (
                f"{key} "[:_BOUND_LENGTH] for key, *_ in (block[0], block[-1])
            )
            block_index.append((first_key, last_key, *writer.add(lines.encode())))
        if writer:
            byte_range = writer.add(json.dumps(block_index).encode())
            shard = _IndexRange(
                block_index[0][0],
                block_index[-1][1],
                *byte_range,
                writer.publish(".cdx.gz"),
            )
            yield from rows_to_batches([shard], _RANGE_SCHEMA)

    sort_cols = CAPTURE_SCHEMA.names
    sorted_captures = (
        captures.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    shards = map_partitions(
        sorted_captures, write_shard, from_arrow_schema(_RANGE_SCHEMA)
    )
    shards.write.parquet(f"{folder}/shards")


def find_captures(
    spark: SparkSession, folder: str, urls: DataFrame, scope: str = "url"
) -> DataFrame:
    """Return each capture within `scope` of any `url` in `urls` exactly once.

    Args:
        scope: `url` for an exact key match, `prefix` for a key prefix match, `host` for the same
            host and port, or `domain` for the host and its subdomains on any port.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")
    manifest = (
        spark.read.schema(from_arrow_schema(_RANGE_SCHEMA))
        .parquet(f"{folder}/shards")
        .collect()
    )
    shards = spark.sparkContext.broadcast(
        sorted(_IndexRange(*shard) for shard in manifest)
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = (
            prefix
            for (url,) in batches_to_rows(batches)
            for prefix in line_prefixes(url, scope)
        )
        requests = (
            (shard_id, prefix)
            for prefix in prefixes
            for shard_id in _find_candidate_ranges(shards.value, prefix)
        )
        return rows_to_batches(requests, _REQUEST_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, requests in groupby(batches_to_rows(batches), itemgetter(0)):
            prefixes = _drop_redundant_prefixes(prefix for _, prefix in requests)
            yield from rows_to_batches(
                _search_shard(folder, shards.value[shard_id], prefixes), CAPTURE_SCHEMA
            )

    requests = map_partitions(
        urls.select("url"), route_to_shards, from_arrow_schema(_REQUEST_SCHEMA)
    ).distinct()
    requests_by_shard = requests.repartitionById(max(len(manifest), 1), "shard")
    sorted_requests = requests_by_shard.sortWithinPartitions("shard", "prefix")
    return map_partitions(
        sorted_requests, search_partition, from_arrow_schema(CAPTURE_SCHEMA)
    )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to Arrow record batches with the given schema."""
    rows = iter(rows)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)


def _drop_redundant_prefixes(prefixes: Iterable[str]) -> Iterator[str]:
    """Drop prefixes covered by an earlier one, so no line matches twice. Input must be sorted."""
    previous = None
    for prefix in prefixes:
        if previous is None or not prefix.startswith(previous):
            previous = prefix
            yield prefix


def _find_candidate_ranges(ranges: list[_IndexRange], prefix: str) -> range:
    """Return the indices of the ranges that may contain lines starting with `prefix`."""
    bound = prefix[:_BOUND_LENGTH]
    start = bisect_left(ranges, bound, key=lambda entry: entry.last)
    return range(
        start, bisect_right(ranges, bound, key=lambda entry: entry.first[: len(bound)])
    )


def _search_shard(
    folder: str, shard: _IndexRange, prefixes: Iterable[str]
) -> Iterator[tuple]:
    """Yield the captures in `shard` that match `prefixes`.

    The prefixes are sorted, so consecutive lookups can reuse the cached block.
    """
    with open_file(f"{folder}/blocks/{shard.file}") as file:
        entries = json.loads(read_member(file, shard.offset, shard.length))
        block_index, cached_block_id, lines = (
            [_IndexRange(*entry) for entry in entries],
            None,
            [],
        )
        for prefix in prefixes:
            for block_id in _find_candidate_ranges(block_index, prefix):
                if block_id != cached_block_id:
                    block = read_member(
                        file, block_index[block_id].offset, block_index[block_id].length
                    )
                    cached_block_id, lines = block_id, block.decode().splitlines()
                # Lines contain only printable ASCII, so DEL (0x7F) is a safe upper bound.
                for line in lines[
                    bisect_left(lines, prefix) : bisect_left(lines, f"{prefix}\x7f")
                ]:
                    key, filename, offset, length = line.split(" ")
                    yield key, filename, int(offset), int(length)
