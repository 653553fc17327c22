"""Archive web pages as WARC 1.1 files with a capture index, and read them back by URL.

Each task writes one file under `records/`, with one gzip member per record. Payloads are
deduplicated: each is stored once in a response record, and duplicates become revisit records.
Reads use the index under `index/` to fetch only the byte ranges of the requested records.

Executors access the archive through pyarrow, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.capture_index import (
    CAPTURE_SCHEMA,
    LINES_PER_BLOCK,
    rows_to_batches,
    find_captures,
    batches_to_rows,
    target_uri,
    url_key,
    write_index,
)
from tillroll.llm.documents import digest, id_sort_fields, store, sanitize_text
from tillroll.llm.member_files import MemberWriter, open_file, read_member
from tillroll.llm.workers import SLICE_BYTES, map_partitions
from tillroll.storage.filesystem import SharedPath

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

# Records are grouped into file chunks of this size to improve read locality.
_READ_CHUNK_BYTES = 1 << 20


def write_archive(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write each row's `page_id`, `url` and `html` to a new archive directory at `location`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest
    ID becomes the response record. Null IDs sort last, and rows tied for the smallest ID all become
    responses. A null `html` is written as an empty payload and a null `url` as `about:blank`.
    Other columns are ignored.

    Args:
        captured_at: Capture timestamp for the records. Defaults to the current time.
    """
    archive_dir = SharedPath(pages.sparkSession, location)
    if archive_dir.has_entries():
        raise FileExistsError(location)
    records_dir = (archive_dir / "records").location
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, index_entries = None, []
        for page_id, url, payload, original in batches_to_rows(batches):
            writer = writer or MemberWriter(records_dir)
            record = _record(page_id, url, payload, original, date)
            index_entries.append((url_key(url), *writer.add(record)))
        if writer:
            filename = writer.publish(".warc.gz")
            yield from rows_to_batches(
                ((key, filename, *byte_range) for key, *byte_range in index_entries),
                CAPTURE_SCHEMA,
            )

    rows = _with_originals(pages, min_revisit_bytes)
    captures = store(
        map_partitions(rows, write_partition, from_arrow_schema(CAPTURE_SCHEMA))
    )
    write_index(captures, (archive_dir / "index").location, lines_per_block)


def read_archive(
    spark: SparkSession, location: str, urls: DataFrame, scope: str = "url"
) -> DataFrame:
    """Read the records whose URL key matches any `url` in `urls`, returning each record once.

    A `scope` of `prefix`, `host` or `domain` widens the match; see `capture_index.find_captures`.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. A revisit record
    has a null `payload` and references its response through `refers_to` and `refers_to_url`. The
    job fails if a payload does not match its digest.
    """
    archive_dir = SharedPath(spark, location)
    records_dir = (archive_dir / "records").location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for filename, file_captures in groupby(batches_to_rows(batches), itemgetter(0)):
            with open_file(f"{records_dir}/{filename}") as file:
                for _, offset, length in file_captures:
                    record = read_member(file, offset, length)
                    records.append(_parse_record(record))
                    buffered_bytes += len(record)
                    if buffered_bytes > SLICE_BYTES:
                        yield from rows_to_batches(records, RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield from rows_to_batches(records, RECORD_SCHEMA)

    captures = find_captures(spark, (archive_dir / "index").location, urls, scope).drop(
        "url_key"
    )
    # Set the partition count explicitly, or AQE would size tasks by index entries, not records.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = captures.repartition(
        num_partitions, "file", floor(col("offset") / _READ_CHUNK_BYTES)
    )
    sorted_captures = partitioned.sortWithinPartitions("file", "offset")
    return map_partitions(
        sorted_captures, read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with `original`: the ID and URL of the page they revisit, or null if none."""
    payload = sanitize_text("html").cast("binary").alias("payload")
    rows = pages.select(col("page_id").cast("long"), col("url").cast("string"), payload)
    rows = rows.withColumn("digest", digest(col("payload")))
    eligible = rows.where(F.length("payload") >= min_revisit_bytes)
    first_page = F.min(struct(*id_sort_fields("page_id"), "url")).alias("original")
    payloads = eligible.groupBy("digest").agg(first_page, count("*").alias("pages"))
    # Materialize so Spark knows the size and, if small, broadcasts it instead of shuffling pages.
    duplicate_payloads = store(payloads.where("pages > 1"))
    original = when(~col("original.id").eqNullSafe(col("page_id")), col("original"))
    joined = rows.join(duplicate_payloads, "digest", "left")
    return joined.select("page_id", "url", "payload", original.alias("original"))


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    payload_digest = _sha1(payload)

    def make_record_id(target_page_id: int | None, target_url: str | None) -> str:
        name = f"{target_uri(target_url)} {target_page_id} {payload_digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original["id"], original["url"]),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    fields, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(fields["Content-Length"])])
    payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _sha1(payload) != payload_digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return (
        get_int_field("Page-ID"),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        len(payload) if is_response else int(http_headers["Content-Length"]),
        payload_digest,
        get_int_field("Refers-To-Page-ID"),
        fields.get("WARC-Refers-To-Target-URI"),
        payload if is_response else None,
    )


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
