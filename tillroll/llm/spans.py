"""Utilities for labeled text spans."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_ARROW_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


class Span(NamedTuple):
    """A labeled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def span_lists(spans: Iterable[list[Span]]) -> pa.Array:
    """Convert per-text span lists to an Arrow array matching `SPANS_TYPE`."""
    return pa.array(list(spans), pa.list_(_ARROW_SPAN_TYPE))


def find_uncovered_spans(candidates: list[Span], spans: list[Span]) -> list[Span]:
    """Return the candidates with at least one character not covered by `spans`."""
    if not (candidates and spans):
        return candidates
    covered = bytearray(max(span.end for span in (*candidates, *spans)))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return [span for span in candidates if 0 in covered[span.start : span.end]]


def blank_spans(text: str, spans: list[Span]) -> str:
    """Replace each character covered by `spans` with a newline, preserving offsets."""
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span.start):
        parts += [text[cursor:start], "\n" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans merge and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in `kinds`."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))
    )
    return array_join(entries, ",")
