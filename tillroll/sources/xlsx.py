"""Parse the first sheet of XLSX workbooks inside Spark tasks.

This is the only step with no Spark built-in. It extracts the raw text of the requested cells and
leaves type conversion to Spark expressions in tillroll.sources.workbooks. The module imports
nothing else from the package, so it can be serialized and sent to executors with the task.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa

SHEET_ROW_SCHEMA = pa.schema(
    {
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
        "counts_from_1904": pa.bool_(),
        "header": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

_ROWS_PER_BATCH = 10_000
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack_batches(
    names: Sequence[str] | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each row's `content` into SHEET_ROW_SCHEMA rows, repeating the other columns."""
    for batch in batches:
        passthrough = batch.drop_columns(["content"])
        rows = []
        for index, content in enumerate(batch["content"]):
            for row in _read_sheet_rows_or_error(content.as_py(), names):
                rows.append((index, *row))
                if len(rows) == _ROWS_PER_BATCH:
                    yield _as_batch(passthrough, rows)
                    rows = []
        if rows:
            yield _as_batch(passthrough, rows)


def _as_batch(passthrough: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
    indexes, *columns = zip(*rows)
    batch = passthrough.take(pa.array(indexes))
    for field, values in zip(SHEET_ROW_SCHEMA, columns):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def _read_sheet_rows_or_error(
    content: bytes, names: Sequence[str] | None
) -> list[tuple]:
    """Return all rows of the sheet, or a single error row if any part of it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return list(_iter_sheet_rows(archive, names))
    except _CORRUPT_FILE_ERRORS as error:
        return [(None, None, None, None, None, f"{type(error).__name__}: {error}")]


def _iter_sheet_rows(
    archive: zipfile.ZipFile, names: Sequence[str] | None
) -> Iterator[tuple]:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    namespace = workbook.tag.removesuffix("workbook")
    first_sheet = list(workbook.iter(namespace + "sheet"))[0]
    [rel_id] = (value for name, value in first_sheet.items() if name.endswith("}id"))
    properties = workbook.findall(namespace + "workbookPr")
    uses_1904_dates = any(prop.get("date1904") in ("1", "true") for prop in properties)

    shared = []
    if "sharedStrings" in parts:
        items = _iter_elements(archive, parts["sharedStrings"], namespace + "si")
        shared = [_join_text_runs(item, namespace) for item in items]

    header, row_number = {}, 0
    for row in _iter_elements(archive, parts[rel_id], namespace + "row"):
        row_number = int(row.get("r", row_number + 1))
        values, numeric_columns = _parse_row_cells(row, shared, namespace)
        if row_number == 1:
            for column, text in values.items():
                header.setdefault(text.lower().replace(" ", "_"), column)
        elif names is None:
            break
        elif values:
            columns = list(map(header.get, names))
            is_number = [column in numeric_columns for column in columns]
            yield row_number, list(
                map(values.get, columns)
            ), is_number, uses_1904_dates, None, None
    yield None, None, None, None, list(header), None


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive paths that `part` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_row_cells(
    row: ElementTree.Element, shared: list[str], namespace: str
) -> tuple[dict[int, str], set[int]]:
    """Return a row's non-empty cell text keyed by column number, and its set of numeric columns."""
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    values, numeric_columns, column = {}, set(), 0
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        column = _column_number(address) if address else column + 1
        if cell_type == "n":
            numeric_columns.add(column)
        elif cell_type == "s" and text:
            text = shared[int(text)]
        elif cell_type == "inlineStr" and (item := cell.find(inline_tag)) is not None:
            text = _join_text_runs(item, namespace)
        elif cell_type == "b" and text:
            text = "TRUE" if text == "1" else "FALSE"
        elif cell_type == "d" and text:
            text = text.partition("T")[0]
        if text and cell_type != "e":
            values[column] = text
    return values, numeric_columns


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("@")
    return number


def _join_text_runs(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate and unescape the text runs of a string item, excluding phonetic guides."""
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    if "_x" in text:
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return text
