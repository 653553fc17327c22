"""Build XLSX workbooks and read individual landed files using the standard library."""

import csv
import io
import re
import zipfile
from datetime import date, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

from pyspark.sql.types import StructType

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


class NumberCell(str):
    """The raw string value of a numeric cell."""


def build_workbook(*rows: list) -> bytes:
    """Build a workbook from rows of strings, numbers and None."""

    def cell_to_xml(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return build_workbook_from_xml(
        "".join(f"<row>{''.join(map(cell_to_xml, row))}</row>" for row in rows)
    )


def build_workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", settings: str = ""
) -> bytes:
    """Build a workbook whose first sheet holds `rows_xml` but is stored after a dummy sheet."""

    def build_relationships_xml(**targets):
        relationships = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for rel_id, (kind, target) in targets.items()
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    def build_sheet_xml(content):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    sheets_xml = '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="About" sheetId="1" r:id="about"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(
            book=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f"{settings}<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            about=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml("<row><c><v>1</v></c></row>" * 2),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return content.getvalue()


def read_file(file: dict) -> list[dict] | None:
    """Return a landed file's records keyed by header name, or None if it is unreadable."""
    return (read_csv if file["path"].endswith(".csv") else read_workbook)(
        file["content"]
    )


def read_csv(content: bytes) -> list[dict] | None:
    if not content:
        return None
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        {name: record[name] or None for name in reader.fieldnames} for record in reader
    ]


def read_workbook(content: bytes) -> list[dict] | None:
    """Return the first sheet's records, each with its row number in `sheet_row`."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    def get_cell_value(cell):
        match cell.getAttribute("t"):
            case "s":
                return shared_strings[int(get_text(cell, "v"))]
            case "inlineStr":
                return get_text(cell, "t")
            case "str":
                return get_text(cell, "v")
            case "e":
                return ""
        return NumberCell(get_text(cell, "v"))

    first_sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute(
        "r:id"
    )
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {
        int(row.getAttribute("r")): {
            cell.getAttribute("r").rstrip("0123456789"): get_cell_value(cell)
            for cell in row.childNodes
        }
        for row in find_elements(f"xl/{targets[first_sheet_rel_id]}", "row")
    }
    header = rows.pop(1)
    return [
        {name: cells.get(column) or None for column, name in header.items()}
        | {"sheet_row": row_number}
        for row_number, cells in rows.items()
        if any(cells.values())
    ]


def read_typed_records(files: list[dict], feed: str, schema: StructType) -> list[dict]:
    """Parse one feed's files into records with the source `path` and the columns of `schema`."""
    records = []
    for file in files:
        for record in (file["feed"] == feed and read_file(file)) or []:
            raw_values = {
                name.lower().replace(" ", "_"): text for name, text in record.items()
            }
            values = {
                f.name: parse_value(raw_values[f.name], f.dataType.simpleString())
                for f in schema
            }
            records.append({"path": file["path"], **values})
    return records


def parse_value(text: str | None, kind: str):
    if text is None or kind == "string":
        return text
    if kind == "date":
        if isinstance(text, NumberCell):
            return date(1899, 12, 30) + timedelta(float(text))
        date_match = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text, re.ASCII)
        return date_or_none(*map(int, date_match.groups())) if date_match else None
    if not _NUMBER_PATTERN.fullmatch(text):
        return None
    number = float(text)
    if kind == "double":
        return number
    return int(number) if number.is_integer() else None


def date_or_none(year, month, day) -> date | None:
    try:
        return date(year, month, day)
    except (TypeError, ValueError):
        return None
