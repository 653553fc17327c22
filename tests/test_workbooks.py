from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows
from tests.support.files import (
    read_workbook,
    read_typed_records,
    build_workbook,
    build_workbook_from_xml,
)
from tests.support.tables import add_rows, make_landing_row, read_rows
from tillroll.plans.queries import unpivot_quota_workbook
from tillroll.schemas import ORDER_LINE, RETURN
from tillroll.sources import queries
from tillroll.sources.workbooks import scan_excel


@pytest.fixture
def scan(spark, tmp_path, database):
    def scan_contents(*contents: bytes, schema: str | None = None):
        for i, content in enumerate(contents):
            (tmp_path / f"returned goods {i}.xlsx").write_bytes(content)
        read_schema = schema and StructType.fromDDL(schema)
        return scan_excel(
            spark, str(tmp_path), read_schema, f"{database}.unreadable"
        ).drop("path")

    return scan_contents


def test_parses_all_cell_types(scan):
    shared_strings_xml = (
        "<si><t>Order ID</t></si><si><t>Notes</t></si><si><t/></si>"
        '<si><r><t xml:space="preserve"> a &amp; </t></r><r><rPr><b/></rPr><t>b\n\tc</t></r>'
        "<rPh><t>guide</t></rPh></si>"
    )
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>'
        '<row r="2"><c r="A2"><v>1.50E2</v></c><c r="AB2" t="s"><v>3</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="AB3" t="e"><v>#N/A</v></c></row>'
        '<row r="7"><c r="AB7" t="str"><f>A1</f><v>result</v></c></row>'
        '<row><c t="b"><v>1</v></c><c r="AA8"/><c t="inlineStr"><is><t>x_x000D_y</t></is></c></row>'
        '<row><c r="C9"><v>1</v></c></row>'
    )
    records = scan(build_workbook_from_xml(rows_xml, shared_strings_xml))
    assert records.columns == ["sheet_row", "order_id", "notes"]
    assert_same_rows(
        records,
        [
            (2, "1.50E2", " a & b\n\tc"),
            (7, None, "result"),
            (8, "TRUE", "x\ry"),
            (9, None, None),
        ],
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_values_that_fail_to_cast_become_null(scan):
    content = build_workbook(
        ["Sales", "Ship Date", "Quantity"],
        [1.5, 42005, 3.0],
        [" -2e1 ", "2015-01-02", "4"],
        ["USD 5", "42005", 2.5],
        [None, "pending", "two"],
    )
    records = scan(
        content, schema="quantity int, sales double, ship_date date, absent string"
    )
    expected = [
        (2, 3, 1.5, date(2015, 1, 1), None),
        (3, 4, -20.0, date(2015, 1, 2), None),
        (4, None, None, None, None),
        (5, None, None, None, None),
    ]
    assert_same_rows(records, expected)


def test_supports_1904_date_system(scan):
    rows_xml = '<row><c t="str"><v>Day</v></c></row><row><c><v>1</v></c></row>'
    content = build_workbook_from_xml(rows_xml, settings='<workbookPr date1904="1"/>')
    assert scan(content, schema="day date").first().day == date(1904, 1, 2)


def test_merges_headers_from_all_workbooks(scan):
    records = scan(
        build_workbook(["A", "B"], ["a", "b"]),
        build_workbook(["B", "A", "C c"], ["b", "a", "c"]),
    )
    assert records.columns == ["sheet_row", "a", "b", "c_c"]
    assert_same_rows(records, [(2, "a", "b", None), (2, "a", "b", "c")])


def test_corrupt_workbooks_are_skipped_and_reported(spark, scan, database, caplog):
    valid = build_workbook(["A"], ["kept"])
    # Corrupted on purpose: truncated, not a ZIP archive, and malformed after the first record.
    malformed = build_workbook_from_xml("<row><c><v>1</v></c></row>" * 2 + "<row>")
    records = scan(
        valid,
        valid[:-30],
        b"plain text",
        malformed,
        build_workbook(),
        schema="a string",
    )
    assert_same_rows(records, [(2, "kept")])
    assert "Skipped 3 unreadable file(s)" in caplog.text
    skipped = sorted(
        row.path.split()[-1] for row in spark.table(f"{database}.unreadable").collect()
    )
    assert skipped == ["1.xlsx", "2.xlsx", "3.xlsx"]


def test_blank_first_row_does_not_promote_next_row_to_header(spark, tmp_path):
    content = build_workbook([None], ["Order ID"], ["A"])
    data_dir = add_rows(
        tmp_path, workbook_files=[make_landing_row("a.xlsx", "returns", content)]
    )
    records = queries.scan_excel_as_text(spark, data_dir).select(
        "sheet_row", "order_id"
    )
    assert_same_rows(records, [(2, None), (3, None)])


def test_keeps_returns_schema_when_no_workbook_is_readable(spark, tmp_path):
    data_dir = add_rows(
        tmp_path, workbook_files=[make_landing_row("a.xlsx", "returns", b"")]
    )
    records = queries.scan_excel_as_text(spark, data_dir)
    assert records.isEmpty() and records.dtypes[2:] == [
        (name, "string") for name in RETURN.names
    ]


def test_reads_all_rows_of_sheet_larger_than_one_batch(scan):
    records = scan(build_workbook(["N"], *([i] for i in range(25_000))), schema="n int")
    assert_same_rows(records, [(i + 2, i) for i in range(25_000)])


def test_quota_workbook_unpivots_to_four_rows_per_sheet_row(spark, tmp_path):
    content = build_workbook(
        [2018, 2017, "2016", 2015, 2014, "Region"],
        [9, 4, "n/a", None, " 1 ", "West"],
        [9],
    )
    data_dir = add_rows(
        tmp_path, quota_workbooks=[make_landing_row("targets.xlsx", "quota", content)]
    )
    years = ["2014", "2015", "2016", "2017"]
    expected = [
        ("West", year, quota) for year, quota in zip(years, [1.0, None, None, 4.0])
    ]
    expected += [(None, year, None) for year in years]
    assert_same_rows(unpivot_quota_workbook(spark, data_dir), expected)


def test_sample_order_workbooks(spark, sample_dir):
    expected = read_typed_records(
        read_rows(sample_dir, "workbook_files"), "east", ORDER_LINE
    )
    assert_same_rows(queries.scan_excel(spark, sample_dir), map(dict.values, expected))


def test_sample_returns_workbooks_as_text(spark, sample_dir):
    columns = ["sheet_row", "Order ID", "Product ID", "Return Reason", "Notes"]
    expected = [
        (file["path"], *map(record.get, columns))
        for file in read_rows(sample_dir, "workbook_files")
        if file["feed"] == "returns"
        for record in read_workbook(file["content"]) or []
    ]
    assert_same_rows(queries.scan_excel_as_text(spark, sample_dir), expected)
