import csv
import gzip
import io
import random
import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.files import read_csv, read_typed_records, parse_value
from tests.support.tables import add_rows, make_landing_row, read_rows
from tillroll.schemas import ORDER_LINE, SchemaError
from tillroll.sources import queries
from tillroll.sources.csv_files import infer_column_types, parse_csv_files, scan_csv
from tillroll.sources.landing import Landing
from tillroll.sources.parsed import select_records, select_unreadable_files

# Synthetic CSV files, intentionally malformed.
EDGE_CASE_FILES = {
    "plain + simple.csv": (
        b"Order ID,Quantity,Ship Date\nA,1,2016-03-05\n\nshort\nlong,2,2016-03-06,surplus\n,,\n"
        b"Order ID,Quantity,Ship Date\nmisfit,two,03/15/2016"
    ),
    "reordered.csv": (
        b'\xef\xbb\xbf"Ship Date",Extra,Quantity,Order ID\r\n\r\n,x," 3 "," a, ""b"" "\r\n'
        b',x,"",24" \\ wide\r\n,x,4,bad \xff byte\r\n,x,5,"\r\n'
    ),
    "lacks a column.csv": b"Order ID\n \n",
    "header only.csv": b"Order ID,Quantity,Ship Date\n",
    "headless.csv": b"\nA,1,2016-03-05\n",
}
EDGE_CASE_RECORDS = [
    ("plain + simple.csv", "A", 1, date(2016, 3, 5)),
    ("plain + simple.csv", "short", None, None),
    ("plain + simple.csv", "long", 2, date(2016, 3, 6)),
    ("plain + simple.csv", None, None, None),
    ("plain + simple.csv", "Order ID", None, None),
    ("plain + simple.csv", "misfit", None, None),
    ("reordered.csv", ' a, "b" ', 3, None),
    ("reordered.csv", '24" \\ wide', None, None),
    ("reordered.csv", "bad \N{REPLACEMENT CHARACTER} byte", 4, None),
    ("reordered.csv", '"', 5, None),
    ("lacks a column.csv", " ", None, None),
]


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("order_id string, quantity int, ship_date date")


def as_folder(tmp_path, files: dict) -> str:
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "2016").mkdir(parents=True)
    for name, content in files.items():
        (landing_dir / "2016" / name).write_bytes(content)
    return str(landing_dir)


def as_table(tmp_path, files: dict) -> str:
    add_rows(
        tmp_path,
        csv_files=[
            make_landing_row(name, "west", content) for name, content in files.items()
        ],
    )
    return str(tmp_path / "csv_files.parquet")


def collect_with_file_names(df):
    return [(path.rpartition("/")[2], *rest) for path, *rest in df.collect()]


@pytest.mark.parametrize(
    ("store", "split_bytes"),
    [(as_table, "1m"), (as_folder, "1m"), (as_folder, "20")],
    ids=["landing table", "whole files", "files in splits"],
)
def test_parses_edge_case_files(spark, tmp_path, configure, schema, store, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    landing = Landing(store(tmp_path, EDGE_CASE_FILES | {"empty.csv": b""}))
    parsed_df = parse_csv_files(spark, landing, schema)

    assert_same_rows(
        collect_with_file_names(select_records(parsed_df)), EDGE_CASE_RECORDS
    )
    unreadable = [("empty.csv", "no header line"), ("headless.csv", "no header line")]
    assert_same_rows(
        collect_with_file_names(select_unreadable_files(parsed_df)), unreadable
    )


def test_reads_gzip_file_without_window_operator(spark, tmp_path, schema):
    content = EDGE_CASE_FILES["plain + simple.csv"]
    records_df = scan_csv(
        spark, as_folder(tmp_path, {"a.csv.gz": gzip.compress(content)}), schema
    )
    assert_same_rows(
        records_df.drop("path"), [record[1:] for record in EDGE_CASE_RECORDS[:6]]
    )
    assert "Window" not in get_physical_plan(records_df)


def test_round_trips_random_csv_writer_output(spark, tmp_path):
    rng = random.Random(2)
    alphabet = [
        *"\",, \t\\#'aé",
        "\N{PACKAGE}",
        "\N{LINE SEPARATOR}",
        "\N{NEXT LINE}",
        "\0",
    ]
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in "abc"]
        for _ in range(5_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(["ABC", *rows])
    source = as_table(tmp_path, {"random.csv": buffer.getvalue()})
    schema = StructType.fromDDL("a string, b string, c string")
    assert_same_rows(scan_csv(spark, source, schema).drop("path"), rows)


def test_rejects_reserved_path_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="path"):
        scan_csv(spark, as_table(tmp_path, {"a.csv": "Path\nx\n"}))


def test_long_quoted_field_is_not_truncated(spark, tmp_path, schema):
    source = as_table(tmp_path, {"a.csv": b'Order ID\n"' + b'x,""' * 50_000 + b'"\n'})
    assert scan_csv(spark, source, schema).first().order_id == 'x,"' * 50_000


def test_large_landing_table_file_is_parsed_across_partitions(spark, tmp_path, schema):
    ids = [f"\N{PACKAGE} {i:040}" for i in range(60_000)]
    files = {
        "long.csv": "\r\n".join(["Order ID", *ids]),
        "headless.csv": "\n".join(["", *ids]),
    }
    parsed_df = parse_csv_files(spark, Landing(as_table(tmp_path, files)), schema)

    records_pdf = (
        select_records(parsed_df)
        .select("order_id", spark_partition_id().alias("task"))
        .toPandas()
    )
    assert sorted(records_pdf.order_id) == ids and records_pdf.task.nunique() > 1
    assert_same_rows(
        select_unreadable_files(parsed_df), [("headless.csv", "no header line")]
    )


def test_infers_schema_across_all_files(spark, tmp_path):
    files = {
        "a.csv": b"Order ID,Sales,Day\n7,1,2016-03-05\n",
        "b.csv": b"Order ID,Sales\n8,1.5\n",
    }
    records_df = scan_csv(spark, as_folder(tmp_path, files)).drop("path")
    assert records_df.dtypes == [
        ("order_id", "int"),
        ("sales", "double"),
        ("day", "date"),
    ]
    assert_same_rows(records_df, [(7, 1.0, date(2016, 3, 5)), (8, 1.5, None)])


@pytest.mark.usefixtures("either_ansi_mode")
def test_single_incompatible_value_widens_inferred_type(spark, tmp_path):
    files = {
        "a.csv": "Small,Big,Huge,Day,Unreal,Blank\n+1,1,1, 2016-02-29 ,2016-02-29,1\n-2147483648\n",
        "b.csv": "Big,Huge,Unreal,Blank\n2147483648,9223372036854775808,2015-02-29, \n",
        "c.csv": "\N{ZERO WIDTH NO-BREAK SPACE}Unused",
    }
    expected = [
        ("Small", "int", 2, 0),
        ("Big", "bigint", 2, 1),
        ("Huge", "double", 2, 1),
        ("Day", "date", 1, 1),
        ("Unreal", "string", 2, 1),
        ("Blank", "string", 2, 1),
        ("Unused", "string", 0, 0),
    ]
    assert_same_rows(
        infer_column_types(spark, as_table(tmp_path, files)).drop("feed"), expected
    )


def test_sample_records_match_stdlib_csv_reader(spark, sample_dir):
    files = read_rows(sample_dir, "csv_files")
    expected = read_typed_records(files, "west", ORDER_LINE) + read_typed_records(
        files, "south", ORDER_LINE
    )
    assert_same_rows(queries.scan_csv(spark, sample_dir), map(dict.values, expected))


def test_infers_types_from_sample_files(spark, sample_dir):
    values_by_column = defaultdict(list)
    for file in read_rows(sample_dir, "csv_files"):
        for record in read_csv(file["content"]) or []:
            for name, value in record.items():
                values_by_column[file["feed"], name].append(value)

    def infer_narrowest_type(values):
        if all(re.fullmatch("[+-]?[0-9]{1,9}", value) for value in values):
            return "int"
        valid_types = (
            t
            for t in ("double", "date")
            if all(parse_value(v, t) is not None for v in values)
        )
        return next(valid_types, "string")

    expected = []
    for key, values in values_by_column.items():
        non_empty = [value.strip(" ") for value in values if value]
        expected.append(
            (
                *key,
                infer_narrowest_type(non_empty),
                len(non_empty),
                len(values) - len(non_empty),
            )
        )
    assert_same_rows(queries.infer_csv_schema(spark, sample_dir), expected)
