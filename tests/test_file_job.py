from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows
from tests.support.files import read_file, date_or_none, read_typed_records, parse_value
from tests.support.tables import read_rows
from tillroll import schemas
from tillroll.plans import queries
from tillroll.plans.file_job import FileSources, returns_detail, run_file_job
from tillroll.rules import STATE_CODES


@pytest.fixture(scope="module")
def files(sample_dir):
    return read_rows(sample_dir, "csv_files") + read_rows(sample_dir, "workbook_files")


@pytest.fixture(scope="module")
def detail(files):
    """Compute the expected returns detail row by row in plain Python."""
    lines = [
        _clean_record(raw)
        for raw in read_typed_records(files, "central", schemas.RAW_CENTRAL_LINE)
    ]
    for feed in ("west", "east", "south"):
        lines += read_typed_records(files, feed, schemas.ORDER_LINE)
    lines_by_key = defaultdict(list)
    for line in lines:
        if line["order_id"] and line["product_id"]:
            lines_by_key[line["order_id"], line["product_id"]].append(line)

    rows = []
    for return_row in read_typed_records(files, "returns", schemas.RETURN):
        for line in lines_by_key[return_row["order_id"], return_row["product_id"]] or [
            {}
        ]:
            row = {name: return_row[name] for name in schemas.RETURN.names}
            row |= {name: line.get(name) for name in schemas.ORDER_LINE.names[2:]}
            order_date = row["order_date"]
            ship_date = row["ship_date"]
            row["discount"] = row["discount"] or 0.0
            row["returned"] = row["return_reason"] is not None
            row["days_to_ship"] = (
                order_date and ship_date and (ship_date - order_date).days
            )
            row["year_of_sale"] = order_date and order_date.year
            rows.append(row)
    return rows


@pytest.fixture(scope="module")
def totals(detail):
    groups = defaultdict(list)
    for row in detail:
        groups[row["region"], row["year_of_sale"]].append(row)

    def sum_non_null(rows, name):
        values = [row[name] for row in rows if row[name] is not None]
        return sum(values) if values else None

    return [
        (
            *key,
            *(sum_non_null(rows, name) for name in ("profit", "sales", "quantity")),
            mean(row["discount"] for row in rows),
        )
        for key, rows in groups.items()
    ]


def _clean_record(raw: dict) -> dict:
    return raw | {
        "product_name": raw["product"],
        "discount": raw["discounts"],
        "region": raw["region"] or "Central",
        "state": STATE_CODES.get(raw["state"], raw["state"]),
        "sales": parse_value(raw["sales"], "double"),
        "order_date": date_or_none(*map(raw.get, schemas.ORDER_DATE_PARTS)),
        "ship_date": date_or_none(*map(raw.get, schemas.SHIP_DATE_PARTS)),
    }


def test_detail_from_landing_tables(spark, sample_dir, detail):
    result_df = queries.returns_detail(spark, sample_dir)
    assert result_df.columns == list(detail[0])
    assert_same_rows(result_df, [row.values() for row in detail])


def test_totals_from_landing_tables(spark, sample_dir, totals):
    assert_same_rows(queries.returns_performance(spark, sample_dir), totals)


def test_directory_sources_produce_same_tables(
    spark, tmp_path, database, files, detail, totals
):
    landing_dir = tmp_path / "landing zone"
    for file in files:
        (landing_dir / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / file["path"]).write_bytes(file["content"])
    sources = FileSources(
        **{feed: str(landing_dir / feed) for feed in (*schemas.FEEDS, "returns")}
    )
    tables = [f"{database}.{name}" for name in ("detail", "totals", "unreadable")]
    for table in tables:
        spark.range(3).write.saveAsTable(table)

    run_file_job(spark, sources, *tables)

    assert_same_rows(spark.table(tables[0]), [row.values() for row in detail])
    assert_same_rows(spark.table(tables[1]), totals)
    unreadable = [
        (f"file:{landing_dir / f['path']}", f["feed"])
        for f in files
        if read_file(f) is None
    ]
    assert unreadable
    assert_same_rows(spark.table(tables[2]).select("path", "feed"), unreadable)


def test_missing_source_path_logs_and_raises(spark, tmp_path, database, caplog):
    sources = FileSources(*[str(tmp_path / "absent")] * 5)
    tables = [f"{database}.{name}" for name in ("detail", "totals", "unreadable")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_file_job(spark, sources, *tables)
    assert "The file job failed" in caplog.text
    assert not any(map(spark.catalog.tableExists, tables))


@pytest.mark.parametrize("name", ["region", "returned"])
def test_rejects_column_name_collisions(spark, name):
    orders_df = spark.createDataFrame([], schemas.ORDER_LINE)
    returns_df = spark.createDataFrame([], schemas.RETURN).withColumn(name, lit(1))
    with pytest.raises(schemas.SchemaError, match=name):
        returns_detail(orders_df, returns_df)
