"""Build and write small synthetic retail datasets."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.rules import PLANNING_YEARS
from tillroll.schemas import LANDED_FILE
from tillroll.sources.dataset import DECLARED_SCHEMAS

ARRIVAL_TIME = datetime(2016, 6, 10, 8, 30)

_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in DECLARED_SCHEMAS.items()},
    **dict.fromkeys(
        ["csv_files", "workbook_files", "quota_workbooks"], to_arrow_schema(LANDED_FILE)
    ),
    "region_quotas": pa.schema(
        {"region": pa.string(), **{f"y{year}": pa.float64() for year in PLANNING_YEARS}}
    ),
}


def line(order_id="O1", product_id="P1", **changes) -> dict:
    """Build a valid row for a typed order feed."""
    return {
        "order_id": order_id,
        "product_id": product_id,
        "product_name": product_id,
        "region": "West",
        "state": "Utah",
        "order_date": date(2016, 6, 1),
        "ship_date": date(2016, 6, 4),
        "sales": 100.0,
        "quantity": 1,
        "profit": 10.0,
        "discount": 0.0,
        "loaded_at": ARRIVAL_TIME,
        **changes,
    }


def make_central_row(
    order_id="C1",
    product_id="P1",
    ordered=(2016, 6, 1),
    shipped=(2016, 6, 4),
    **changes,
) -> dict:
    """Build a valid row for the raw Central feed."""
    return {
        "order_id": order_id,
        "product_id": product_id,
        **dict(zip(["order_year", "order_month", "order_day"], ordered)),
        **dict(zip(["ship_year", "ship_month", "ship_day"], shipped)),
        "product": product_id,
        "state": "Iowa",
        "sales": "100",
        "quantity": 1,
        "profit": 10.0,
        "discounts": 0.0,
        "region": None,
        "loaded_at": ARRIVAL_TIME,
        **changes,
    }


def returned(
    order_id="O1", product_id="P1", reason="Defective", notes=None, at=ARRIVAL_TIME
) -> dict:
    """Build a row for the returns table."""
    return dict(
        zip(_SCHEMAS["order_returns"].names, [order_id, product_id, reason, notes, at])
    )


def make_quota_row(region, *amounts) -> dict:
    """Build a row for the quota sheet, with one amount per planning year."""
    return dict(zip(_SCHEMAS["region_quotas"].names, [region, *amounts], strict=True))


def make_landing_row(path, feed, content, at=ARRIVAL_TIME) -> dict:
    """A row of a landing table."""
    content = content.encode() if isinstance(content, str) else content
    return {"path": path, "feed": feed, "arrived_at": at, "content": content}


def add_rows(folder, **tables: list[dict]) -> str:
    """Append the given rows to each named table as a new Parquet part file."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, _SCHEMAS[name]), part_path)
    return str(folder)


def write_tables(folder, **tables: list[dict]) -> str:
    """Write all tables to `folder`. Unspecified tables are written empty."""
    return add_rows(
        folder, **{name: tables.pop(name, []) for name in _SCHEMAS}, **tables
    )


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def write_edge_case_tables(folder, seed: int = 7) -> str:
    return write_tables(folder, **generate_edge_case_rows(seed))


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality rows with frequent nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice
    order_ids = [None, "", " O1", "o2", *(f"O{i}" for i in range(60))]
    product_ids = [
        None,
        "",
        "p1",
        "P2 ",
        "Ｐ",
        "\U0001f4e6",
        *(f"P{i}" for i in range(6)),
    ]
    dates = [
        None,
        date(1900, 1, 1),
        date(2013, 12, 30),
        date(2014, 1, 1),
        date(2015, 2, 28),
    ]
    dates += [
        date(2016, 2, 29),
        date(2017, 2, 1),
        date(2017, 12, 31),
        date(2018, 12, 31),
    ]
    base_time = datetime(2018, 1, 1)
    timestamps = [
        base_time + timedelta(days=offset_days, microseconds=offset_micros)
        for offset_days in (-1200, -400, -90, 0, 29, 30, 90)
        for offset_micros in (-1, 0, 1)
    ]

    def generate_common_fields():
        return {
            "order_id": choice(order_ids),
            "product_id": choice(product_ids),
            "region": choice(
                [None, "", "West", "West", "west", "East", "South", "Central"]
            ),
            "state": choice(
                [None, "", " ", "California", " texas ", "New York", "TX", "Utah\t"]
            ),
            "quantity": choice([None, -1, 0, 1, 2, 3, 2**31 - 1]),
            "profit": choice([None, -0.0, 0.0, -7.25, 3.5, 12.0]),
            "loaded_at": choice(timestamps),
        }

    def generate_product_name():
        return choice([None, "", "Lamp", "lamp", "Lamp ", "Café", "Café"])

    def generate_discount():
        return choice(
            [None, -2.5, 0.0, 0.17, 5.0, 16.99, 17.0, 17.5, 18.0, 18.01, 70.0]
        )

    def generate_typed_row():
        ordered = choice(dates)
        shipped = ordered + timedelta(choice([-1, 0, 1, 2, 5])) if ordered else None
        return line(
            **generate_common_fields(),
            product_name=generate_product_name(),
            order_date=ordered,
            ship_date=choice([shipped, shipped, shipped, choice(dates)]),
            sales=choice([None, -30.3, 0.0, 10.1, 20.2, 0.004, 5000.0]),
            discount=generate_discount(),
        )

    def generate_date_parts():
        day = choice(dates)
        valid_parts = (day.year, day.month, day.day) if day else (None, None, None)
        invalid_parts = [
            (2015, 2, 29),
            (2016, 13, 1),
            (2016, 1, 0),
            (2016, None, 7),
            (0, 1, 1),
        ]
        return choice([valid_parts] * 12 + invalid_parts + [(10_000, 1, 1)])

    def generate_central_row():
        raw_sales = [
            None,
            "",
            "n/a",
            ".",
            "12.",
            ".5",
            "1.2.3",
            "$1,234.50",
            "USD 5",
            "-5.00",
        ]
        raw_sales += ["(5.00)", "1.250E1", " 20.2 ", "12,50", "１２", "-0"]
        return make_central_row(
            **generate_common_fields(),
            ordered=generate_date_parts(),
            shipped=generate_date_parts(),
            product=generate_product_name(),
            sales=choice(raw_sales),
            discounts=generate_discount(),
        )

    def generate_return_row():
        reason = choice(
            [None, "", " ", "Late", "late ", "Defective", "DEFECTIVE", "Wrong Item"]
        )
        notes = choice(
            [None, "", "a - b", "a-b - c", "a -", "no hyphen", "a – b", "a -\tb", "-"]
        )
        order_id = choice([*order_ids[:30], "O999"])
        return returned(
            order_id, choice(product_ids), reason, notes, choice(timestamps)
        )

    def generate_with_duplicates(make_row, count, timestamp_col):
        rows = [make_row() for _ in range(count)]
        duplicates = rng.sample(rows, count // 5)
        return (
            rows
            + duplicates
            + [{**row, timestamp_col: choice(timestamps)} for row in duplicates]
        )

    return {
        "orders_central": generate_with_duplicates(
            generate_central_row, 150, "loaded_at"
        ),
        "orders_west": generate_with_duplicates(generate_typed_row, 100, "loaded_at"),
        "orders_east": generate_with_duplicates(generate_typed_row, 60, "loaded_at"),
        "orders_south": [],
        "order_returns": generate_with_duplicates(
            generate_return_row, 200, "received_at"
        ),
        "region_quotas": [
            make_quota_row("West", 1, 100, None, 0, 9000),
            make_quota_row("West", 1, 50, None, 0, -10),
            make_quota_row("Central", 1, 1e6, 20, 3000, -5),
            make_quota_row("Northwest", None, None, None, None, 40),
            make_quota_row(None, 1, 2, 3, 4, 5),
        ],
    }
