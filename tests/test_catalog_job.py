from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import (
    make_central_row,
    line,
    make_quota_row,
    returned,
    write_tables,
)
from tillroll.plans.catalog_job import (
    CatalogSources,
    release_catalog_job,
    run_catalog_job,
)
from tillroll.plans.queries import publish_tables_together
from tillroll.rules import SalesRules
from tillroll.schemas import FEEDS, SchemaError
from tillroll.sources.dataset import ORDER_TABLES, QUOTAS_TABLE, RETURNS_TABLE, Dataset
from tillroll.storage.workspace import create_temp_database

EXPECTED_TOTALS = [
    ("Central", 2015, 80.0, 1500.5, 3, 5.0, 1000.0),
    ("South", 2015, 30.0, 100.0, 1, 16.5, None),
    ("West", 2016, 80.0, 400.0, 4, 18.5, 500.0),
]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    """Write synthetic tables small enough to verify the totals by hand."""

    def make_raw_row(order_id, product_id, state, ordered, shipped, *amounts):
        measures = dict(zip(["sales", "quantity", "profit", "discounts"], amounts))
        return make_central_row(
            order_id, product_id, ordered, shipped, state=state, **measures
        )

    def make_typed_row(order_id, product_id, region, state, ordered, shipped, *amounts):
        measures = dict(zip(["sales", "quantity", "profit", "discount"], amounts))
        dates = {"order_date": date(*ordered), "ship_date": date(*shipped)}
        return line(
            order_id, product_id, region=region, state=state, **dates, **measures
        )

    return write_tables(
        tmp_path_factory.mktemp("example"),
        orders_central=[
            make_raw_row(
                "C1",
                "P1",
                "California",
                (2015, 1, 5),
                (2015, 1, 8),
                "$1,200.5",
                2,
                100,
                None,
            ),
            make_raw_row(
                "C2", "P2", "Texas", (2015, 12, 30), (2016, 1, 2), "USD 300", 1, -20, 10
            ),
            make_raw_row(
                "C3", "P3", "New York", (2016, 2, 29), (2016, 3, 1), "50", 1, 5, 17
            ),
            make_raw_row(
                "C4", "P4", "Oregon", (2017, 2, 30), (2017, 3, 2), "n/a", 4, 8, 5
            ),
            make_raw_row(
                None, "P1", "Ohio", (2015, 1, 1), (2015, 1, 2), "999", 9, 9, 0
            ),
        ],
        orders_west=[
            make_typed_row(
                "W1",
                "P1",
                "West",
                "California",
                (2016, 6, 1),
                (2016, 6, 1),
                200,
                2,
                40,
                18.5,
            ),
            make_typed_row(
                "W2", "P2", "West", "Nevada", (2016, 7, 1), (2016, 7, 3), 80, 1, 10, 18
            ),
        ],
        orders_east=[
            make_typed_row(
                "E1",
                "P1",
                "East",
                "Maine",
                (2019, 3, 10),
                (2019, 3, 8),
                500,
                5,
                50,
                0.25,
            ),
        ],
        orders_south=[
            make_typed_row(
                "S1",
                "P5",
                "South",
                "Ohio",
                (2015, 9, 1),
                (2015, 9, 5),
                100,
                1,
                30,
                16.5,
            ),
        ],
        order_returns=[
            returned("C1", "P1", "Defective", "Cracked - Lee"),
            returned("W1", "P1", "Wrong item", "Re-boxed - Kim"),
            returned("W1", "P1", "Late", "No approver"),
            returned("S1", "P5", None, None),
            returned("C2", "P9", "Defective", "Lost - Ray"),
        ],
        region_quotas=[
            make_quota_row("Central", 900, 1000, 1100, 1200, 1300),
            make_quota_row("West", 300, 400, 500, 600, 700),
            make_quota_row("East", 200, 300, 400, 500, 600),
            make_quota_row("South", 100, None, 300, 400, 500),
        ],
    )


@pytest.fixture(scope="module")
def sources(spark, example_dir):
    source_database = create_temp_database(spark)
    for table in (*ORDER_TABLES.values(), RETURNS_TABLE, QUOTAS_TABLE):
        Dataset(spark, example_dir).register(table, source_database)
    return CatalogSources.in_database(source_database)


@pytest.fixture
def targets(database):
    return f"{database}.sales_detail", f"{database}.annual_regional_performance"


def transform_sources(spark, sources, **transforms):
    """Return a copy of `sources` with the given tables replaced by transformed temp views."""
    for role, transform in transforms.items():
        transform(spark.table(getattr(sources, role))).createOrReplaceTempView(
            f"altered_{role}"
        )
    return replace(sources, **{role: f"altered_{role}" for role in transforms})


def test_overwrites_both_tables_idempotently(spark, sources, targets):
    spark.range(3).write.saveAsTable(targets[0])
    columns = "order_id state returned days_to_ship year_of_sale return_notes approver".split()
    expected_detail = [
        ("C1", "CA", "Yes", 3, 2015, "Cracked ", "Lee"),
        ("C2", "Texas", "No", 3, 2015, None, None),
        ("C4", "Oregon", "No", None, None, None, None),
        ("W1", "California", "Yes", 0, 2016, "Re", "boxed"),
        ("W1", "California", "Yes", 0, 2016, "No approver", None),
        ("E1", "Maine", "No", -2, 2019, None, None),
        ("S1", "Ohio", "No", 4, 2015, None, None),
    ]
    for _ in range(2):
        run_catalog_job(spark, sources, *targets)
        assert_same_rows(spark.table(targets[0]).select(columns), expected_detail)
        assert_same_rows(spark.table(targets[1]), EXPECTED_TOTALS)


def test_applies_custom_sales_rules(spark, sources, targets):
    rules = SalesRules(
        {"Texas": "TX"}, excluded_discounts=(18.1, 100), quota_years=(2016,)
    )
    run_catalog_job(spark, sources, *targets, rules=rules)
    totals_df = spark.table(targets[1]).select("region", "total_sales")
    assert_same_rows(totals_df, [("Central", 50.0), ("West", 80.0)])
    assert spark.table(targets[0]).filter("order_id = 'C2'").first().state == "TX"


def test_normalizes_display_names_and_passes_other_columns_through(
    spark, sources, targets
):
    def with_display_names(df):
        return df.toDF(
            *(name.replace("_", " ").lstrip("y").title() for name in df.columns)
        )

    transforms = dict.fromkeys([*FEEDS, "returns", "quotas"], with_display_names)
    run_catalog_job(spark, transform_sources(spark, sources, **transforms), *targets)
    assert {"order_id", "Loaded At", "Received At"} < set(
        spark.table(targets[0]).columns
    )
    assert_same_rows(spark.table(targets[1]), EXPECTED_TOTALS)


def test_central_feed_allows_missing_region_and_signed_numeric_sales(
    spark, sources, targets
):
    def drop_region_and_set_sales(central_df):
        return central_df.drop("region").withColumn("sales", lit(-1e7))

    run_catalog_job(
        spark,
        transform_sources(spark, sources, central=drop_region_and_set_sales),
        *targets,
    )
    assert (
        spark.table(targets[1]).filter("region = 'Central'").first().total_sales == -2e7
    )


@pytest.mark.parametrize(
    ("role", "change", "message"),
    [
        ("east", lambda df: df.drop("profit"), "feed east: profit"),
        ("central", lambda df: df.drop("ship_day"), "feed central: ship_day"),
        ("west", lambda df: df.withColumn("segment", lit(1)), "feed central: segment"),
        ("returns", lambda df: df.drop("notes"), "the returns: notes"),
        ("quotas", lambda df: df.drop("y2017"), "the quota sheet: 2017"),
        ("returns", lambda df: df.withColumn("state", lit(1)), "clash.*state"),
        ("returns", lambda df: df.withColumn("approver", lit(1)), "clash.*approver"),
        ("central", lambda df: df.withColumn("discount", lit(1)), "clash.*discount"),
    ],
)
def test_invalid_schemas_fail_before_any_write(
    spark, sources, targets, caplog, role, change, message
):
    with pytest.raises(SchemaError, match=message):
        run_catalog_job(
            spark, transform_sources(spark, sources, **{role: change}), *targets
        )
    assert not any(map(spark.catalog.tableExists, targets))
    assert "The catalog job failed" in caplog.text


def test_partial_release_failure_leaves_both_tables_unchanged(
    spark, sources, database, targets
):
    release_catalog_job(spark, sources, database)
    snapshots = [to_tuples(spark.table(name)) for name in targets]

    sources_without_west = transform_sources(
        spark, sources, west=lambda df: df.limit(0)
    )
    error_expr = raise_error("made-up outage").cast("double")
    failing_sources = transform_sources(
        spark,
        sources_without_west,
        quotas=lambda df: df.withColumn("y2015", error_expr),
    )
    with pytest.raises(Exception, match="made-up outage"):
        release_catalog_job(spark, failing_sources, database)
    for name, rows in zip(targets, snapshots):
        assert_same_rows(spark.table(name), rows)

    release_catalog_job(spark, sources_without_west, database)
    assert spark.table(targets[0]).count() == 5
    assert_same_rows(spark.table(targets[1]), EXPECTED_TOTALS[:2])


def test_publish_tables_together_returns_expected_totals(spark, example_dir):
    assert_same_rows(publish_tables_together(spark, example_dir), EXPECTED_TOTALS)
