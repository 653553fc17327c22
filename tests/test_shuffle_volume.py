"""Tests that jobs on large tables return exact results while keeping shuffle volume low."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import line, make_quota_row, returned, write_tables
from tillroll.incremental.changes import publish_changes
from tillroll.operators import joins
from tillroll.operators.key_filter import KeyFilter
from tillroll.plans.catalog_job import CatalogSources
from tillroll.registry import QUERIES

LINES, NAME_BYTES = 10_000, 4_000


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write synthetic order lines with long random names, and many mostly unmatched returns."""
    rng, lines = Random(1), []
    for i in range(LINES):
        day = date(2015, 1, 1) + timedelta(i % 1_130)
        name = rng.randbytes(NAME_BYTES // 2).hex()
        loaded_at = datetime(*day.timetuple()[:3])
        lines.append(
            line(f"O{i}", product_name=name, order_date=day, loaded_at=loaded_at)
        )
    returns = [returned(f"O{i * 40}", at=datetime(2017, 6, 1)) for i in range(101_000)]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        orders_west=[
            *lines,
            *lines[:5],
            line("O7", loaded_at=datetime(2018, 3, 1)),
            line(None),
        ],
        order_returns=[
            *returns,
            returned("O40", at=datetime(2018, 6, 1)),
            returned(None),
        ],
        region_quotas=[make_quota_row("West", 300, 400, 500, 600, 700)],
    )


@contextmanager
def event_log(spark, folder: Path) -> Iterator[None]:
    """Write Spark's event log to the uncompressed file `folder/events` while the block runs."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()


@pytest.fixture
def times_shuffled(spark, wide_dir, tmp_path, configure):
    """Provide a function that verifies a query's result and estimates shuffles per order line."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def measure_shuffle_ratio(name: str, reference_name: str | None = None) -> float:
        with event_log(spark, tmp_path):
            assert_matches_sql(
                QUERIES[name](spark, wide_dir),
                QUERIES[reference_name or name],
                wide_dir,
            )
        task_bytes = re.findall(
            r'"Shuffle Bytes Written":(\d+)', (tmp_path / "events").read_text()
        )
        assert task_bytes
        return sum(map(int, task_bytes)) / (LINES * NAME_BYTES)

    return measure_shuffle_ratio


@pytest.mark.parametrize(("room", "most_admitted"), [(2_000, 2_600), (0, 20_000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, room, most_admitted
):
    df = spark.range(20_000)
    key_hash = xxhash64("id")
    key_filter = KeyFilter.of(df.filter("id % 10 = 0"), key_hash, room)
    candidates, rejected = key_filter.split(df, key_hash)
    assert_same_rows(candidates.union(rejected), df)
    assert (
        rejected.filter("id % 10 = 0").isEmpty() and candidates.count() <= most_admitted
    )


def test_unchanged_days_are_compared_without_a_shuffle(times_shuffled):
    assert times_shuffled("sales_detail_changes") < 0.5


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ("'a' x, string(NULL) y", "string(NULL) x, 'a' y"),
        ("array('a', NULL) x", "array(NULL, 'a') x"),
        ("map(1, timestamp_micros(1)) `x.y`", "map(1, timestamp_micros(2)) `x.y`"),
    ],
)
def test_checksums_detect_moved_nulls_and_nested_changes(
    spark, database, before, after
):
    old, new, changes = (f"{database}.{name}" for name in ("old", "new", "changes"))
    for table, values in ((old, before), (new, after)):
        spark.sql(f"SELECT DATE '2017-01-01' day, {values}").write.saveAsTable(table)
    publish_changes(spark, old, new, changes)
    actual = spark.table(changes).select("change_type", "copies")
    assert_same_rows(actual, [("delete", 1), ("insert", 1)])


def test_upsert_shuffles_lines_with_unique_keys_only_for_bucketing(
    times_shuffled, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16"})
    assert times_shuffled("order_lines_upsert") < 1.3


def test_lines_without_a_return_bypass_the_join(times_shuffled):
    assert times_shuffled("orders_with_returns") < 0.3


def test_join_bypass_preserves_null_and_duplicate_keys(spark, tangled_dir, monkeypatch):
    monkeypatch.setattr(joins, "FEW_RETURNS", 0)
    query = QUERIES["orders_with_returns"]
    assert_matches_sql(query(spark, tangled_dir), query, tangled_dir)


def test_join_keys_of_different_types_match_with_large_returns_table(spark):
    orders = spark.range(500).selectExpr("int(id) order_id", "'P1' product_id")
    returns = spark.range(101_000).selectExpr(
        "id order_id", "'P1' product_id", "'Late' reason"
    )
    assert (
        joins.orders_with_returns(orders, returns).filter("reason = 'Late'").count()
        == 500
    )


def test_sales_detail_shuffles_only_returned_lines(times_shuffled):
    assert times_shuffled("sales_detail") < 0.3


def test_year_rebuild_shuffles_only_returned_lines(times_shuffled):
    assert times_shuffled("sales_detail_year_rebuild") < 0.5
