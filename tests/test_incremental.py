from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, raise_error, when

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)
from tests.support.tables import add_rows, line, returned, write_tables
from tillroll.incremental import current_orders, queries, return_status, running_totals
from tillroll.incremental.arrivals import process_new_files
from tillroll.incremental.changes import publish_changes
from tillroll.incremental.keyed_table import compact_tables
from tillroll.incremental.ledger import Ledger
from tillroll.incremental.year_rebuild import publish_by_year, rebuild_year
from tillroll.plans.sales_data import SalesData
from tillroll.streaming.sources import StreamingDataset

JANUARY, FEBRUARY, MARCH = (datetime(2017, month, 1) for month in (1, 2, 3))


def merge_orders(increment, lines, returns):
    current_orders.merge_delivery(increment, lines)


parametrize_merges = pytest.mark.parametrize(
    ("change", "current", "query"),
    [
        (merge_orders, current_orders.current_lines, queries.order_lines_upsert),
        (
            return_status.merge_arrivals,
            return_status.current_status,
            queries.late_returns_merge,
        ),
        (
            running_totals.add_arrivals,
            running_totals.current_totals,
            queries.incremental_regional_totals,
        ),
    ],
    ids=["orders", "return status", "totals"],
)


@parametrize_merges
def test_late_data_survives_restart_and_compaction(
    spark, database, tmp_path, change, current, query
):
    initial_tables = {
        "orders_west": [line(loaded_at=MARCH)],
        "order_returns": [returned(at=MARCH)],
    }
    data = StreamingDataset(spark, write_tables(tmp_path, **initial_tables))
    streams = {"loaded_at": data.lines(), "received_at": data.returns()}
    process_new_files(Ledger(spark, database), change, streams)

    def fail_in_second_window(increment, *inputs):
        change(increment, *inputs)
        if increment.number == 3:
            raise InterruptedError

    add_rows(
        tmp_path,
        orders_east=[line("lagging feed", loaded_at=FEBRUARY)],
        orders_west=[
            line("same moment", loaded_at=MARCH),
            line(sales=7, loaded_at=MARCH),
        ],
        order_returns=[returned(at=JANUARY), returned("lagging feed", at=JANUARY)],
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        process_new_files(
            Ledger(spark, database), fail_in_second_window, streams, increments=2
        )
    ledger = Ledger(spark, database)
    process_new_files(ledger, change, streams, increments=1, most_writes=2)

    assert_matches_sql(current(ledger), query, data.folder)
    assert {len(ledger.live_writes(table)) for table in ledger.table_keys} == {1}


@parametrize_merges
def test_increment_prunes_unaffected_buckets(
    spark, database, tmp_path, change, current, query
):
    ids = [f"O{i}" for i in range(40)]
    tables = {
        "orders_west": list(map(line, ids)),
        "order_returns": list(map(returned, ids)),
    }
    data = SalesData(spark, write_tables(tmp_path, **tables))
    ledger = Ledger(spark, database)
    ledger.apply("history", change, data.lines(), data.returns())

    # Temporarily corrupt the files without the changed order, so reading one fails the increment.
    files = Path(ledger.folder.location.removeprefix("file:")).glob(
        "*/write_id=*/*_*.parquet"
    )
    unaffected_files = [
        file
        for file in files
        if "O1" not in pq.read_table(file)["order_id"].to_pylist()
    ]
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    replayed_dfs = [
        df.filter("order_id = 'O1'") for df in (data.lines(), data.returns())
    ]
    ledger.apply("one order again", change, *replayed_dfs)
    for file, content in original_contents.items():
        file.write_bytes(content)

    add_rows(tmp_path, orders_west=[line("O1")], order_returns=[returned("O1")])
    assert len(unaffected_files) >= 3
    assert_matches_sql(current(ledger), query, data.folder)


@parametrize_merges
def test_batches_apply_once_despite_failure_and_replay(
    spark, database, tangled_dir, change, current, query
):
    data = SalesData(spark, tangled_dir)

    def get_batch(batch_id):
        in_batch = pmod(F.hash("*"), lit(3)) == batch_id
        return data.lines().filter(in_batch), data.returns().filter(in_batch)

    def fail_after_write(increment, *inputs):
        change(increment, *inputs)
        raise InterruptedError

    Ledger(spark, database).apply("first", change, *get_batch(0))
    with pytest.raises(InterruptedError):
        Ledger(spark, database).apply("second", fail_after_write, *get_batch(1))

    # A new database at the same location simulates a new session with an in-memory catalog.
    location = spark.catalog.getDatabase(database).locationUri
    database = f"{database}_reopened"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    resumed_ledger = Ledger(spark, database, buckets=7)
    assert resumed_ledger.applied == ["first"]
    for name, batch_id in [("third", 2), ("first", 0), ("second", 1), ("second", 1)]:
        resumed_ledger.apply(name, change, *get_batch(batch_id))
    assert_matches_sql(current(Ledger(spark, database)), query, tangled_dir)


def test_upserts_corrections_and_quarantines_missing_keys(spark, database, tmp_path):
    data = StreamingDataset(spark, write_tables(tmp_path))
    ledger = Ledger(spark, database)

    def ingest(*rows):
        add_rows(tmp_path, orders_west=list(rows))
        process_new_files(
            ledger, current_orders.merge_delivery, {"loaded_at": data.lines()}
        )
        return current_orders.current_lines(ledger).select("order_id", "sales")

    assert ingest().isEmpty()
    same_key_lines = [
        line("A", sales=amount, loaded_at=JANUARY) for amount in (1, 2, 2)
    ]
    current_df = ingest(
        *same_key_lines, line("B", loaded_at=JANUARY), line("", loaded_at=JANUARY)
    )
    assert_same_rows(current_df, [("A", 1.0), ("A", 2.0), ("B", 100.0)])

    corrected = [("A", 5.0), ("B", 100.0)]
    assert_same_rows(ingest(line("A", sales=5, loaded_at=FEBRUARY)), corrected)
    assert ledger.read(current_orders.QUARANTINE_TABLE).count() == 1

    ledger.apply("compaction", compact_tables)
    all_lines_df = SalesData(spark, data.folder).lines()
    ledger.apply("everything sent again", current_orders.merge_delivery, all_lines_df)
    assert_same_rows(ingest(), corrected)


def test_return_is_pending_until_order_line_arrives(spark, database, tmp_path):
    data = StreamingDataset(spark, write_tables(tmp_path))
    ledger = Ledger(spark, database)

    def ingest(**tables):
        add_rows(tmp_path, **tables)
        streams = {"loaded_at": data.lines(), "received_at": data.returns()}
        process_new_files(ledger, return_status.merge_arrivals, streams)

    expected = [("O1", "P1", 1, "Yes", "Defective", JANUARY)]
    ingest(order_returns=[returned(at=JANUARY)])
    assert return_status.current_status(ledger).isEmpty()
    assert_same_rows(return_status.waiting_returns(ledger), expected)

    ingest(orders_west=[line(loaded_at=MARCH)])
    assert_same_rows(return_status.current_status(ledger), expected)
    assert return_status.waiting_returns(ledger).isEmpty()


def test_reads_stored_rows_without_shuffle(spark, database, tangled_dir, configure):
    ledger = Ledger(spark, database)
    ledger.apply(
        "all", current_orders.merge_delivery, SalesData(spark, tangled_dir).lines()
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Exchange" not in get_physical_plan(current_orders.current_lines(ledger))


def test_rebuild_year_leaves_other_partitions_unchanged(spark, database, tmp_path):
    def make_order_lines(order_id):
        order_dates = [date(2016, 5, 1), date(2017, 5, 1), None]
        return [line(order_id, order_date=order_date) for order_date in order_dates]

    def get_other_partition_mtimes():
        files = [
            Path(uri.removeprefix("file://")) for uri in spark.table(table).inputFiles()
        ]
        return {
            file: file.stat().st_mtime_ns
            for file in files
            if "=2017" not in file.parent.name
        }

    table = f"{database}.sales_detail"
    data = SalesData(
        spark, write_tables(tmp_path, orders_west=make_order_lines("early"))
    )
    publish_by_year(data.feeds(), data.returns(), table)
    original_mtimes = get_other_partition_mtimes()
    add_rows(tmp_path, orders_west=make_order_lines("late"))

    expected = [("early", 2016), ("early", 2017), ("early", None), ("late", 2017)]
    for _ in range(2):
        rebuild_year(data.feeds(), data.returns(), table, 2017)
        assert_same_rows(
            spark.table(table).select("order_id", "year_of_sale"), expected
        )
    assert len(original_mtimes) == 2 and get_other_partition_mtimes() == original_mtimes


def test_failed_rebuild_preserves_existing_partition(spark, database, tmp_path):
    data = SalesData(spark, write_tables(tmp_path, orders_west=[line()]))
    table = f"{database}.d"
    publish_by_year(data.feeds(), data.returns(), table)
    failing_expr = when(col("sales") > 0, raise_error("broken")).otherwise(col("state"))
    feeds = data.feeds() | {"west": data.feed("west").withColumn("state", failing_expr)}
    with pytest.raises(Exception, match="broken"):
        rebuild_year(feeds, data.returns(), table, 2016)
    assert_same_rows(
        spark.table(table).select("order_id", "year_of_sale"), [("O1", 2016)]
    )


def test_publish_changes_compares_all_columns_and_is_idempotent(spark, database):
    old_table, new_table, changes_table = (
        f"{database}.{name}" for name in ("old", "new", "changes")
    )
    spark.sql("VALUES (1, 'a'), (1, 'a'), (2, NULL) AS t(n, note)").write.saveAsTable(
        old_table
    )
    spark.sql("VALUES ('b', 1), (NULL, 2), (NULL, 2) AS t(note, n)").write.saveAsTable(
        new_table
    )
    for _ in range(2):
        publish_changes(spark, old_table, new_table, changes_table)
    expected = [("a", 1, "delete", 2), ("b", 1, "insert", 1), (None, 2, "insert", 1)]
    assert_same_rows(spark.table(changes_table), expected)
