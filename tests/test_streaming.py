from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name, when

from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)
from tests.support.files import read_typed_records, build_workbook
from tests.support.tables import (
    add_rows,
    make_central_row,
    line,
    read_rows,
    returned,
    generate_edge_case_rows,
    write_tables,
)
from tillroll.operators import partitioning
from tillroll.schemas import RETURN
from tillroll.sources.dataset import DECLARED_SCHEMAS
from tillroll.sources.landing import Landing
from tillroll.streaming import orders, queries
from tillroll.streaming.distinct import deduplicate_locally
from tillroll.streaming.returns import find_new_matches, start_returns_match
from tillroll.streaming.sinks import StreamTarget
from tillroll.streaming.sources import StreamingDataset
from tillroll.streaming.workbooks import start_workbook_load

STREAM_STARTERS = {
    "stream_clean_orders": lambda data, target: orders.start_clean_orders(
        data.feed("central"), target
    ),
    "stream_dedup_orders": lambda data, target: orders.start_dedup_orders(
        data.feeds(), target
    ),
    "stream_daily_sales": lambda data, target: orders.start_daily_sales(
        data.feeds(), target
    ),
    "stream_returns_match": lambda data, target: start_returns_match(
        data.feeds(), data.returns(), target
    ),
}


@pytest.fixture
def target(database, tmp_path):
    return StreamTarget(f"{database}.result", str(tmp_path / "checkpoint"))


def simulate_crash_before_commit(target: StreamTarget) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(target.checkpoint) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_dedup_compares_values_not_string_representations(spark, tmp_path):
    profits = [0.0, -0.0, None, None, 0.1 + 0.2, 0.3]
    lines = [line(profit=profit) for profit in profits] + [
        line(order_id) for order_id in ("", None)
    ]
    deduped = queries.stream_dedup_orders(
        spark, write_tables(tmp_path, orders_west=lines)
    )
    assert deduped.count() == 6


def test_local_dedup_emits_hot_row_once_per_partition(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    digest = (
        when(col("id") % 3 > 0, col("id")).otherwise(0).cast("string").cast("binary")
    )
    df = spark.range(300, numPartitions=2).select(digest.alias("digest"))
    digest_counts = deduplicate_locally(df, "digest").groupBy("digest").count()
    assert_same_rows(digest_counts.groupBy("count").count(), [(1, 200), (2, 1)])


@pytest.mark.parametrize("count", [400, 1_200])
def test_rows_per_task_stay_bounded_as_backlog_grows(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.setattr(partitioning, "ROWS_PER_PARTITION", 100)
    original_conf = spark.conf.getAll
    lines = [line(f"O{i}") for i in range(count)]
    deduped = queries.stream_dedup_orders(
        spark, write_tables(tmp_path, orders_west=lines)
    )
    rows_per_task = [
        row["count"] for row in deduped.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == count and max(rows_per_task) < 140
    assert spark.conf.getAll == original_conf


def test_failed_batch_preserves_existing_daily_sales(spark, tmp_path, target):
    data = StreamingDataset(
        spark, write_tables(tmp_path / "tables", orders_west=[line()])
    )
    orders.start_daily_sales(data.feeds(), target).awaitTermination()
    # This file is corrupted on purpose.
    Path(data.location("orders_west"), "part-999.parquet").write_bytes(bytes(100))
    with pytest.raises(StreamingQueryException):
        orders.start_daily_sales(data.feeds(), target).awaitTermination()
    assert_same_rows(
        target.read(spark).select("region", "total_sales"), [("West", 100.0)]
    )


def test_lagging_feed_still_matches_returns(spark, tmp_path, target):
    def day_to_timestamp(day):
        return datetime(2016, 1, 1) + timedelta(day)

    folder = tmp_path / "tables"
    for batch in range(4):
        now = day_to_timestamp(batch * 400)
        add_rows(
            folder,
            orders_central=[make_central_row(loaded_at=now)],
            orders_west=[line("W", loaded_at=now)],
            orders_east=[line("E", loaded_at=now)],
            orders_south=[line(f"S{batch}", loaded_at=day_to_timestamp(batch))],
            order_returns=[returned("S3", at=now)],
        )
    data = StreamingDataset(spark, str(folder), files_per_batch=1)
    start_returns_match(data.feeds(), data.returns(), target).awaitTermination()
    assert_same_rows(
        target.read(spark).select("loaded_at", "received_at"),
        [(day_to_timestamp(3), day_to_timestamp(0))],
    )


def test_batch_scans_only_stored_rows_within_match_window(spark, tmp_path, target):
    folder = tmp_path / "tables"
    for now in (datetime(2015, 1, 1), datetime(2017, 1, 1), datetime(2015, 2, 1)):
        feeds = {
            f"orders_{feed}": [line(loaded_at=now)]
            for feed in ("west", "east", "south")
        }
        central = [make_central_row(loaded_at=now)]
        returns = [returned(at=now)]
        add_rows(folder, orders_central=central, order_returns=returns, **feeds)
    data = StreamingDataset(spark, str(folder), files_per_batch=1)
    query = start_returns_match(data.feeds(), data.returns(), target)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators and target.read(spark).count() == 15
    files = find_new_matches(spark.table(f"{target.table}_arrivals"), 2).inputFiles()
    assert {Path(file).parents[2].name for file in files} == {
        "batch_id=0",
        "batch_id=2",
    }


def test_out_of_order_backlog_is_matched_across_batches(spark, tmp_path):
    tables = generate_edge_case_rows()
    for part in range(6):
        add_rows(
            tmp_path, **{table: tables[table][part::6] for table in DECLARED_SCHEMAS}
        )
    matched = queries.stream_returns_match(spark, str(tmp_path))
    assert (
        len(
            {
                Path(file).parent
                for (file,) in matched.select(input_file_name()).collect()
            }
        )
        > 1
    )
    assert_matches_sql(matched, queries.stream_returns_match, str(tmp_path))


def test_match_window_ignores_dst_transitions(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    loaded_at = datetime(2018, 1, 15)
    window = timedelta(90)
    epsilon = timedelta(microseconds=1)
    in_window = [loaded_at - window, loaded_at + window]
    timestamps = [
        *in_window,
        loaded_at - window - epsilon,
        loaded_at + window + epsilon,
    ]
    data_dir = write_tables(
        tmp_path,
        orders_west=[line(loaded_at=loaded_at)],
        order_returns=[returned(at=timestamp) for timestamp in timestamps],
    )
    matched = queries.stream_returns_match(spark, data_dir).select("received_at")
    assert_same_rows(matched, [(timestamp,) for timestamp in in_window])


def test_skew_join_splits_key_that_becomes_hot_in_later_batch(
    spark, tmp_path, target, configure
):
    data = StreamingDataset(
        spark, write_tables(tmp_path / "tables", order_returns=[returned()])
    )
    start_returns_match(data.feeds(), data.returns(), target).awaitTermination()
    for feed in ("west", "east", "south"):
        add_rows(
            data.folder,
            **{f"orders_{feed}": [line(sales=amount) for amount in range(3_000)]},
        )
    start_returns_match(data.feeds(), data.returns(), target).awaitTermination()
    assert target.read(spark).count() == 9_000

    size_options = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure({f"spark.sql.adaptive.{option}": "4k" for option in size_options})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    matched = find_new_matches(spark.table(f"{target.table}_arrivals"), 1)
    assert "skew=true" in get_physical_plan(matched, executed=True)


def test_workbooks_in_landing_folder_are_loaded_exactly_once(
    spark, tmp_path, target, database
):
    folder = tmp_path / "returned goods"
    unreadable_table = f"{database}.unreadable"
    folder.mkdir()

    def upload_and_ingest(**files):
        for name, content in files.items():
            (folder / f"{name} upload.xlsx").write_bytes(content)
        stream = Landing(str(folder)).file_stream(spark.readStream)
        query = start_workbook_load(stream, RETURN, target, unreadable_table)
        query.awaitTermination()
        assert len(query.lastProgress.stateOperators) == 1

    first = build_workbook(["Order ID"], ["A"], ["A"])
    second = build_workbook(["Order ID"], ["A"], ["B"])
    # One upload is truncated on purpose.
    upload_and_ingest(first=first, copy=first, damaged=first[:50])
    simulate_crash_before_commit(target)
    upload_and_ingest(again=first, second=second)

    assert_same_rows(target.read(spark).select("order_id"), ["A", "A", "A", "B"])
    assert [row.path for row in spark.table(unreadable_table).collect()] == [
        f"file:{folder}/damaged upload.xlsx"
    ]


def test_sample_workbooks_are_deduplicated_by_content(spark, sample_dir):
    uploads = {
        file["content"]: file for file in read_rows(sample_dir, "workbook_files")
    }
    records = read_typed_records(list(uploads.values()), "returns", RETURN)
    expected = [map(record.get, RETURN.names) for record in records]
    assert_same_rows(queries.stream_return_workbooks(spark, sample_dir), expected)


def test_starting_stream_preserves_session_config(spark, tangled_dir):
    original_conf = spark.conf.getAll
    queries.stream_daily_sales(spark, tangled_dir)
    assert spark.conf.getAll == original_conf
