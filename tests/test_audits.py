from datetime import date, datetime, timedelta
from operator import itemgetter

from tests.support.compare import assert_same_rows
from tests.support.files import read_file, build_workbook
from tests.support.tables import (
    make_central_row,
    make_landing_row,
    line,
    read_rows,
    returned,
    write_tables,
)
from tillroll.audits import queries
from tillroll.audits.central import quarantine_central
from tillroll.sources.dataset import Dataset

EARLY = datetime(2015, 1, 1)
LATE = datetime(2017, 1, 1)


def test_detects_duplicate_files_per_format_and_feed(spark, tmp_path):
    csv_text = "A\r\n1\r\n\r\n,\r\n"
    workbook = build_workbook(["A"], [None], [""], [1])
    data_dir = write_tables(
        tmp_path,
        csv_files=[
            make_landing_row("a", "west", csv_text, LATE),
            make_landing_row("b", "west", csv_text, EARLY),
            make_landing_row("B", "west", csv_text, EARLY),
            make_landing_row("c", "south", csv_text),
            *(make_landing_row(path, "west", "A\n") for path in "de"),
            *(make_landing_row(path, "west", "") for path in "fg"),
        ],
        # The last workbook is intentionally truncated.
        workbook_files=[
            make_landing_row("a", "west", workbook, LATE),
            make_landing_row("b", "west", workbook, EARLY),
            make_landing_row("c", "west", build_workbook(["A"])),
            make_landing_row("d", "west", workbook[:100]),
        ],
    )
    expected = [
        ("csv", "a", "ok", 2, "B"),
        ("csv", "b", "ok", 2, "B"),
        ("csv", "B", "ok", 2, None),
        ("csv", "c", "ok", 2, None),
        *(("csv", path, "no_records", 0, None) for path in "de"),
        *(("csv", path, "unreadable", None, None) for path in "fg"),
        ("xlsx", "a", "ok", 1, "b"),
        ("xlsx", "b", "ok", 1, None),
        ("xlsx", "c", "no_records", 0, None),
        ("xlsx", "d", "unreadable", None, None),
    ]
    audit_df = queries.file_intake_audit(spark, data_dir)
    assert_same_rows(audit_df.drop("feed", "size_bytes"), expected)


def test_file_intake_audit_matches_reference_on_sample_data(spark, sample_dir):
    expected, original_paths = [], {}
    for file_format, table in (("csv", "csv_files"), ("xlsx", "workbook_files")):
        for file in sorted(
            read_rows(sample_dir, table), key=itemgetter("arrived_at", "path")
        ):
            path, feed, _, content = file.values()
            records = read_file(file)
            if records is None:
                audit_result = ("unreadable", None, None)
            elif not records:
                audit_result = ("no_records", 0, None)
            else:
                original_path = original_paths.setdefault(
                    (file_format, feed, content), path
                )
                audit_result = (
                    "ok",
                    len(records),
                    None if original_path == path else original_path,
                )
            expected.append((file_format, path, feed, len(content), *audit_result))
    assert_same_rows(queries.file_intake_audit(spark, sample_dir), expected)


def test_header_drift_uses_first_header_per_feed_as_baseline(spark, tmp_path):
    files = [
        make_landing_row("0", "west", "", EARLY),
        make_landing_row(
            "1", "west", "\N{ZERO WIDTH NO-BREAK SPACE}A,B,C\r\n1,2,3", EARLY
        ),
        make_landing_row("2", "west", "A,C,B,D\n", EARLY),
        make_landing_row("3", "west", "A,B,C", LATE),
        make_landing_row("4", "west", "a", LATE),
        make_landing_row("5", "south", "a", LATE),
    ]
    expected = [
        ("west", "A,B,C", 2, EARLY, LATE, 3, 0),
        ("west", "A,C,B,D", 1, EARLY, EARLY, 4, 3),
        ("west", "a", 1, LATE, LATE, 1, 3),
        ("south", "a", 1, LATE, LATE, 1, 0),
    ]
    data_dir = write_tables(tmp_path, csv_files=files)
    assert_same_rows(queries.csv_header_drift(spark, data_dir), expected)


def test_quarantine_stores_full_rows_and_overwrites_on_rerun(spark, tmp_path, database):
    row_with_two_errors = make_central_row(None, sales="n/a")
    unshipped_row = make_central_row("", shipped=(None, None, None), sales=None)
    dataset = Dataset(
        spark,
        write_tables(tmp_path, orders_central=[row_with_two_errors, unshipped_row]),
    )
    for _ in range(2):
        quarantine_central(dataset.feed("central"), f"{database}.quarantine")
    expected = [
        (*row_with_two_errors.values(), reason)
        for reason in ("null_order_id", "bad_sales")
    ]
    assert_same_rows(spark.table(f"{database}.quarantine"), expected)


def test_fuzzy_matches_mistyped_returns_to_purchases(spark, tmp_path):
    purchases = [
        ("AB12", "P1"),
        ("AB12", "P1"),
        ("AB12", "P2"),
        ("AB13", "Q77"),
        ("XY99", "P1"),
    ]
    cases = {
        (" ab12", "p1"): ("proposed", 1, 0, "AB12", "P1"),
        ("AB12", "P3"): ("ambiguous", 2, 1, None, None),
        ("XY9", "P1"): ("proposed", 1, 1, "XY99", "P1"),
        ("XÉY99", "P1"): ("proposed", 1, 1, "XY99", "P1"),
        ("AB12", "Q77"): ("no_match", 0, None, None, None),
        ("YX99", "P1"): ("no_match", 0, None, None, None),
    }
    returns = [
        returned(*ids) for ids in [*cases, ("AB12", "P1"), ("", "P1"), (None, "P1")]
    ]
    order_lines = [line(*ids) for ids in purchases]
    data_dir = write_tables(tmp_path, orders_west=order_lines, order_returns=returns)
    proposals_df = queries.relink_returns(spark, data_dir).drop("received_at")
    assert_same_rows(
        proposals_df, [(*ids, *expected) for ids, expected in cases.items()]
    )


def test_alerts_on_high_low_and_zero_feed_volume(spark, tmp_path):
    daily_volumes = [6] * 28 + [18, 19, 2, 1]
    day_offsets = [
        day for day, volume in enumerate(daily_volumes) for _ in range(volume)
    ]
    order_lines = [line(loaded_at=EARLY + timedelta(day)) for day in day_offsets]
    returns = [returned(at=EARLY + timedelta(len(daily_volumes)))]
    data_dir = write_tables(tmp_path, orders_west=order_lines, order_returns=returns)
    expected = [
        ("west", date(2015, 1, 30), 19, 6.0, "high"),
        ("west", date(2015, 2, 1), 1, 6.0, "low"),
        ("west", date(2015, 2, 2), 0, 6.0, "silent"),
    ]
    assert_same_rows(queries.feed_delivery_alerts(spark, data_dir), expected)
