from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from tillroll.functions import dates, numbers, text
from tillroll.plans import notes

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against an {input: expected} mapping."""

    def check_cases(expression, cases: dict, schema: str = "value string"):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = spark.createDataFrame(inputs, schema)
        results = df.select(expression(*map(col, df.columns))).collect()
        assert {key: row[0] for key, row in zip(cases, results, strict=True)} == cases

    return check_cases


def test_date_from_parts_returns_null_for_invalid_or_missing_parts(check):
    cases = {
        (2020, 3, 7): date(2020, 3, 7),
        (2020, 2, 29): date(2020, 2, 29),
        (1, 1, 1): date.min,
        (9999, 12, 31): date.max,
    }
    invalid = [(2021, 2, 29), (1900, 2, 29), (2020, 4, 31), (2020, 13, 1), (2020, 1, 0)]
    invalid += [
        (2020, None, 7),
        (None, 1, 1),
        (0, 1, 1),
        (10_000, 1, 1),
        (2020, 1, -(2**31)),
    ]
    check(dates.date_from_parts, cases | dict.fromkeys(invalid), "y int, m int, d int")


def test_parse_iso_date_requires_complete_valid_date(check):
    invalid = [
        "2016",
        "2016-3-5",
        "2015-02-29",
        "0000-01-01",
        "03/15/2016",
        "2016-03-05\n",
        None,
    ]
    check(
        dates.parse_iso_date, {"2016-03-05": date(2016, 3, 5)} | dict.fromkeys(invalid)
    )


def test_date_from_day_count_ignores_time_of_day(check):
    cases = {
        42005.0: date(2015, 1, 1),
        42005.99: date(2015, 1, 1),
        2.0: date(1900, 1, 1),
    }
    check(dates.date_from_day_count, cases | {1e30: None, 3e6: None}, "days double")


def test_days_between_can_be_negative(check):
    cases = {
        (date(2015, 12, 30), date(2016, 1, 2)): 3,
        (date(2019, 3, 10), date(2019, 3, 8)): -2,
        (date(2019, 3, 10), None): None,
    }
    check(dates.days_between, cases, "start date, end date")


def test_epoch_micros_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2018, 3, 11, 2, 30, 0, 7)
    check(
        dates.epoch_micros,
        {dst_gap_time: 1_520_735_400_000_007},
        "moment timestamp_ntz",
    )


def test_parse_amount_keeps_only_digits_and_decimal_points(check):
    cases = {
        "$1,234.50": 1234.5,
        "-5.00": 5,
        "(5.00)": 5,
        "1.234,50": 1.2345,
        "1.0E7": 1.07,
    }
    cases |= {"12.": 12, ".5": 0.5} | dict.fromkeys(
        ["n/a", "1.2.3", "", ".", "１２", None]
    )
    check(numbers.parse_amount, cases)


def test_parse_number_accepts_only_decimal_and_scientific_notation(check):
    cases = {" -5.00 ": -5, "+1.25E1": 12.5, "12.": 12, ".5": 0.5}
    invalid = [
        "USD 5",
        "1,200.50",
        "NaN",
        "Infinity",
        "5d",
        "0x1p3",
        "\t5",
        "5\n",
        "１２",
        "1e",
        "",
    ]
    check(numbers.parse_number, cases | dict.fromkeys(invalid))


def test_parse_whole_number_accepts_decimal_notation(check):
    cases = {" 3 ": 3, "-3": -3, "+3": 3, "3.0": 3, "1E2": 100, "2147483647": 2**31 - 1}
    check(
        numbers.parse_whole_number,
        cases | dict.fromkeys(["3.5", "two", "2147483648", "1e999"]),
    )


def test_rounding_and_ratios_tolerate_floating_point_error(check):
    check(
        numbers.to_cents,
        {1.005: 1.01, 1.0049999999999997: 1.01, 1.0049: 1.0},
        "total double",
    )
    cases = {
        (1.0, 4.0): 0.25,
        (1.0, 0.1 + 0.2 - 0.3): None,
        (1.0, -1.0): None,
        (1.0, 0.0): None,
    }
    check(numbers.ratio_to_positive, cases, "part double, total double")


def test_notes_split_at_every_hyphen(check):
    cases = {
        "a - b": ("a ", "b"),
        "a": ("a", None),
        "a-b - c": ("a", "b"),
        "a -": ("a ", ""),
        "a -\tb ": ("a ", "\tb"),
        "a – b": ("a – b", None),
        "": ("", None),
        None: (None, None),
    }
    check(
        lambda value: struct(
            notes.extract_free_text(value), notes.extract_approver(value)
        ),
        cases,
    )


def test_clauses_keep_hyphenated_words_and_drop_approver(check):
    # The names are fictional.
    cases = {
        "Re-taped  carton, torn (case 12) - Ann Lee-Park": [
            "re-taped carton",
            "torn",
            "case",
        ],
        "déjà signalé\n退货": ["déjà signalé", "退货"],
        "42": [],
    }
    check(notes.clauses, cases)


def test_labels_are_lowercased_and_trimmed(check):
    check(
        text.folded_label,
        {" Wrong ITEM ": "wrong item", "  ": None, "\t": "\t", None: None},
    )
