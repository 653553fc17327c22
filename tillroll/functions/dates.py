"""Column expressions for building, parsing and comparing dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    trunc,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Spreadsheet serial dates count days from this epoch. The bounds are 0001-01-01 and 9999-12-31.
_SPREADSHEET_EPOCH = "1899-12-30"
_SPREADSHEET_SERIAL_BOUNDS = (-693_593, 2_958_465)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or return null unless the parts form a valid date in years 1 to 9999."""
    year, month, day = (part.try_cast("int") for part in (year, month, day))
    first_of_month = when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )
    return when(
        day.between(1, dayofmonth(last_day(first_of_month))),
        date_add(first_of_month, day - 1),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. A plain cast would also accept '2016' or '2016-3'."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def date_from_day_count(days: Column) -> Column:
    """Convert a spreadsheet serial number to a date, dropping the fractional time of day."""
    whole_days = floor(days)
    epoch = lit(_SPREADSHEET_EPOCH).cast("date")
    return when(
        whole_days.between(*_SPREADSHEET_SERIAL_BOUNDS),
        date_add(epoch, whole_days.try_cast("int")),
    )


def days_between(start: Column, end: Column) -> Column:
    """Return the calendar days from `start` to `end`, negative if `end` is earlier."""
    return datediff(end, start)


def year_of(date: Column) -> Column:
    """Return the calendar year of a date or timestamp."""
    return F.year(date)


def month_start(date: Column) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def month_index(date: Column) -> Column:
    """Return a sequential month index, so that differences are whole calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def epoch_micros(moment: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to Unix epoch microseconds, regardless of the session time zone."""
    # timestamp_diff would interpret both operands in the session time zone; subtraction does not.
    elapsed = moment - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18, 6)") * 1_000_000).cast("bigint")
