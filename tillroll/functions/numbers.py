"""Column expressions for parsing numbers and for arithmetic on monetary totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, regexp_replace, try_divide, when

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

_ROUNDING_SCALE = 6


def parse_amount(text: Column) -> Column:
    """Parse an amount after stripping every character except ASCII digits and '.'.

    This handles '$1,234.50' and 'USD 5', but loses signs and exponents: '-5.00' parses as 5.
    """
    return regexp_replace(text, "[^0-9.]", "").try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number with an optional sign, exponent and surrounding spaces.

    Stricter than a cast, which also accepts 'NaN', 'Infinity', '5d' and '0x1p3'.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse optionally signed ASCII digits as integer type `kind`, returning null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_whole_number(text: Column, kind: str = "int") -> Column:
    """Like parse_integer, but also accepts whole values written as '3.0' or '1E2'."""
    # A double represents every int exactly, but not every bigint.
    number = text.try_cast("decimal(38, 18)" if kind == "bigint" else "double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (floor(number) == number), number.try_cast(kind)
    )


def round_total(total: Column) -> Column:
    """Round a sum to remove floating-point error that depends on summation order.

    Use it wherever a sum determines a sign, a tie or a rank.
    """
    return F.round(total, _ROUNDING_SCALE)


def to_cents(total: Column) -> Column:
    """Round a monetary total to two decimal places, rounding half away from zero."""
    return F.round(round_total(total), 2)


def ratio_to_positive(numerator: Column, total: Column) -> Column:
    """Divide `numerator` by `total`, returning null unless `total` is positive."""
    return when(round_total(total) > 0, try_divide(numerator, total))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
