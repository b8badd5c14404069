"""Brazilian text formats for dates and money."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    dayofmonth,
    java_method,
    lit,
    lpad,
    month,
    replace,
    signum,
    substring,
    when,
)

_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Above this, format_number prints a double's shortest digits instead of its exact value.
_MAX_PLAIN_DOUBLE = 1e13


def date_text(day: Column) -> Column:
    """A date as dd/MM/yyyy, built from its parts so that neither time zone nor year matters."""
    year = F.year(day)
    return concat(
        lpad(dayofmonth(day).cast("string"), 2, "0"),
        lit("/"),
        lpad(month(day).cast("string"), 2, "0"),
        lit("/"),
        when(year.between(0, 999), lpad(year.cast("string"), 4, "0")).otherwise(
            year.cast("string")
        ),
    )


def parse_number(text: Column) -> Column:
    """The double that the text spells in ASCII digits with a decimal point, or null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def money_text(amount: Column) -> Column:
    """An integer or decimal amount with two decimals, a decimal comma and no thousands mark."""
    return _with_decimal_comma(amount.cast("decimal(38,2)").cast("string"))


def rounded_money_text(amount: Column) -> Column:
    """Like ``money_text`` for a double: its exact value is rounded, ties to even. Null if not finite."""
    size = F.abs(amount)
    return _with_decimal_comma(
        when(size < _MAX_PLAIN_DOUBLE, _format_two_decimals(amount)).when(
            size < float("inf"), _format_large_double(amount)
        )
    )


def _format_two_decimals(amount: Column) -> Column:
    return call_function("format_number", amount, lit("0.00"))


def _format_large_double(amount: Column) -> Column:
    """Every digit of a huge double; no decimal type is wide enough, so the JVM expands the whole part."""
    fraction = amount % 1
    cents = _format_two_decimals(F.abs(fraction))
    whole = amount - fraction + when(cents == "1.00", signum(amount)).otherwise(0.0)
    whole_digits = java_method(lit("scala.math.BigDecimal"), lit("exact"), whole)
    return concat(whole_digits, substring(cents, 2, 3))


def _with_decimal_comma(number: Column) -> Column:
    return replace(number, lit("."), lit(","))
