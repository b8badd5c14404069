"""Date and time helpers. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    to_date,
    trim,
    trunc,
    when,
    year,
)

from dialbook.functions.numbers import integer_divide


def age_on(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in full years on ``as_of``, negative before birth. February 29 falls back to the 28th."""
    years = as_of.year - year(birth_date)
    is_before_birthday = add_months(birth_date, years * 12) > lit(as_of)
    return years - is_before_birthday.cast("int")


def days_until(start: Column | str, end: date) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return datediff(lit(end), start)


def is_before_day(moment: str, cutoff_date: date) -> Column:
    """Check whether a timestamp is before ``cutoff_date``, in a form that allows predicate pushdown."""
    return col(moment) < lit(cutoff_date).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times in a daylight saving gap."""
    return to_date(moment).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(moment)
    )


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return integer_divide(end - start, timedelta(microseconds=1))


def time_slot(moment: Column, slot_duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    elapsed = moment - lit("0001-01-01").cast("timestamp_ntz")
    return integer_divide(elapsed, slot_duration)


def gap_exceeds(start: Column, end: Column, max_gap: timedelta) -> Column:
    """Check whether ``end`` is more than ``max_gap`` after ``start``."""
    return end - start > lit(max_gap)


def parse_day(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_typed_day(text: Column) -> Column:
    """Parse a manually entered date like ``parse_day``, but trim spaces and also accept dd/MM/yyyy."""
    return parse_day(
        regexp_replace(trim(text), r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    )
