"""Portuguese display labels for age, tenure and usage in the contact list."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    floor,
    format_number,
    lit,
    replace,
    when,
)

from dialbook.rules import NOT_USED, USED

# (minimum age, label) for each age band.
AGE_BANDS = (
    (0, "0 a 18"),
    (19, "19 a 34"),
    (35, "35 a 55"),
    (56, "56 a 75"),
    (76, "75+"),
)
INVALID_AGE = "Idade inválida"

_DAYS_PER_MONTH = 30


def age_band(age: Column) -> Column:
    """Return the age band label, or ``INVALID_AGE`` for a null or negative age."""
    band_cases = [when(age >= min_age, label) for min_age, label in reversed(AGE_BANDS)]
    return coalesce(*band_cases, lit(INVALID_AGE))


def tenure_label(days: Column) -> Column:
    """Format tenure as days up to a month, 30-day months (rounded up) up to a year, then whole years.

    A null tenure yields ' Meses' with no number, because users of the list filter on that value.
    """
    months = ceil(days / _DAYS_PER_MONTH)
    return (
        when(days.isNull(), " Meses")
        .when(months > 12, _format_count(floor(months / 12), "Anos"))
        .when(months > 1, _format_count(months, "Meses"))
        .when(days > 1, _format_count(days, "Dias"))
        .otherwise("1 Dia")
    )


def usage_label(has_used: Column) -> Column:
    """Return the label for a usage flag, treating null as not used."""
    return when(has_used, USED).otherwise(NOT_USED)


def _format_count(count: Column, unit: str) -> Column:
    with_separators = replace(format_number(count, 0), lit(","), lit("."))
    return concat(
        when(count < 1000, count.cast("string")).otherwise(with_separators),
        lit(f" {unit}"),
    )
