"""Arithmetic operations that have no Column operator."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def integer_divide(dividend: Column, divisor: int | timedelta) -> Column:
    """Perform exact integer division on an integer or interval, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))
