"""Render DataFrames as text formatted for Brazilian spreadsheets."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from dialbook.functions.dates import parse_day
from dialbook.functions.formats import (
    date_text,
    money_text,
    parse_number,
    rounded_money_text,
)

# Date columns are formatted as dd/MM/yyyy; money columns use a decimal comma.
DATE_COLUMNS = ("DATA_INICIO_PLANO", "DATA_NASCIMENTO")
MONEY_COLUMNS = ("DESCONTO_VALOR",)


def render_text(
    df: DataFrame,
    date_columns: Collection[str] = DATE_COLUMNS,
    money_columns: Collection[str] = MONEY_COLUMNS,
) -> DataFrame:
    """Convert every column to a string, replacing nulls with ''.

    Any ``date_columns`` and ``money_columns`` present are formatted, whether they are typed or strings.
    Invalid dates and numbers in those columns become '' instead of failing the run.
    """
    # Reference columns by position because a query can return arbitrary column names.
    positional_df = df.toDF(
        *(f"cell_{position}" for position in range(len(df.columns)))
    )
    rendered_columns = []
    for column, field in zip(map(col, positional_df.columns), df.schema):
        if field.name in date_columns:
            formatted = _format_date(column, field.dataType)
        elif field.name in money_columns:
            formatted = _format_money(column, field.dataType)
        else:
            formatted = column.cast("string")
        rendered_columns.append(coalesce(formatted, lit("")).alias(field.name))
    return positional_df.select(*rendered_columns)


def _format_date(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DateType, TimestampNTZType, TimestampType)):
        return date_text(value.cast("date"))
    return date_text(parse_day(value.cast("string")))


def _format_money(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale <= 2
    ):
        return money_text(value)
    if isinstance(data_type, NumericType):
        return rounded_money_text(value.cast("double"))
    return rounded_money_text(parse_number(value.cast("string")))
