"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    transform,
    xxhash64,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def whole_text(name: str) -> Column:
    """Cast column ``name`` to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. A null id is in no fold."""
    return (crc32(col(id_column).cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name.lower() in existing:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a column, replacing columns of the same name.

    The struct goes through a generator to stop Spark from inlining it into each field and into downstream filters.
    """
    name = unique_column_name(df, "_fields")
    nested = df.withColumn(name, explode(array(struct)))
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into one struct, so their names cannot collide with an operator's temporary columns."""
    return F.struct(*(col("`" + name.replace("`", "``") + "`") for name in df.columns))


def row_digest(row: Column) -> Column:
    """Hash a row to a deterministic sort key, regardless of its column types."""
    return xxhash64(row.cast("string"))


def unpack_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``pack_row`` struct in column ``row`` and add ``new_columns``, replacing any of the same name."""
    name = unique_column_name(df.select("row.*"), "_added")
    expanded = df.select(
        "row.*",
        F.struct(*(value.alias(field) for field, value in new_columns.items())).alias(
            name
        ),
    )
    return expanded.withColumns(
        {field: col(name)[field] for field in new_columns}
    ).drop(name)
