"""Validate call sheet headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    levenshtein,
    lit,
    min_by,
    size,
    when,
)

from dialbook.functions.text import normalize_name
from dialbook.sources.schemas import SHEET_ROWS
from dialbook.sources.sheets import CALL_SHEET_COLUMNS
from dialbook.sources.tables import Source, open_tables


def sheet_header_audit(
    spark: SparkSession, source: Source, columns: Sequence[str] = CALL_SHEET_COLUMNS
) -> DataFrame:
    """Report expected columns that are missing, misspelled or duplicated in each tab, with affected row counts.

    ``sheet_read`` uses only the first exact header match, so these problems silently drop data, including
    do-not-call requests. ``typed_as`` is the first header cell that matches after normalization, falling back
    to the first at edit distance 1.
    """
    df = open_tables(spark, source)[SHEET_ROWS]
    tabs_df = df.groupBy("aba").agg(
        min_by("celulas", "linha").alias("header"), (count("*") - 1).alias("row_count")
    )
    name = col("column_name")
    exact_match_count = size(F.filter("header", lambda cell: cell == name))

    def find_fuzzy_match(max_edits: int) -> Column:
        matches = F.filter(
            "header",
            lambda cell: levenshtein(
                normalize_name(cell), normalize_name(name), max_edits
            )
            >= 0,
        )
        return get(matches, 0)

    closest_match = coalesce(find_fuzzy_match(0), find_fuzzy_match(1))
    issue_type = (
        when(exact_match_count > 1, "repeated")
        .when(closest_match.isNull(), "missing")
        .otherwise("misspelt")
    )
    return (
        tabs_df.withColumn(
            "column_name", explode(lit([column.upper() for column in columns]))
        )
        .filter(exact_match_count != 1)
        .select(
            "aba",
            name,
            issue_type.alias("fault"),
            closest_match.alias("typed_as"),
            "row_count",
        )
    )
