"""Publish the contact list partitioned into fixed-size tabs or one tab per city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    regexp_replace,
    substring,
)

from dialbook.files import Location
from dialbook.functions.numbers import integer_divide
from dialbook.functions.text import fold_case_and_accents
from dialbook.operators.ordering import partition_by_page
from dialbook.operators.staging import materialize, resolve_output_location
from dialbook.plans.contacts import LIST_COLUMNS, contact_list
from dialbook.publishing.publish import refresh_sheet
from dialbook.publishing.render import render_text
from dialbook.rules import DEFAULT_RULES, HOLDER, NOT_USED, Rules
from dialbook.sinks.sheet import TAB_COLUMN, Sheet
from dialbook.sources.tables import Source

_FIRST_DATA_ROW = 2


def contact_list_tabs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    tab_size: int = 2000,
) -> DataFrame:
    """Publish the list, sorted by city and name, as tabs 1, 2, ... of up to ``tab_size`` contacts each.

    Returns each contact's tab and row number. The whole sheet is overwritten, so no stale tabs remain
    from an earlier, longer list.
    """
    if tab_size < 1:
        raise ValueError("tab_size must be at least 1")
    # Tab boundaries are computed in a separate pass, so materialize the list to avoid recomputing it.
    contacts_df = materialize(contact_list(spark, source, rules))
    position = col("position")
    numbered_df = partition_by_page(
        contacts_df, ["CIDADE", "NOME", "TIPO", "ID"], tab_size, "position"
    )
    paginated_df = numbered_df.select(
        *LIST_COLUMNS,
        (integer_divide(position, tab_size) + 1).alias(TAB_COLUMN),
        (position % tab_size + _FIRST_DATA_ROW).cast("int").alias("sheet_row"),
    )
    rendered_df = render_text(paginated_df).withColumn(
        "sheet_row", col("sheet_row").cast("int")
    )
    refresh_sheet(
        Sheet(resolve_output_location(spark, target)),
        rendered_df,
        tabbed=True,
        order_by="sheet_row",
    )
    return paginated_df.select(
        "TIPO", "ID", "CIDADE", "NOME", col(TAB_COLUMN).alias("tab_no"), "sheet_row"
    )


def contact_list_by_city(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the list with one tab per city and return summary counts for each city.

    A large city is written by multiple tasks as several files in its folder. Use ``read_city`` to read one city.
    """
    sheet = Sheet(resolve_output_location(spark, target))
    rendered_df = render_text(contact_list(spark, source, rules))
    refresh_sheet(
        sheet,
        rendered_df.hint("rebalance", "CIDADE").withColumn(
            TAB_COLUMN, _city_tab_name(col("CIDADE"))
        ),
        tabbed=True,
    )
    published_df = sheet.read() if sheet.exists() else rendered_df.limit(0)
    return published_df.groupBy("CIDADE").agg(
        count("*").alias("contacts"),
        count_if(col("TIPO") == HOLDER).alias("holders"),
        count_if(col("USO") == NOT_USED).alias("non_users"),
        count_distinct("TELEFONE").alias("phones"),
    )


def read_city(spark: SparkSession, target: str, city: str) -> DataFrame:
    """Read one city's contacts from a list published by city. Pass '' for contacts without a city."""
    (tab,) = spark.range(1).select(_city_tab_name(lit(city))).first()
    return Sheet(Location(spark, target)).read(tab)


def _city_tab_name(city: Column) -> Column:
    """Build a filesystem-safe folder name from a readable slug and a hash of the exact city name."""
    slug = substring(
        regexp_replace(fold_case_and_accents(city), "[^a-z0-9]+", "-"), 1, 40
    )
    return concat(slug, lit("_"), md5(city))
