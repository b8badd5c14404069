"""Publish to the tabs of a workbook shared with other users and applications."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    count_if,
    length,
    lit,
    posexplode,
    size,
    when,
)

from dialbook.files import Location
from dialbook.operators.staging import resolve_output_location
from dialbook.plans.contacts import contact_list
from dialbook.publishing.publish import refresh_sheet
from dialbook.publishing.render import render_text
from dialbook.publishing.stored_query import (
    DAILY_QUERIES,
    QueryPath,
    list_query_files,
    run_stored_query,
)
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import empty_dataframe
from dialbook.sinks.workbook import WorkbookTab
from dialbook.sources.csv_files import read_csv_tabs
from dialbook.sources.schemas import LIST_SCHEMAS
from dialbook.sources.tables import Source, open_tables

_CELL_SCHEMA = (
    "query_name STRING, row_id BIGINT, column_no INT, column_name STRING, value STRING"
)


def workbook_tab_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    tab: str = "LISTA",
) -> DataFrame:
    """Publish the contact list to one tab of the workbook at ``target`` and return a summary of every tab.

    Other tabs are left unchanged, as is the whole workbook if the list is empty. The source only needs the
    columns used by the contact list.
    """
    workbook_path = resolve_output_location(spark, target).path
    publish_list_tab(spark, source, workbook_path, tab, rules)
    return describe_tabs(spark, workbook_path)


def publish_list_tab(
    spark: SparkSession, source: Source, workbook_path: str, tab: str, rules: Rules
) -> int:
    """Publish the contact list to one tab without reading the others, and return the number of contacts."""
    contacts_df = contact_list(spark, open_tables(spark, source, LIST_SCHEMAS), rules)
    return refresh_sheet(
        WorkbookTab(Location(spark, workbook_path), tab), render_text(contacts_df)
    )


def describe_tabs(spark: SparkSession, workbook_path: str) -> DataFrame:
    """Return each tab's header and the row, non-empty cell and character counts of its data rows."""
    cells = col("celulas")
    is_data_row = col("linha") > 1

    def sum_data_rows(metric: Column) -> Column:
        return F.sum(when(is_data_row, metric).otherwise(0))

    return (
        read_csv_tabs(spark, workbook_path)
        .groupBy(col("aba").alias("tab"))
        .agg(
            F.max(when(~is_data_row, array_join(cells, ","))).alias("header"),
            count_if(is_data_row).alias("data_rows"),
            sum_data_rows(size(array_remove(cells, ""))).alias("filled_cells"),
            sum_data_rows(length(array_join(cells, ""))).alias("characters"),
        )
    )


def stored_query_batch(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    query_folder: QueryPath = DAILY_QUERIES,
) -> DataFrame:
    """Publish each ``NAME.sql`` in a folder to the workbook tab ``NAME`` and return the cells as read back.

    All queries use the same as-of date and are validated before any is published. An empty result leaves its tab
    unchanged and contributes no cells. ``row_id`` is the row's ``ID``, if the query has such a column.
    """
    tables = open_tables(spark, source)
    workbook = resolve_output_location(spark, target)
    files = list_query_files(spark, query_folder)
    results = {
        name: render_text(run_stored_query(spark, tables, file, rules.as_of))
        for name, file in files.items()
    }
    tabs = {name: WorkbookTab(workbook, name) for name in results}
    cell_dfs = [
        _explode_cells(name, tabs[name].read())
        for name, df in results.items()
        if refresh_sheet(tabs[name], df)
    ]
    return reduce(DataFrame.union, cell_dfs, empty_dataframe(spark, _CELL_SCHEMA))


def _explode_cells(query_name: str, df: DataFrame) -> DataFrame:
    header = [name.upper() for name in df.columns]
    positional_df = df.toDF(*(f"cell_{position}" for position in range(len(header))))
    row_id = positional_df[header.index("ID")] if "ID" in header else lit(None)
    cells_df = positional_df.select(
        row_id.try_cast("long").alias("row_id"), posexplode(array("*"))
    )
    return cells_df.select(
        lit(query_name), "row_id", col("pos") + 1, lit(header)[col("pos")], "col"
    )
