"""Publish the contact list and the call sheets."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dialbook.operators.staging import resolve_output_location
from dialbook.plans.contacts import contact_list
from dialbook.publishing.render import render_text
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.sheet import Sheet
from dialbook.sinks.workbook import WorkbookTab
from dialbook.sources.sheets import sheet_read
from dialbook.sources.tables import Source

log = logging.getLogger(__name__)


def contact_list_publish(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the sheet at ``target`` with the rendered contact list and return the sheet's contents.

    The previous version stays readable until the new one is committed, and is retained if the new list
    is empty or the run is interrupted. ``dialbook.publishing.runs`` wraps this for unattended use.
    """
    return publish(contact_list(spark, source, rules), target)


def sheet_render_publish(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the names, dates and prices entered in the call sheets, using the contact list's formats."""
    df = sheet_read(
        spark,
        source,
        ("nome", "data_inicio_plano", "data_nascimento", "desconto_valor"),
    )
    return publish(df.toDF(*map(str.upper, df.columns)), target)


def publish(df: DataFrame, target: str | None = None) -> DataFrame:
    """Render a DataFrame as text, overwrite the sheet at ``target``, and return the sheet's contents."""
    sheet = Sheet(resolve_output_location(df.sparkSession, target))
    rendered_df = render_text(df)
    refresh_sheet(sheet, rendered_df)
    return sheet.read() if sheet.exists() else rendered_df.limit(0)


def refresh_sheet(
    sheet: Sheet | WorkbookTab, rendered_df: DataFrame, **layout_options: bool | str
) -> int:
    """Call ``replace`` on a sheet or workbook tab, log the outcome, and return the number of rows written."""
    row_count = sheet.replace(rendered_df, **layout_options)
    if row_count:
        header = ", ".join(
            sheet.current()["header"] if layout_options else rendered_df.columns
        )
        log.info(
            "Published %d rows to %s with the columns %s",
            row_count,
            sheet.location.path,
            header,
        )
    else:
        log.warning(
            "There are no rows to publish; %s stays as it was", sheet.location.path
        )
    return row_count
