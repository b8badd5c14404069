"""Backfill month-end snapshots of the contact list."""

from calendar import monthrange
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, min_by, struct, when

from dialbook.changes.feed import latest_changes
from dialbook.files import Location
from dialbook.functions.dates import is_before_day
from dialbook.operators.concurrency import map_concurrently
from dialbook.operators.staging import materialize, resolve_output_location
from dialbook.plans.contacts import build_contact_list_with_households
from dialbook.plans.service_use import service_conversations
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import StoredTable
from dialbook.sources.schemas import (
    CHANGES,
    HISTORY,
    HOLDERS,
    LIST_SCHEMAS,
    TOPIC_COLUMN,
)
from dialbook.sources.tables import Source, Tables, open_tables

_DEFAULT_BACKFILL_MONTHS = 6


def contact_list_backfill(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Write a contact list snapshot to ``target`` for each month end from ``first`` to ``last``; return their union.

    ``last`` defaults to the as-of date. If ``first`` is omitted, the six latest month ends up to ``last`` are used.
    Holders are reconstructed from the change feed as of each snapshot date, and later conversations are excluded;
    all other tables use their current state. Each snapshot is a separate table, readable with
    ``read_archived_list``, that a rerun overwrites without affecting other snapshots.
    """
    snapshot_dates = _month_ends(first, last or rules.as_of)
    tables = open_tables(spark, source)
    archive = resolve_output_location(spark, target)
    # Scan the history once for all snapshots: usage flags depend only on a holder's earliest or undated use.
    first_use_time = when(
        bool_and(col("data_conversa").isNotNull()), F.min("data_conversa")
    )
    usage_by_holder = service_conversations(tables, rules).groupBy("cliente_id")
    first_uses = materialize(
        usage_by_holder.agg(
            F.min("topic_id").alias(TOPIC_COLUMN), first_use_time.alias("since")
        )
    )
    baseline_holders = materialize(_initial_holders(tables))

    def write_snapshot(snapshot_date: date) -> DataFrame:
        next_day = snapshot_date + timedelta(1)
        changed = latest_changes(
            tables[CHANGES].filter(is_before_day("alterado_em", next_day))
        ).filter(~col("deleted"))
        unchanged = baseline_holders.filter(
            col("until").isNull() | ~is_before_day("until", next_day)
        ).drop("until")
        table_overrides = {
            HOLDERS: unchanged.unionByName(
                materialize(changed.select(*unchanged.columns))
            ),
            HISTORY: first_uses.filter(
                col("since").isNull() | is_before_day("since", next_day)
            ),
        }
        as_of_tables = open_tables(spark, tables, LIST_SCHEMAS).replacing(
            table_overrides
        )
        contacts = build_contact_list_with_households(
            as_of_tables, replace(rules, as_of=snapshot_date)
        ).drop("CLIENTE_ID")
        return _snapshot_table(archive, snapshot_date).replace(
            contacts.select(lit(snapshot_date).alias("as_of"), "*")
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, write_snapshot, snapshot_dates)
    )


def read_archived_list(
    spark: SparkSession, archive: str, snapshot_date: date
) -> DataFrame:
    """Read one month-end snapshot from an archive written by ``contact_list_backfill``."""
    return _snapshot_table(Location(spark, archive), snapshot_date).read()


def _snapshot_table(archive: Location, snapshot_date: date) -> StoredTable:
    return StoredTable(archive / snapshot_date.isoformat())


def _initial_holders(tables: Tables) -> DataFrame:
    """Return baseline holder rows, assumed valid ``until`` their first change.

    Excludes holders whose first change is an insert.
    """
    revision = struct("alterado_em", "alteracao_id")
    first_changes = (
        tables[CHANGES]
        .groupBy(col("cliente_id").alias("id"))
        .agg(
            F.min("alterado_em").alias("until"),
            min_by("operacao", revision).alias("operation"),
        )
    )
    return (
        tables[HOLDERS]
        .join(first_changes, "id", "left")
        .filter(~col("operation").eqNullSafe("I"))
        .drop("operation")
    )


def _month_ends(first: date | None, last: date) -> list[date]:
    years = range(first.year if first else last.year - 1, last.year + 1)
    month_ends = (
        date(year, month, monthrange(year, month)[1])
        for year in years
        for month in range(1, 13)
    )
    dates_in_range = [day for day in month_ends if (first or date.min) <= day <= last]
    if not dates_in_range:
        raise ValueError(f"no month ends from {first} to {last}")
    return dates_in_range if first else dates_in_range[-_DEFAULT_BACKFILL_MONTHS:]
