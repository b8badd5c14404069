"""Incremental updates to the stored contact list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    struct,
    when,
)

from dialbook.changes.feed import latest_changes, filter_newer_than_stored
from dialbook.operators.joins import join_salted
from dialbook.operators.skew import can_broadcast
from dialbook.operators.staging import (
    materialize,
    materialize_with_count,
    resolve_output_location,
)
from dialbook.plans.contacts import (
    LIST_COLUMNS,
    LIST_KEY,
    build_contact_list_with_households,
)
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import DELETE_COLUMN, KeyedTable
from dialbook.sources.schemas import ADDRESSES, CHANGES, DEPENDENTS, HISTORY, HOLDERS
from dialbook.sources.tables import Source, Tables, open_tables


def contact_list_incremental(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the change feed to the contact table at ``target`` and return the added, removed and changed contacts.

    A new target is initialized from the source's contact list. Only households in the feed are rebuilt and only
    changed rows are written, so rerunning with the same feed is a no-op that returns no rows.
    The table has the contact list columns plus ``CLIENTE_ID``. Always use the same ``rules`` for a given target.

    Households are rebuilt from each holder's latest change, including deletes, stored in ``target/_changes``.
    The feed can therefore be split into batches, applied out of order or replayed.
    """
    tables = open_tables(spark, source)
    output_dir = resolve_output_location(spark, target)
    holder_changes = materialize(latest_changes(tables[CHANGES]))
    contact_table = KeyedTable(output_dir, LIST_KEY)
    changes_table = KeyedTable(output_dir / "_changes", ["id"])
    if not contact_table.exists():
        contact_table.replace(build_contact_list_with_households(tables, rules))
    if changes_table.exists():
        changes_table.merge(filter_newer_than_stored(holder_changes, changes_table))
        holder_changes = materialize(
            changes_table.read(matching=holder_changes.select("id"))
        )
    else:
        changes_table.replace(holder_changes)
    affected_ids = holder_changes.select(col("id").alias("CLIENTE_ID"))
    old_contacts = join_salted(
        contact_table.read(), affected_ids, ["CLIENTE_ID"], "left_semi", spread_by="ID"
    )
    new_contacts = build_contact_list_with_households(
        _filter_to_holders(tables, holder_changes.filter(~col("deleted"))), rules
    )
    diff, diff_count = materialize_with_count(_diff_rows(old_contacts, new_contacts))

    before, after = col("old"), col("new")
    if diff_count:
        updates = diff.select(
            coalesce(after, before).alias("row"), after.isNull().alias(DELETE_COLUMN)
        )
        contact_table.merge(updates.select("row.*", DELETE_COLUMN))
    is_update = before.isNotNull() & after.isNotNull()
    changed_cols = (
        when(is_update & ~before[name].eqNullSafe(after[name]), name)
        for name in LIST_COLUMNS
    )
    return diff.select(
        *LIST_KEY,
        when(is_update, "changed")
        .when(after.isNull(), "removed")
        .otherwise("added")
        .alias("change_type"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
        before["TELEFONE"].alias("old_telefone"),
        after["TELEFONE"].alias("new_telefone"),
    )


def _filter_to_holders(tables: Tables, holders: DataFrame) -> Tables:
    """Restrict ``tables`` to the given holders. If their keys can be broadcast, filter related tables at the scan."""
    table_overrides = {HOLDERS: holders}
    for table_name, join_key, holder_key in (
        (HISTORY, "cliente_id", "id"),
        (DEPENDENTS, "cliente_id", "id"),
        (ADDRESSES, "id", "endereco_id"),
    ):
        filter_keys = holders.select(col(holder_key).alias(join_key))
        if can_broadcast(filter_keys):
            table_overrides[table_name] = tables[table_name].join(
                broadcast(filter_keys), join_key, "left_semi"
            )
    return tables.replacing(table_overrides)


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    row = struct(*LIST_COLUMNS, "CLIENTE_ID")
    joined = old.select(*LIST_KEY, row.alias("old")).join(
        new.select(*LIST_KEY, row.alias("new")), [*LIST_KEY], "full"
    )
    return joined.filter(~col("old").eqNullSafe(col("new")))
