"""Maintain the current holder table and its SCD Type 2 history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from dialbook.changes.feed import (
    is_delete,
    latest_changes,
    filter_newer_than_stored,
    as_baseline_changes,
)
from dialbook.operators.ordering import (
    next_non_null,
    previous_non_null,
    sum_preceding,
    with_running_columns,
)
from dialbook.operators.staging import resolve_output_location
from dialbook.sinks.table import KeyedTable, StoredTable
from dialbook.sources.schemas import CHANGES, HOLDER_ATTRIBUTES, HOLDERS
from dialbook.sources.tables import Source, open_tables

_STATE_COLUMNS = ("status_cliente_id", "forma_pagamento_id", "plano_id")


def holders_merge(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into the holder table at ``target`` and return the non-deleted holders.

    A new target is initialized from the source's holders. The table stores each holder's latest revision,
    with tombstones for deletes, so the feed can be replayed or applied in batches in any order.
    """
    tables = open_tables(spark, source)
    table = KeyedTable(resolve_output_location(spark, target), ["id"])
    holder_changes = latest_changes(tables[CHANGES])
    if table.exists():
        holder_changes = filter_newer_than_stored(holder_changes, table)
    else:
        table.replace(as_baseline_changes(tables[HOLDERS]))
    table.merge(holder_changes)
    last_change_id = col("revision.alteracao_id").alias("last_alteracao_id")
    return (
        table.read()
        .filter(~col("deleted"))
        .select("id", *HOLDER_ATTRIBUTES, last_change_id)
    )


def holder_state_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite ``target`` with the SCD Type 2 history of each holder's status, payment method and plan.

    A version ends when the next one begins or the holder is deleted; ``valid_to`` is null for the current version.
    When a holder has several changes with the same timestamp, only the one with the highest change id is used.
    """
    changes = open_tables(spark, source)[CHANGES]
    state_fields = (
        when(~is_delete(), col(name)).alias(name) for name in _STATE_COLUMNS
    )
    states = changes.groupBy("cliente_id", col("alterado_em").alias("valid_from")).agg(
        max_by(
            struct((~is_delete()).alias("alive"), *state_fields), "alteracao_id"
        ).alias("state")
    )
    partition_cols = ["cliente_id"]
    order_cols = ["valid_from"]
    state = col("state")
    states_with_previous = with_running_columns(
        states,
        partition_cols,
        order_cols,
        {"previous": previous_non_null(state)},
        keys_like=changes,
    )
    transitions = states_with_previous.filter(~state.eqNullSafe(col("previous"))).drop(
        "previous"
    )
    window_cols = {
        "valid_to": next_non_null(col("valid_from")),
        "earlier": sum_preceding(state["alive"].cast("int")),
    }
    versions = with_running_columns(
        transitions, partition_cols, order_cols, window_cols, keys_like=changes
    ).filter(state["alive"])
    history = versions.select(
        "cliente_id",
        (col("earlier") + 1).cast("int").alias("version"),
        *(state[name].alias(name) for name in _STATE_COLUMNS),
        "valid_from",
        "valid_to",
    )
    return StoredTable(resolve_output_location(spark, target)).replace(history)
