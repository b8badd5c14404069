"""Incremental updates to holder contacts from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dialbook.changes.feed import (
    latest_changes,
    filter_newer_than_stored,
    as_baseline_changes,
)
from dialbook.functions.text import clean_phone, is_usable_phone
from dialbook.operators.staging import resolve_output_location
from dialbook.plans.holders import contract_term_columns, is_eligible, with_plan
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import KeyedTable
from dialbook.sources.schemas import CHANGES, HOLDERS
from dialbook.sources.tables import Tables
from dialbook.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_streams,
    run_stream,
)

_DETAIL_COLUMNS = ("nome", "telefone", "plano", "desconto_valor")


def stream_holder_contacts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert eligible holders with a usable phone, plus their plan and price, into ``target/contacts``.

    A holder who no longer qualifies is kept as an unlisted tombstone with only an id and a revision,
    so an older, out-of-order change cannot restore them.
    """
    tables = open_streams(spark, source, pace, CHANGES)
    state_dir = resolve_output_location(spark, target)
    contacts = KeyedTable(state_dir / "contacts", ["id"])
    if not contacts.exists():
        contacts.replace(
            _build_contacts(as_baseline_changes(tables[HOLDERS]), tables, rules).filter(
                "listed"
            )
        )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        if not contacts.has_batch(batch_id):
            newer_changes = filter_newer_than_stored(latest_changes(changes), contacts)
            contacts.merge(_build_contacts(newer_changes, tables, rules), batch_id)

    run_stream(tables[CHANGES], state_dir, pace, upsert_batch)
    return contacts.read().filter("listed").select("id", *_DETAIL_COLUMNS)


def _build_contacts(holders: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    enriched_df = with_plan(holders, tables).withColumns(
        {**contract_term_columns(), "telefone": clean_phone("telefone")}
    )
    qualifies = is_eligible(rules) & is_usable_phone(
        col("telefone"), rules.blocked_phones
    )
    is_listed = qualifies.eqNullSafe(True) & ~col("deleted")
    detail_columns = (
        when(is_listed, col(name)).alias(name) for name in _DETAIL_COLUMNS
    )
    return enriched_df.select(
        "id", *detail_columns, is_listed.alias("listed"), "revision"
    )
