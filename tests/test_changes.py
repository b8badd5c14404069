"""Tests for applying the change feed in batches, including out-of-order and replayed batches."""

from datetime import date, datetime

from pyspark.sql.functions import col

from dialbook.changes.backfill import read_archived_list, contact_list_backfill
from dialbook.changes.contacts import contact_list_incremental
from dialbook.changes.holders import holders_merge
from dialbook.files import Location
from dialbook.plans.contacts import LIST_COLUMNS, LIST_KEY, contact_list
from dialbook.sinks.table import KeyedTable
from dialbook.sources.schemas import CHANGES, HISTORY, HOLDERS, TOPICS
from dialbook.sources.tables import open_tables
from tests.support import (
    assert_matches_sql,
    change,
    conversation,
    holder,
    collect_rows,
    write_tables,
)


def test_holders_merge_is_order_independent_and_idempotent(spark, odd, target):
    tables = open_tables(spark, odd)
    for batch_id in (2, 0, 3, 1, 0):
        changes_df = tables[CHANGES].filter(col("alteracao_id") % 4 == batch_id)
        merged_df = holders_merge(
            spark, tables.replacing({CHANGES: changes_df}), target
        )
    assert_matches_sql(merged_df, odd, "holders_merge")


def test_incremental_update_matches_full_rebuild_and_is_idempotent(spark, odd, target):
    tables = open_tables(spark, odd)
    target_table = KeyedTable(Location(spark, target), LIST_KEY)
    rebuilt_rows = collect_rows(
        contact_list(spark, tables.replacing({HOLDERS: holders_merge(spark, odd)}))
    )
    assert not contact_list_incremental(spark, odd, target).isEmpty()
    assert collect_rows(target_table.read().select(*LIST_COLUMNS)) == rebuilt_rows
    assert contact_list_incremental(spark, odd, target).isEmpty()
    assert collect_rows(target_table.read().select(*LIST_COLUMNS)) == rebuilt_rows


def test_stale_update_replayed_after_delete_is_ignored(spark, tmp_path, target):
    update = change(1, 1, datetime(2025, 3, 1), nome="renamed")
    delete = change(2, 1, datetime(2025, 3, 2), "D")
    change_types = []
    for run, event in enumerate([update, delete, update]):
        source = write_tables(
            tmp_path / str(run), **{HOLDERS: [holder(1), holder(2)], CHANGES: [event]}
        )
        change_types.append(
            [
                row.change_type
                for row in contact_list_incremental(spark, source, target).collect()
            ]
        )
    assert change_types == [["changed"], ["removed"], []]
    assert KeyedTable(Location(spark, target), LIST_KEY).read().select(
        "ID"
    ).collect() == [(2,)]


def test_backfill_builds_point_in_time_lists_from_change_feed_and_history(
    spark, tmp_path, target
):
    september = date(2024, 9, 30)
    october = date(2024, 10, 31)
    before_cutoff = datetime(2024, 9, 30, 23, 59, 59)
    after_cutoff = datetime(2024, 10, 1)
    rows_by_table = {
        HOLDERS: [
            holder(id, nome="stored", data_inicio_plano=date(2024, 9, 20))
            for id in range(1, 6)
        ],
        CHANGES: [
            change(1, 2, after_cutoff, "I", nome="new"),
            change(2, 3, after_cutoff, nome="later"),
            change(4, 4, before_cutoff, "D"),
            change(3, 4, before_cutoff, nome="loses the tie"),
            change(5, 6, before_cutoff, nome="gone since"),
            change(6, 6, after_cutoff, "D"),
            change(7, 5, datetime(2025, 3, 1), "I"),
        ],
        HISTORY: [
            conversation(1, 1, 1, after_cutoff),
            conversation(2, 3, 1, None),
            conversation(3, 6, 1, before_cutoff),
        ],
        TOPICS: [{"id": 1}],
    }
    source = write_tables(tmp_path / "source", **rows_by_table)
    snapshots_df = contact_list_backfill(
        spark, source, target, first=september, last=october
    )
    assert sorted(
        snapshots_df.select("as_of", "ID", "NOME", "TEMPO_DE_CASA", "USO").collect()
    ) == [
        (september, 1, "stored", "10 Dias", "N.USOU"),
        (september, 3, "stored", "10 Dias", "USOU"),
        (september, 6, "gone since", " Meses", "USOU"),
        (october, 1, "stored", "2 Meses", "USOU"),
        (october, 2, "new", " Meses", "N.USOU"),
        (october, 3, "later", " Meses", "USOU"),
    ]
    other_source = write_tables(tmp_path / "other", clientes=[holder(9)])
    contact_list_backfill(spark, other_source, target, first=october, last=october)
    assert [
        read_archived_list(spark, target, day).count() for day in (september, october)
    ] == [3, 1]
