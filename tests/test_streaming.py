"""Tests that streaming output is unaffected by batch boundaries, input order, duplicates and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from dialbook.files import Location
from dialbook.jobs import JOBS
from dialbook.sinks.ledger import Ledger
from dialbook.sinks.table import KeyedTable
from dialbook.sources.schemas import CHANGES, HISTORY, TOPICS, SourceError
from dialbook.streaming.cancellations import stream_cancellation_contacts
from dialbook.streaming.contacts import stream_holder_contacts
from dialbook.streaming.feeds import TriggerConfig
from dialbook.streaming.ingest import stream_history_ingest
from dialbook.streaming.sessions import stream_conversation_sessions
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    change,
    conversation,
    holder,
    collect_rows,
    write_rows,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
NOON = datetime(2024, 5, 1, 12)


def append_source_file(source, table, rows):
    table_dir = Path(source, f"{table}.parquet")
    write_rows(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_batching_duplicates_and_post_write_failures(
    spark, tmp_path, target, monkeypatch, name
):
    tables = generate_edge_case_tables()
    source = write_tables(tmp_path / "source", **{**tables, HISTORY: [], CHANGES: []})
    failed_paths = set()

    def fail_once_in_batch_two(write):
        def write_then_fail(table, rows, batch):
            write_result = write(table, rows, batch)
            if batch == 2 and table.location.path not in failed_paths:
                failed_paths.add(table.location.path)
                raise OSError("power cut")
            return write_result

        return write_then_fail

    def run_with_retries():
        while True:
            try:
                return JOBS[name](
                    spark, source, target, pace=TriggerConfig(files_per_batch=1)
                )
            except StreamingQueryException as error:
                assert "power cut" in str(error)

    monkeypatch.setattr(Ledger, "append", fail_once_in_batch_two(Ledger.append))
    monkeypatch.setattr(KeyedTable, "merge", fail_once_in_batch_two(KeyedTable.merge))
    for row_slices in (
        [slice(0, None, 3), slice(1, None, 3)],
        [slice(2, None, 3), slice(0, None, 2)],
    ):
        for row_slice in row_slices:
            append_source_file(source, HISTORY, tables[HISTORY][row_slice])
            append_source_file(source, CHANGES, tables[CHANGES][row_slice])
        result_df = run_with_retries()
    assert failed_paths
    assert_matches_sql(result_df, source, name)


@pytest.mark.parametrize("name", ["stream_history_ingest", "stream_topic_hourly"])
def test_backlog_is_batched_by_size_and_each_row_is_read_once(
    spark, tmp_path, target, monkeypatch, name
):
    source = write_tables(tmp_path / "source")
    input_row_counts = []
    original_stop = StreamingQuery.stop
    for start_id in (0, 10):
        append_source_file(
            source,
            HISTORY,
            [conversation(id, 1, 1, NOON) for id in range(start_id, start_id + 10)],
        )

    def record_progress_and_stop(query):
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_progress_and_stop)
    JOBS[name](spark, source, target, pace=TriggerConfig(bytes_per_batch=1))
    assert [count for count in input_row_counts if count] == [10, 10]


def test_late_conversation_merges_two_sessions(spark, tmp_path, target):
    def noon_plus(minutes):
        return NOON + timedelta(minutes=minutes)

    source = write_tables(tmp_path / "source")
    append_source_file(
        source,
        HISTORY,
        [
            conversation(10 + minutes, 1, 1, noon_plus(minutes))
            for minutes in (0, 60, 91)
        ],
    )
    assert stream_conversation_sessions(spark, source, target).count() == 3
    append_source_file(
        source,
        HISTORY,
        [conversation(5, 1, 1, noon_plus(30)), conversation(6, 1, 1, noon_plus(-10))],
    )
    assert collect_rows(stream_conversation_sessions(spark, source, target)) == Counter(
        [
            (1, noon_plus(-10), noon_plus(60), 4, 5),
            (1, noon_plus(91), noon_plus(91), 1, 101),
        ]
    )


def test_running_stream_processes_new_files(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source", **{HISTORY: [conversation(1, 1, 1, NOON)]}
    )
    sessions_table = KeyedTable(
        Location(spark, target) / "sessions", ["cliente_id", "session_start"]
    )
    write_rows(tmp_path / "late.parquet", HISTORY, [conversation(2, 1, 1, NOON)])

    def await_batch(batch_id):
        while not (sessions_table.has_batch(batch_id) or future.done()):
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_conversation_sessions,
            spark,
            source,
            target,
            TriggerConfig(interval="1 second"),
        )
        await_batch(0)
        (tmp_path / "late.parquet").rename(
            Path(source, f"{HISTORY}.parquet", "late.parquet")
        )
        await_batch(1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert collect_rows(future.result()) == Counter([(1, NOON, NOON, 2, 1)])


def test_stale_change_does_not_restore_removed_holder(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source", clientes=[holder(1), holder(2), holder(3)]
    )
    earlier = NOON - timedelta(days=1)
    later = NOON + timedelta(days=1)
    for changes, expected_ids in [
        ([change(1, 1, NOON, "D"), change(2, 2, NOON, telefone="")], {3}),
        ([change(3, 1, earlier), change(4, 2, earlier)], {3}),
        ([change(5, 1, later, "I")], {1, 3}),
    ]:
        append_source_file(source, CHANGES, changes)
        assert {
            row.id for row in stream_holder_contacts(spark, source, target).collect()
        } == expected_ids


@pytest.mark.parametrize("order", [(CHANGES, HISTORY), (HISTORY, CHANGES)])
def test_cancellation_join_is_independent_of_arrival_order(
    spark, tmp_path, target, order
):
    source = write_tables(tmp_path / "source")
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)
    event_times = [NOON - week - epsilon, NOON - week, NOON, NOON + epsilon]
    batches_by_table = {
        CHANGES: [[change(1, 1, NOON, status_cliente_id=5)]],
        HISTORY: [
            [conversation(id, 1, 1, event_times[id]) for id in ids]
            for ids in ((0, 1), (2, 3))
        ],
    }
    for table in order:
        for batch in batches_by_table[table]:
            append_source_file(source, table, batch)
            matches_df = stream_cancellation_contacts(spark, source, target)
    assert sorted(row.conversation_id for row in matches_df.collect()) == [1, 2]


def test_redelivered_conversation_keeps_original_validation_result(
    spark, tmp_path, target
):
    rows = [conversation(1, 1, 1, NOON, descricao="kept"), conversation(2, 1, 2, NOON)]
    source = write_tables(tmp_path / "source", **{HISTORY: rows, TOPICS: [{"id": 1}]})
    stream_history_ingest(spark, source, target)
    write_rows(Path(source, f"{TOPICS}.parquet", "part-0.parquet"), TOPICS, [{"id": 2}])
    append_source_file(source, HISTORY, rows)
    verdicts_df = stream_history_ingest(spark, source, target).select("id", "verdict")
    assert sorted(verdicts_df.collect()) == [(1, "accepted"), (2, "bad_topic")]
    assert (
        spark.read.parquet(f"{target}/history/conversation_day=2024-05-01")
        .first()
        .descricao
        == "kept"
    )


def test_stream_rejects_target_with_missing_checkpoint(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source", **{HISTORY: [conversation(1, 1, 1, NOON)]}
    )
    stream_conversation_sessions(spark, source, target)
    target_copy = copytree(
        target, tmp_path / "moved", ignore=ignore_patterns("checkpoint")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        stream_conversation_sessions(spark, source, str(target_copy))


def test_stream_rejects_files_with_missing_column(spark, tmp_path, target):
    pq.write_table(pa.table({"id": [1]}), tmp_path / f"{HISTORY}.parquet")
    with pytest.raises(SourceError, match="column cliente_id is missing"):
        stream_conversation_sessions(spark, str(tmp_path), target)
