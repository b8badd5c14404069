"""Streaming join of cancellations to the conversations that preceded them."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, to_date
from pyspark.sql.types import StructType

from dialbook.changes.feed import is_delete
from dialbook.functions.dates import month_start, time_slot
from dialbook.operators.concurrency import map_concurrently
from dialbook.operators.joins import join_many_to_many
from dialbook.operators.staging import materialized, resolve_output_location
from dialbook.plans.service_use import get_conversations
from dialbook.rules import CANCELLED_STATUS
from dialbook.sinks.ledger import BATCH_COLUMN, Ledger
from dialbook.sources.schemas import CHANGES, HISTORY
from dialbook.sources.tables import Tables
from dialbook.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_streams,
    run_stream,
)

_SIDES = ("cancellations", "conversations")

_MATCH_SCHEMA = """
    alteracao_id BIGINT, conversation_id BIGINT, cliente_id BIGINT,
    alterado_em TIMESTAMP_NTZ, data_conversa TIMESTAMP_NTZ, topic_id BIGINT, month DATE
"""


def stream_cancellation_contacts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    cancelled_status: int = CANCELLED_STATUS,
    lead_up: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Join each cancellation to its holder's preceding conversations and append to ``target/matches``.

    A conversation matches if it falls within the ``lead_up`` lookback window. Both sides are persisted
    on arrival, and a match is written in the first batch where both rows exist, with no limit on lateness.
    """
    tables = open_streams(spark, source, pace, CHANGES, HISTORY)
    state_dir = resolve_output_location(spark, target)
    events = _union_event_streams(tables, cancelled_status)
    detail_columns = ["cliente_id", "moment", "topic_id", "day"]
    ledgers = {
        side: Ledger(
            state_dir / side,
            events.drop("side").schema,
            ["id"],
            "month",
            detail_columns,
        )
        for side in _SIDES
    }
    matches = Ledger(
        state_dir / "matches",
        StructType.fromDDL(_MATCH_SCHEMA),
        ["alteracao_id", "conversation_id"],
        "month",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_side(side: str) -> None:
            ledgers[side].append(
                batch_df.filter(col("side") == side).drop("side"), batch_id
            )

        map_concurrently(spark, append_side, ledgers)
        days = _days_within_range(
            (row.day for row in batch_df.select("day").distinct().collect()), lead_up
        )
        months = {day.replace(day=1) for day in days}
        cancellations, conversations = (
            ledgers[side].recall(months).filter(_date_pushdown_filter(days))
            for side in _SIDES
        )
        is_new = col(BATCH_COLUMN) == batch_id
        # Materializing gives Spark size statistics, so a small set of new cancellations joins without a shuffle.
        with materialized(cancellations.filter(is_new)) as new_cancellations:
            matched_df = _join_preceding_conversations(
                new_cancellations, conversations, lead_up
            )
            if batch_id > 0:
                matched_df = matched_df.union(
                    _join_preceding_conversations(
                        cancellations.filter(~is_new),
                        conversations.filter(is_new),
                        lead_up,
                    )
                )
            with materialized(matched_df) as staged_df:
                matches.append(staged_df, batch_id)

    run_stream(events, state_dir, pace, process_batch)
    return matches.read().drop("month", BATCH_COLUMN)


def _union_event_streams(tables: Tables, cancelled_status: int) -> DataFrame:
    """Union both streams so they share one checkpoint. The ``side`` column identifies each row's source."""
    cancellations = tables[CHANGES].filter(
        (col("status_cliente_id") == cancelled_status) & ~is_delete()
    )
    conversations = get_conversations(tables).dropna(
        subset=["cliente_id", "data_conversa"]
    )
    return (
        cancellations.select(
            lit(_SIDES[0]), "alteracao_id", "cliente_id", "alterado_em", lit(None)
        )
        .union(
            conversations.select(
                lit(_SIDES[1]), "id", "cliente_id", "data_conversa", "topic_id"
            )
        )
        .toDF("side", "id", "cliente_id", "moment", "topic_id")
        .withColumns({"day": to_date("moment"), "month": month_start("moment")})
    )


def _days_within_range(days: Iterable[date], max_offset: timedelta) -> set[date]:
    """Return all dates that may contain a timestamp within ``max_offset`` of ``days``, clipped to valid dates."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-max_offset.days - 1, max_offset.days + 2)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _date_pushdown_filter(days: set[date]) -> Column:
    """Build a pushdown predicate covering the earliest to latest date of each month in ``days``."""
    days_by_month = (
        list(group)
        for _, group in groupby(sorted(days), lambda day: day.replace(day=1))
    )
    return reduce(
        or_,
        (
            col("day").between(month_days[0], month_days[-1])
            for month_days in days_by_month
        ),
        lit(False),
    )


def _join_preceding_conversations(
    cancellations: DataFrame, conversations: DataFrame, lead_up: timedelta
) -> DataFrame:
    """Run the range join as an equi-join on holder and time bucket; each lookback spans two ``lead_up`` buckets."""
    time_bucket = time_slot(col("moment"), lead_up)
    bucketed_cancellations = cancellations.select(
        col("id").alias("alteracao_id"),
        "cliente_id",
        col("moment").alias("alterado_em"),
        "month",
        explode(array(time_bucket - 1, time_bucket)).alias("slot"),
    )
    bucketed_conversations = conversations.select(
        col("id").alias("conversation_id"),
        "cliente_id",
        col("moment").alias("data_conversa"),
        "topic_id",
        time_bucket.alias("slot"),
    )
    candidate_pairs = join_many_to_many(
        bucketed_conversations,
        bucketed_cancellations,
        ["cliente_id", "slot"],
        spread_by=("conversation_id", "alteracao_id"),
    )
    cancelled_at = col("alterado_em")
    return candidate_pairs.filter(
        col("data_conversa").between(cancelled_at - lit(lead_up), cancelled_at)
    ).select(
        "alteracao_id",
        "conversation_id",
        "cliente_id",
        "alterado_em",
        "data_conversa",
        "topic_id",
        "month",
    )
