"""Streaming sessionization of conversations by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from dialbook.functions.dates import gap_exceeds, time_slot
from dialbook.operators.staging import resolve_output_location
from dialbook.sinks.table import DELETE_COLUMN, KeyedTable
from dialbook.sources.schemas import HISTORY
from dialbook.streaming.feeds import AVAILABLE_NOW, TriggerConfig, open_streams
from dialbook.streaming.folding import merge_conversation_stream

_SCHEMA = """
    cliente_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, conversations BIGINT, first_id BIGINT
"""


def stream_conversation_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Maintain each holder's sessions in ``target/sessions``, splitting on inactivity longer than ``gap``.

    Late conversations are placed by event time and may extend an existing session or merge two sessions.
    """
    tables = open_streams(spark, source, pace, HISTORY)
    state_dir = resolve_output_location(spark, target)
    sessions = KeyedTable(
        state_dir / "sessions",
        ["cliente_id", "session_start"],
        _SCHEMA,
        sorted_by="session_end",
        divided_by=["cliente_id"],
    )

    def build_session_updates(partial_sessions: DataFrame) -> DataFrame:
        # Avoid scanning sessions that ended more than one gap before this batch's earliest conversation.
        (cutoff,) = partial_sessions.select(
            (F.min("session_start") - lit(gap)).cast("string")
        ).first()
        existing_sessions = sessions.read(
            matching=partial_sessions.select("cliente_id")
        )
        return _merge_sessions(
            existing_sessions.filter(
                col("session_end") >= lit(cutoff).cast("timestamp_ntz")
            ),
            partial_sessions,
            gap,
        )

    stream = tables[HISTORY].select("id", "data_conversa", "cliente_id").dropna()
    return merge_conversation_stream(
        stream,
        state_dir,
        pace,
        sessions,
        lambda df: _build_partial_sessions(df, gap),
        build_session_updates,
    )


def _build_partial_sessions(new_conversations: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate conversations by holder and ``gap``-sized time bucket, whose rows always share a session.

    This leaves at most one row per holder and bucket, so the time range bounds window size even for skewed holders.
    """
    buckets = new_conversations.groupBy(
        "cliente_id", time_slot(col("data_conversa"), gap).alias("slot")
    ).agg(
        F.min("data_conversa").alias("session_start"),
        F.max("data_conversa").alias("session_end"),
        count("*").alias("conversations"),
        F.min("id").alias("first_id"),
    )
    return buckets.drop("slot")


def _merge_sessions(
    existing_sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return upserts for new or changed sessions and deletes for the existing sessions they supersede."""
    intervals = existing_sessions.withColumn("is_new", lit(False)).unionByName(
        partial_sessions.withColumn("is_new", lit(True))
    )
    start = col("session_start")
    is_session_start = col("opens")
    holder_window = Window.partitionBy("cliente_id").orderBy(start, "is_new")
    previous_end = F.max("session_end").over(
        holder_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = intervals.withColumn(
        "opens", previous_end.isNull() | gap_exceeds(previous_end, start, gap)
    ).withColumn("session", count_if(is_session_start).over(holder_window))
    session_window = Window.partitionBy("cliente_id", "session")
    totals = sessionized_df.withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "conversations": F.sum("conversations").over(session_window),
            "first_id": F.min("first_id").over(session_window),
            "touched": bool_or("is_new").over(session_window),
        }
    )
    return totals.filter(col("touched") & (is_session_start | ~col("is_new"))).select(
        *existing_sessions.columns, (~is_session_start).alias(DELETE_COLUMN)
    )
