"""Streaming conversation aggregates by holder and by hour and topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit

from dialbook.functions.dates import hour_start, gap_exceeds
from dialbook.operators.staging import resolve_output_location
from dialbook.plans.holders import get_eligible_holders
from dialbook.plans.service_use import get_conversations, service_conversations
from dialbook.rules import DEFAULT_RULES, NOT_USED, USED, Rules
from dialbook.sinks.table import KeyedTable
from dialbook.sources.schemas import HISTORY
from dialbook.streaming.feeds import AVAILABLE_NOW, TriggerConfig, open_streams
from dialbook.streaming.folding import merge_conversation_stream

_HOURLY_SCHEMA = "hour_start TIMESTAMP_NTZ, topic_id BIGINT, conversations BIGINT, late BIGINT, total_seconds BIGINT"


def stream_usage_flags(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each eligible holder's usage flag, conversation count, and first and last use in ``target/flags``."""
    tables = open_streams(spark, source, pace, HISTORY)
    state_dir = resolve_output_location(spark, target)
    flags = KeyedTable(state_dir / "flags", ["id"])
    if not flags.exists():
        null_timestamp = lit(None).cast("timestamp_ntz")
        initial_flags = get_eligible_holders(tables, rules).select(
            "id", lit(NOT_USED), lit(0).cast("long"), null_timestamp, null_timestamp
        )
        flags.replace(
            initial_flags.toDF("id", "uso", "conversations", "first_use", "last_use")
        )

    def build_flag_updates(batch_totals: DataFrame) -> DataFrame:
        matched_df = flags.read(matching=batch_totals.select("id")).join(
            batch_totals, "id"
        )
        return matched_df.select(
            "id",
            lit(USED).alias("uso"),
            (col("conversations") + col("gained")).alias("conversations"),
            least("first_use", "earliest").alias("first_use"),
            greatest("last_use", "latest").alias("last_use"),
        )

    stream = service_conversations(tables, rules).select(
        "id", "data_conversa", "cliente_id"
    )
    return merge_conversation_stream(
        stream, state_dir, pace, flags, _aggregate_by_holder, build_flag_updates
    )


def stream_topic_hourly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Maintain conversation count, late-arrival count and total duration per hour and topic in ``target/hours``.

    Late conversations are counted in their event-time hour, with no limit on lateness.
    """
    tables = open_streams(spark, source, pace, HISTORY)
    state_dir = resolve_output_location(spark, target)
    hourly_table = KeyedTable(
        state_dir / "hours", ["hour_start", "topic_id"], _HOURLY_SCHEMA
    )

    def build_hourly_updates(batch_totals: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in batch_totals.columns
            if name not in hourly_table.keys
        )
        return (
            hourly_table.read(matching=batch_totals.select(*hourly_table.keys))
            .unionByName(batch_totals)
            .groupBy(*hourly_table.keys)
            .agg(*sums)
        )

    conversations = get_conversations(tables).filter(col("data_conversa").isNotNull())
    stream = conversations.select(
        "id",
        "data_conversa",
        "topic_id",
        gap_exceeds(col("data_conversa"), col("data_registro"), late_after).alias(
            "is_late"
        ),
        greatest("duracao_segundos", lit(0)).alias("seconds"),
    )
    return merge_conversation_stream(
        stream,
        state_dir,
        pace,
        hourly_table,
        _aggregate_by_hour_and_topic,
        build_hourly_updates,
    )


def _aggregate_by_holder(uses: DataFrame) -> DataFrame:
    return uses.groupBy(col("cliente_id").alias("id")).agg(
        count("*").alias("gained"),
        F.min("data_conversa").alias("earliest"),
        F.max("data_conversa").alias("latest"),
    )


def _aggregate_by_hour_and_topic(timed: DataFrame) -> DataFrame:
    return timed.groupBy(
        hour_start("data_conversa").alias("hour_start"), "topic_id"
    ).agg(
        count("*").alias("conversations"),
        count_if("is_late").alias("late"),
        F.sum("seconds").alias("total_seconds"),
    )
