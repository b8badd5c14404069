"""Streaming ingestion of conversations into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when

from dialbook.functions.dates import month_start
from dialbook.operators.concurrency import map_concurrently
from dialbook.operators.joins import join_lookup
from dialbook.operators.staging import resolve_output_location
from dialbook.sinks.ledger import Ledger
from dialbook.sinks.table import empty_dataframe
from dialbook.sources.schemas import HISTORY, SCHEMAS, TOPIC_COLUMN, TOPICS
from dialbook.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_streams,
    run_stream,
)

_ACCEPTED = "accepted"


def stream_history_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each conversation exactly once and return all stored rows with their validation status.

    Valid rows go to ``target/history``, a Parquet table partitioned by day. Rows without a holder, a
    timestamp or a known topic go to ``target/quarantine``. A conversation keeps the status (``verdict``)
    of its first delivery, even if the topic table has changed by the time a duplicate arrives.
    """
    tables = open_streams(spark, source, pace, HISTORY)
    state_dir = resolve_output_location(spark, target)
    topics = tables[TOPICS].select(
        col("id").alias(TOPIC_COLUMN), lit(True).alias("known_topic")
    )
    validation_status = (
        when(col("cliente_id").isNull(), "no_holder")
        .when(col("data_conversa").isNull(), "no_time")
        .when(col("known_topic").isNull(), "bad_topic")
        .otherwise(_ACCEPTED)
    )
    day = to_date("data_conversa")
    month = month_start("data_conversa")

    def split_by_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined_df = join_lookup(df, topics, TOPIC_COLUMN, spread_by="id")
        valid_df = joined_df.filter(validation_status == _ACCEPTED).select(
            *df.columns, day.alias("conversation_day")
        )
        invalid_df = joined_df.filter(validation_status != _ACCEPTED).select(
            *df.columns,
            validation_status.alias("verdict"),
            month.alias("conversation_month")
        )
        return valid_df, invalid_df

    valid_schema, invalid_schema = (
        df.schema for df in split_by_validity(empty_dataframe(spark, SCHEMAS[HISTORY]))
    )
    history = Ledger(state_dir / "history", valid_schema, ["id"], "conversation_day")
    quarantine = Ledger(
        state_dir / "quarantine", invalid_schema, ["id"], "conversation_month"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = split_by_validity(batch_df)
        pending_writes = {
            history: quarantine.unseen(valid_df, month),
            quarantine: history.unseen(invalid_df, day),
        }
        map_concurrently(
            spark,
            lambda ledger: ledger.append(pending_writes[ledger], batch_id),
            pending_writes,
        )

    run_stream(tables[HISTORY], state_dir, pace, write_batch)
    output_columns = (
        "id",
        "cliente_id",
        col(TOPIC_COLUMN).alias("topic_id"),
        "data_conversa",
        day.alias("conversation_day"),
    )
    accepted_df = history.read().select(
        *output_columns, lit(_ACCEPTED).alias("verdict")
    )
    return accepted_df.union(quarantine.read().select(*output_columns, "verdict"))
