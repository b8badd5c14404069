"""Measure ingestion latency for the conversation history table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, to_date

from dialbook.functions.dates import gap_exceeds, microseconds_between
from dialbook.sources.schemas import HISTORY
from dialbook.sources.tables import Source, open_tables


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate, early and late-arriving rows and the maximum delay for each conversation date.

    This shows how stale the usage flag can be on the day of a run. Rows with a null date form their own group.
    """
    event_time = col("data_conversa")
    ingestion_time = col("data_registro")
    max_delay_micros = F.max(microseconds_between(event_time, ingestion_time)).cast(
        "decimal(20,0)"
    )
    delivery_counts_df = (
        open_tables(spark, source)[HISTORY]
        .groupBy("id", event_time, ingestion_time)
        .count()
    )
    return delivery_counts_df.groupBy(
        to_date(event_time).alias("conversation_day")
    ).agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("conversations"),
        count_if(ingestion_time < event_time).alias("early"),
        count_if(gap_exceeds(event_time, ingestion_time, timedelta(days=1))).alias(
            "over_1_day"
        ),
        count_if(gap_exceeds(event_time, ingestion_time, timedelta(days=7))).alias(
            "over_7_days"
        ),
        floor(max_delay_micros / 1_000_000).cast("long").alias("max_delay_seconds"),
    )
