"""Holder usage metrics: time to first use, recency and contact preferences."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    max_by,
    median,
    min_by,
    struct,
    to_date,
    when,
)

from dialbook.functions.dates import days_until, month_start, is_before_day
from dialbook.functions.text import lower_trimmed
from dialbook.plans.holders import get_eligible_holders
from dialbook.plans.service_use import (
    get_conversations,
    get_dated_service_conversations,
    deduplicate_conversations,
)
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import HISTORY, HOLDERS
from dialbook.sources.tables import Source, open_tables

_RECENT_DAYS = (30, 90, 365)

# Inclusive hour range of each day part.
_DAY_PARTS = {"morning": (0, 11), "afternoon": (12, 17), "evening": (18, 23)}


def usage_recency(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    lapse_days: int = 90,
) -> DataFrame:
    """Return each eligible holder's recent usage counts, last use and activity state at the as-of date.

    The state is 'never', 'active', or 'lapsed' once ``lapse_days`` have passed without use.
    """
    tables = open_tables(spark, source)
    is_before_cutoff = is_before_day("data_conversa", rules.as_of + timedelta(days=1))
    conversations = deduplicate_conversations(
        get_dated_service_conversations(tables, rules).filter(is_before_cutoff),
        "cliente_id",
        "topic_id",
        "data_conversa",
    )
    age_days = days_until(to_date("data_conversa"), rules.as_of)
    counts = {f"uses_{days}": count_if(age_days < days) for days in _RECENT_DAYS}
    recency = conversations.groupBy("cliente_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max("data_conversa").alias("last_use"),
        max_by("topic_id", struct("data_conversa", "id")).alias("last_topic_id"),
        F.min(age_days).alias("days_since"),
    )
    days_since = col("days_since")
    activity_state = (
        when(days_since < lapse_days, "active")
        .when(days_since.isNotNull(), "lapsed")
        .otherwise("never")
    )
    holders = (
        get_eligible_holders(tables, rules)
        .select("id")
        .join(recency.withColumnRenamed("cliente_id", "id"), "id", "left")
    )
    return holders.fillna(0, list(counts)).withColumn("state", activity_state)


def first_use_cohorts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute service adoption and time to first use for holder cohorts, grouped by plan start month.

    Plans that predate the history table are excluded because their first use may not be recorded.
    """
    tables = open_tables(spark, source)
    plan_start = col("data_inicio_plano")
    days_to_first_use = col("wait")
    history_start = tables[HISTORY].select(to_date(F.min("data_conversa"))).scalar()
    # Deduplicate to one row per holder and day, so the date range bounds the rows per join key.
    usage_days = (
        get_dated_service_conversations(tables, rules)
        .select("cliente_id", "day")
        .distinct()
    )
    first_use_df = (
        tables[HOLDERS]
        .filter(plan_start >= history_start)
        .join(
            usage_days,
            (col("id") == col("cliente_id")) & (col("day") >= plan_start),
            "left",
        )
        .groupBy("id", plan_start)
        .agg(F.min(datediff("day", plan_start)).alias("wait"))
    )
    # The median stores a count per distinct value, so the date range also bounds its memory use.
    return first_use_df.groupBy(month_start(plan_start).alias("cohort_month")).agg(
        F.count("*").alias("holders"),
        F.count(days_to_first_use).alias("users"),
        count_if(days_to_first_use <= 30).alias("within_30"),
        count_if(days_to_first_use <= 90).alias("within_90"),
        median(days_to_first_use).alias("median_wait_days"),
    )


def contact_preferences(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible holder's most frequent channel and day part, as a guide to reaching them.

    Conversations on all topics are included. Ties are broken alphabetically for channels and by the
    earliest day part. Either value is null if it is missing from all of the holder's conversations.
    """
    tables = open_tables(spark, source)
    hour = col("hour")
    channel = col("channel")
    count = col("conversations")
    history = get_conversations(tables).withColumns(
        {"channel": lower_trimmed("canal"), "hour": F.hour("data_conversa")}
    )
    max_day_part_count = greatest(*map(F.sum, _DAY_PARTS), lit(1))
    preferences = (
        deduplicate_conversations(history, "cliente_id", "channel", "hour")
        .groupBy("cliente_id", channel)
        .agg(
            F.count("*").alias("conversations"),
            *(
                count_if(hour.between(*hour_range)).alias(day_part)
                for day_part, hour_range in _DAY_PARTS.items()
            ),
        )
        .groupBy(col("cliente_id").alias("id"))
        .agg(
            F.sum(count).alias("conversations"),
            min_by(channel, when(channel != "", struct(-count, channel))).alias(
                "channel"
            ),
            coalesce(
                *(
                    when(F.sum(day_part) == max_day_part_count, day_part)
                    for day_part in _DAY_PARTS
                )
            ).alias("day_part"),
        )
    )
    return (
        get_eligible_holders(tables, rules)
        .select("id")
        .join(preferences, "id", "left")
        .fillna(0, "conversations")
    )
