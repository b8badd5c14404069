"""Point-in-time attribution of service usage to plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from dialbook.changes.feed import is_delete
from dialbook.functions.dates import month_start
from dialbook.operators.ordering import previous_non_null, with_running_columns
from dialbook.plans.service_use import get_dated_service_conversations
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import CHANGES, HOLDERS
from dialbook.sources.tables import Source, open_tables


def usage_by_plan_in_force(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count service conversations by month and by the holder's plan at the time of the conversation.

    A conversation with no change record at or before its timestamp falls back to the current plan and
    is counted as ``assumed``. Changes and conversations are unioned into one timeline per holder and
    the plan is forward-filled, so each conversation matches at most one change.
    """
    tables = open_tables(spark, source)
    changes = tables[CHANGES].select(
        "cliente_id",
        col("alterado_em").alias("moment"),
        lit(False).alias("is_use"),
        col("alteracao_id").alias("id"),
        when(~is_delete(), col("plano_id")).alias("plan"),
    )
    conversations = get_dated_service_conversations(tables, rules).select(
        "cliente_id",
        col("data_conversa").alias("moment"),
        lit(True).alias("is_use"),
        "id",
    )
    events = changes.unionByName(conversations, allowMissingColumns=True)
    # The struct distinguishes a change to a null plan from the absence of a change.
    previous_change = previous_non_null(when(~col("is_use"), struct("plan")))
    timeline = with_running_columns(
        events.distinct(),
        ["cliente_id"],
        ["moment", "is_use", "id"],
        {"change": previous_change},
        keys_like=events,
    )
    grouped_usage = timeline.filter("is_use").groupBy(
        "cliente_id", month_start("moment").alias("usage_month"), "change"
    )
    current_plans = tables[HOLDERS].select(col("id").alias("cliente_id"), "plano_id")
    is_assumed = col("change").isNull()
    return (
        grouped_usage.count()
        .join(current_plans, "cliente_id", "left")
        .groupBy(
            "usage_month",
            when(is_assumed, col("plano_id"))
            .otherwise(col("change.plan"))
            .alias("plano_id"),
        )
        .agg(
            F.sum("count").alias("conversations"),
            count_distinct("cliente_id").alias("holders"),
            F.sum(when(is_assumed, col("count")).otherwise(0)).alias("assumed"),
        )
    )
