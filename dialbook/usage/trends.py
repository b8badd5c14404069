"""Monthly and daily service usage trends.

Both jobs first aggregate the history to one row per holder and period. Each window partition is
therefore bounded by the number of periods, regardless of how many conversations a holder has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    year,
)

from dialbook.functions.dates import month_start
from dialbook.operators.staging import materialize
from dialbook.plans.service_use import get_dated_service_conversations
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source, open_tables

_MOVING_AVERAGE_DAYS = 7
_REACH_WINDOW_DAYS = 30


def monthly_user_flow(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active, new, retained, returning and churned users month over month."""
    usage_df = get_dated_service_conversations(open_tables(spark, source), rules)
    usage_df = usage_df.select("cliente_id", month_start("day").alias("usage_month"))
    month, gap = col("usage_month"), col("gap")
    month_index = year(month) * 12 + F.month(month)
    active_months = usage_df.distinct().withColumn(
        "gap",
        month_index
        - lag(month_index).over(Window.partitionBy("cliente_id").orderBy(month)),
    )
    counts = materialize(active_months.groupBy(month, gap).count())
    # Emit each count twice: for its own month, and for the next month as the churn baseline.
    exploded_counts = counts.withColumn("ahead", explode(lit([0, 1])))

    def count_users(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_current_month = col("ahead") == 0
    retained_users = count_users(is_current_month & (gap == 1))
    user_flow = exploded_counts.groupBy(
        add_months(month, col("ahead")).alias("usage_month")
    ).agg(
        count_users(is_current_month).alias("active_users"),
        count_users(is_current_month & gap.isNull()).alias("new_users"),
        retained_users.alias("retained_users"),
        count_users(is_current_month & (gap > 1)).alias("returning_users"),
        (count_users(~is_current_month) - retained_users).alias("lost_users"),
    )
    return (
        _build_date_spine(counts, "usage_month", "MONTH")
        .join(user_flow, "usage_month", "left")
        .fillna(0)
    )


def daily_usage_trend(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily service conversations and users, a 7-day moving average, and exact 30-day active users.

    Each usage day marks its holder as active until their next usage day, for at most 30 days. These
    intervals never overlap, so the rolling distinct count reduces to a sum.
    """
    usage_df = get_dated_service_conversations(
        open_tables(spark, source), rules
    ).withColumnRenamed("day", "usage_day")
    day = col("usage_day")
    day_offset = col("ahead")
    next_usage_day = lead(day).over(Window.partitionBy("cliente_id").orderBy(day))
    active_intervals = materialize(
        usage_df.groupBy("cliente_id", day)
        .agg(count_distinct("id").alias("conversations"))
        .withColumn(
            "span", least(datediff(next_usage_day, day), lit(_REACH_WINDOW_DAYS))
        )
        .groupBy(day, "span")
        .agg(F.sum("conversations").alias("conversations"), count("*").alias("holders"))
    )

    def rolling_sum(window_days: Column | int, column_name: str) -> Column:
        return F.sum(when(day_offset < window_days, col(column_name)))

    trend = (
        active_intervals.withColumn(
            "ahead", explode(sequence(lit(0), lit(_REACH_WINDOW_DAYS - 1)))
        )
        .groupBy(date_add(day, day_offset).alias("usage_day"))
        .agg(
            rolling_sum(1, "conversations").alias("conversations"),
            rolling_sum(1, "holders").alias("holders"),
            (
                rolling_sum(_MOVING_AVERAGE_DAYS, "conversations")
                / _MOVING_AVERAGE_DAYS
            ).alias("mean_7_days"),
            rolling_sum(col("span"), "holders").alias("holders_30_days"),
        )
    )
    return (
        _build_date_spine(active_intervals, "usage_day", "DAY")
        .join(trend, "usage_day", "left")
        .fillna(0)
    )


def _build_date_spine(df: DataFrame, period_column: str, unit: str) -> DataFrame:
    """Return one row per period from the earliest to the latest in ``df``, including periods with no data."""
    periods = df.agg(
        sequence(
            F.min(period_column), F.max(period_column), expr(f"INTERVAL 1 {unit}")
        ).alias(period_column)
    )
    return periods.select(explode(period_column).alias(period_column))
