"""Inbound conversation volume forecasts, used to plan staff capacity for outbound calls."""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    get,
    lit,
    sequence,
    to_date,
    when,
)

from dialbook.functions.text import lower_trimmed
from dialbook.operators.staging import materialize
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import HISTORY
from dialbook.sources.tables import Source, open_tables

_SEASONALITY_WINDOW_DAYS = 52 * 7
_LEVEL_WINDOW_DAYS = 4 * 7


def conversation_volume_forecast(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    start: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Return daily forecast and actual conversation volume per channel for ``days`` days from ``start``.

    The forecast is the channel's level over the last four weeks times a day-of-week weight. The weights
    are estimated from the last year, pooled across channels to keep them stable for low-volume channels.
    Forecasts use only data before ``start``. By default the period ends on the as-of date, which allows
    backtesting; pass a ``start`` after that date to forecast future volume.
    """
    start = start or rules.start_of_last(days)
    day, volume = col("day"), col("volume")
    daily_volume = materialize(
        open_tables(spark, source)[HISTORY]
        .filter(col("data_conversa").isNotNull())
        .groupBy("canal", to_date("data_conversa").alias("day"))
        .agg(count_distinct("id").alias("volume"))
        .groupBy(coalesce(lower_trimmed("canal"), lit("")).alias("channel"), day)
        .agg(F.sum(volume).alias("volume"))
    )
    history = daily_volume.filter(day < start)
    recent_volume = F.sum(
        when(day >= start - timedelta(_LEVEL_WINDOW_DAYS), volume).otherwise(0)
    )
    horizon = sequence(lit(start), lit(start + timedelta(days - 1)))
    forecasts = (
        history.groupBy("channel")
        .agg(recent_volume.alias("recent"))
        .withColumn("day", explode(horizon))
    )
    weekday_share = get(lit(_weekday_shares(history, start)), F.weekday(day))
    return forecasts.join(daily_volume, ["channel", "day"], "left").select(
        "channel",
        day.alias("forecast_day"),
        coalesce(volume, lit(0)).alias("actual"),
        (col("recent") * weekday_share).alias("forecast"),
    )


def _weekday_shares(history: DataFrame, start: date) -> list[float]:
    """Return the expected daily volume for Monday to Sunday as a fraction of the last four weeks' total.

    With a shorter history, the window starts on its first day. Unobserved weekdays use the overall daily mean.
    """
    totals = dict(
        history.filter(col("day") >= start - timedelta(_SEASONALITY_WINDOW_DAYS))
        .groupBy("day")
        .sum("volume")
        .collect()
    )
    if not totals:
        return [0.0] * 7
    observed_days = [
        start - timedelta(offset) for offset in range(1, (start - min(totals)).days + 1)
    ]
    weights = [
        fmean(
            totals.get(day, 0)
            for day in [day for day in observed_days if day.weekday() == weekday]
            or observed_days
        )
        for weekday in range(7)
    ]
    recent_weight = sum(
        weights[day.weekday()] for day in observed_days[:_LEVEL_WINDOW_DAYS]
    )
    return [weight / recent_weight for weight in weights]
