"""A/B test analysis for campaigns that randomly assign holders to contact and control arms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, min_by, sqrt, trim, try_divide

from dialbook.functions.text import upper_case
from dialbook.operators.joins import join_lookup
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import CAMPAIGNS, PARTICIPANTS
from dialbook.sources.tables import Source, Tables, open_tables

# Experiment arm labels and the z-score for a 95% confidence interval.
_CONTACT, _CONTROL = "CONTATO", "CONTROLE"
_Z_95 = 1.96


def campaign_lift(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lift in service usage for each campaign that ended before the as-of date.

    ``lift`` is the contact arm's usage rate minus the control arm's, and ``margin`` is the half-width of its 95%
    confidence interval. Both are null if either arm is empty.
    """
    tables = open_tables(spark, source)
    called = col("called")
    used = col("used")
    totals = (
        campaign_entries(tables)
        .groupBy("campanha_id")
        .agg(
            count_if(called).alias("contact_entries"),
            count_if(called & used).alias("contact_uses"),
            count_if(~called).alias("control_entries"),
            count_if(~called & used).alias("control_uses"),
        )
    )

    def usage_rate(arm: str) -> Column:
        return try_divide(f"{arm}_uses", f"{arm}_entries")

    def variance(arm: str) -> Column:
        return try_divide(usage_rate(arm) * (1 - usage_rate(arm)), f"{arm}_entries")

    closed_campaigns = (
        tables[CAMPAIGNS]
        .filter(col("data_fim") < rules.as_of)
        .select(col("id").alias("campanha_id"))
    )
    lift = usage_rate("contact") - usage_rate("control")
    margin = _Z_95 * sqrt(variance("contact") + variance("control"))
    return (
        closed_campaigns.join(totals, "campanha_id", "left")
        .fillna(0)
        .withColumns({"lift": lift, "margin": margin})
    )


def campaign_entries(tables: Tables) -> DataFrame:
    """Return each holder's first entry per campaign, with the campaign dates and the ``called`` and ``used`` flags.

    Drops rows with a null holder, unknown campaign or invalid arm. Only usage within the campaign dates counts.
    """
    arm = upper_case(trim("grupo"))
    participants = (
        tables[PARTICIPANTS]
        .filter(arm.isin(_CONTACT, _CONTROL))
        .dropna(subset=["campanha_id", "cliente_id"])
    )
    entries = participants.groupBy("campanha_id", "cliente_id").agg(
        min_by(arm == _CONTACT, "id").alias("called"),
        min_by("data_uso", "id").alias("data_uso"),
    )
    campaign_dates = tables[CAMPAIGNS].select(
        col("id").alias("campanha_id"), "data_inicio", "data_fim"
    )
    used_during_campaign = (
        col("data_uso").between(col("data_inicio"), col("data_fim")).eqNullSafe(True)
    )
    entries_with_dates = join_lookup(
        entries, campaign_dates, "campanha_id", spread_by="cliente_id"
    ).dropna(subset="data_fim")
    return entries_with_dates.withColumn("used", used_during_campaign).drop("data_uso")
