"""Control group assignment and conversion metrics for call campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    shiftright,
    when,
    xxhash64,
)

from dialbook.campaigns.calls import match_calls_to_holders
from dialbook.functions.dates import month_start
from dialbook.functions.numbers import integer_divide
from dialbook.operators.joins import join_lookup
from dialbook.operators.ordering import (
    next_non_null,
    previous_non_null,
    nth_smallest,
    with_running_columns,
)
from dialbook.operators.staging import materialize
from dialbook.plans.holders import get_eligible_holders
from dialbook.plans.service_use import (
    get_dated_service_conversations,
    get_service_user_ids,
)
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source, open_tables


def campaign_control_group(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    seed: int = 0,
    one_in: int = 10,
) -> DataFrame:
    """Assign exactly one in ``one_in`` of each plan's eligible non-users, rounded down, to the control group.

    Within each plan, the holders with the lowest hashes of seed and id are the controls. Distinct ids
    never collide, and the hash is independent of input order and partitioning. Only each plan's cutoff
    hash is computed, which avoids a full sort per plan.
    """
    tables = open_tables(spark, source)
    non_users = get_eligible_holders(tables, rules).join(
        get_service_user_ids(tables, rules), "id", "left_anti"
    )
    hashed_holders = materialize(non_users.select("id", "plano_id")).withColumn(
        "draw", xxhash64(lit(seed), "id")
    )
    control_size = integer_divide(col("total"), one_in)
    cutoff_hashes = nth_smallest(
        hashed_holders,
        ["plano_id"],
        "draw",
        rank=lambda total: greatest(integer_divide(total, one_in), lit(1)),
        bucket=shiftright("draw", 52),
        weight=lit(1),
    )
    plan_cutoffs = materialize(cutoff_hashes.withColumnRenamed("draw", "cut_off"))
    is_control = (control_size > 0) & (col("draw") <= col("cut_off"))
    return join_lookup(hashed_holders, plan_cutoffs, "plano_id", spread_by="id").select(
        "id",
        "plano_id",
        col("total").alias("stratum_size"),
        control_size.alias("control_size"),
        when(is_control, "control").otherwise("contact").alias("arm"),
    )


def campaign_conversion(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    within_days: int = 30,
) -> DataFrame:
    """Count calls, conversions (service use within ``within_days``) and first-use conversions by month and outcome.

    Calls and usage dates are unioned into one timeline per holder, so each call is compared only with
    the previous and next usage event instead of being joined to all of them.
    """
    tables = open_tables(spark, source)
    calls = materialize(match_calls_to_holders(spark, tables))
    usage_events = (
        get_dated_service_conversations(tables, rules)
        .select("cliente_id", "day")
        .distinct()
    )
    timeline = calls.unionByName(usage_events, allowMissingColumns=True)
    # Usage events have a null outcome and sort before same-day calls, so same-day use never counts as a conversion.
    usage_date = when(col("outcome").isNull(), col("day"))
    window_cols = {
        "last_use": previous_non_null(usage_date),
        "next_use": next_non_null(usage_date),
    }
    enriched_timeline = with_running_columns(
        timeline, ["cliente_id"], ["day", "outcome"], window_cols, keys_like=calls
    )
    is_converted = datediff("next_use", "day") <= within_days
    return (
        enriched_timeline.filter(col("outcome").isNotNull())
        .groupBy(month_start("day").alias("call_month"), "outcome")
        .agg(
            count("*").alias("calls"),
            count_if(is_converted).alias("converted"),
            count_if(is_converted & col("last_use").isNull()).alias("first_uses"),
        )
        .withColumn("conversion_rate", col("converted") / col("calls"))
    )
