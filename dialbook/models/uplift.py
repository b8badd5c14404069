"""Uplift model for the effect of a call on service use."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    lit,
    percentile,
    pmod,
    to_date,
    unix_date,
    when,
)

from dialbook.campaigns.calls import (
    WRONG_NUMBER,
    match_calls_to_holders,
    is_do_not_call,
    noted_calls,
)
from dialbook.campaigns.experiments import campaign_entries
from dialbook.functions.dates import days_until
from dialbook.functions.text import (
    clean_phone,
    cpf_key,
    is_usable_phone,
    usable_dial_number,
)
from dialbook.models.features import HOLDER_INPUT_COLUMNS, holder_features
from dialbook.models.logistic import LogisticModel, feature_array
from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, materialize_with_count
from dialbook.plans.holders import get_eligible_holders, is_eligible
from dialbook.plans.people import with_dependent_count
from dialbook.plans.service_use import service_conversations, get_service_user_ids
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.tables import Source, Tables, open_tables

_L2_PENALTY = 10
_PSEUDO_START_DAYS = 100


def call_uplift_model(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    within_days: int = 30,
) -> DataFrame:
    """Predict the probability of service use with and without a call for each eligible, callable non-user.

    ``uplift`` is the difference; calling in descending uplift order maximises conversions per call. Holders
    without a usable phone, or with a do-not-call request on their number or tax id, are excluded. Each feature
    has a main effect and an interaction term with the call.

    The model is trained on entries from closed campaigns, whose arms were randomly assigned. If there are none,
    it falls back to use ``within_days`` of the first call in the call sheets, excluding wrong numbers. Those calls
    were not randomised, so that estimate is causal only to the extent that the features explain who was called.
    """
    tables = open_tables(spark, source)
    holders = materialize(
        with_dependent_count(tables[HOLDERS], tables).select(
            "id", *HOLDER_INPUT_COLUMNS, is_eligible(rules).alias("eligible")
        )
    )
    examples, example_count = materialize_with_count(
        _campaign_examples(holders, tables, rules)
    )
    if not example_count:
        examples = _build_episodes(
            materialize(_with_first_call_and_use(spark, holders, tables, rules)),
            rules,
            within_days,
        )
    model = LogisticModel.fit(examples, _L2_PENALTY)
    p_treated, p_control = (
        model.probability(_uplift_features(lit(rules.as_of), lit(called)))
        for called in (True, False)
    )
    candidates = holders.join(
        _callable_non_users(spark, tables, rules), "id", "left_semi"
    )
    return candidates.select(
        "id", p_treated.alias("use_if_called"), p_control.alias("use_if_not_called")
    ).withColumn("uplift", col("use_if_called") - col("use_if_not_called"))


def _callable_non_users(spark: SparkSession, tables: Tables, rules: Rules) -> DataFrame:
    reachable = get_eligible_holders(tables, rules).filter(
        is_usable_phone(clean_phone("telefone"), rules.blocked_phones)
    )
    join_keys = {
        "dial_number": usable_dial_number("telefone", rules.blocked_phones),
        "cpf_key": cpf_key("cpf"),
    }
    candidates = keyed_holders = reachable.withColumns(join_keys)
    opt_outs = materialize(
        noted_calls(spark, tables, rules).filter(is_do_not_call()).select(*join_keys)
    )
    for key in join_keys:
        opt_out_keys = opt_outs.select(key).distinct()
        candidates = join_salted(
            candidates,
            opt_out_keys,
            [key],
            "left_anti",
            spread_by="id",
            keys_like=keyed_holders,
        )
    return candidates.join(get_service_user_ids(tables, rules), "id", "left_anti")


def _campaign_examples(holders: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    """Build training examples from closed campaigns.

    A holder has one entry per campaign, so join key skew is bounded by the number of campaigns.
    """
    entries = (
        campaign_entries(tables)
        .filter(col("data_fim") < rules.as_of)
        .withColumnRenamed("cliente_id", "id")
    )
    features = _uplift_features(col("data_inicio"), col("called"))
    return entries.join(holders, "id").select(
        col("used").alias("label"), features.alias("features")
    )


def _with_first_call_and_use(
    spark: SparkSession, holders: DataFrame, tables: Tables, rules: Rules
) -> DataFrame:
    holder_id = col("cliente_id").alias("id")
    calls = match_calls_to_holders(spark, tables).filter(col("outcome") != WRONG_NUMBER)
    first_calls = calls.groupBy(holder_id).agg(F.min("day").alias("first_call"))
    first_uses = (
        service_conversations(tables, rules)
        .groupBy(holder_id)
        .agg(
            to_date(F.min("data_conversa")).alias("first_use"), lit(True).alias("used")
        )
    )
    return holders.join(first_calls, "id", "left").join(first_uses, "id", "left")


def _build_episodes(holders: DataFrame, rules: Rules, within_days: int) -> DataFrame:
    """Build one training example per holder whose observation window has ended by the as-of date.

    The window starts at the holder's first call. Uncalled holders get a start date sampled from the first-call
    dates to control for seasonality. Holders who had already used the service by the start date are excluded.
    """
    start_date = col("day")
    first_call = col("first_call")
    quantiles = [(i + 0.5) / _PSEUDO_START_DAYS for i in range(_PSEUDO_START_DAYS)]
    fully_observed = holders.filter(days_until(first_call, rules.as_of) >= within_days)
    call_days = fully_observed.select(
        percentile(unix_date(first_call), quantiles)
    ).scalar()
    pseudo_start = date_from_unix_date(
        call_days[pmod(F.hash("id"), lit(_PSEUDO_START_DAYS))].cast("int")
    )
    days_to_use = datediff("first_use", start_date)
    return (
        holders.withColumn("day", coalesce(first_call, pseudo_start))
        .filter(
            (days_until(start_date, rules.as_of) >= within_days)
            & (col("used").isNull() | (days_to_use > 0))
        )
        .filter(coalesce(col("data_inicio_plano") <= start_date, lit(True)))
        .select(
            (days_to_use <= within_days).eqNullSafe(True).alias("label"),
            _uplift_features(start_date, first_call.isNotNull()).alias("features"),
        )
    )


def _uplift_features(as_of: Column, called: Column) -> Column:
    base_features = [col("eligible"), *holder_features(as_of)]
    return feature_array(
        *base_features, called, *(when(called, feature) for feature in base_features)
    )
