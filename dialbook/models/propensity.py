"""Propensity model for using the service without being called."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    greatest,
    least,
    lit,
    log1p,
    struct,
    to_date,
)

from dialbook.functions.dates import days_until
from dialbook.models.features import HOLDER_INPUT_COLUMNS, holder_features
from dialbook.models.logistic import LogisticModel, feature_array
from dialbook.operators.skew import can_broadcast
from dialbook.operators.staging import materialize, resolve_output_location
from dialbook.plans.holders import get_eligible_holders
from dialbook.plans.people import with_dependent_count
from dialbook.plans.service_use import (
    flag_service_conversations,
    deduplicate_conversations,
)
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source, Tables, open_tables

_L2_PENALTY = 10


def usage_propensity(
    spark: SparkSession,
    source: Source,
    model: str | None = None,
    rules: Rules = DEFAULT_RULES,
    start: date | None = None,
    days: int = 90,
    retrain: bool = False,
) -> DataFrame:
    """Return each eligible holder's ``score``: the probability of service use in the ``days`` from ``start``.

    By default the period ends on the as-of date, and ``used`` holds the observed outcome for evaluation.
    Scores use only conversations before ``start``: the model is trained on the preceding period, with
    features as of that period's start. It is saved in the ``model`` directory and reused by later runs,
    unless it was trained on data from ``start`` onwards or ``retrain`` is set.
    """
    tables = open_tables(spark, source)
    model_dir = resolve_output_location(spark, model)
    start = start or rules.start_of_last(days)
    fitted_model = None if retrain else LogisticModel.load(model_dir, start)
    if fitted_model:
        examples = _build_period_examples(tables, rules, days, coming=start)
    else:
        examples = materialize(
            _build_period_examples(
                tables, rules, days, coming=start, past=start - timedelta(days)
            )
        )
        fitted_model = LogisticModel.fit(examples.select("past.*"), _L2_PENALTY)
        fitted_model.save(model_dir, start)
    score = fitted_model.probability(col("coming.features"))
    return examples.select(
        "id", col("coming.label").alias("used"), score.alias("score")
    )


def _build_period_examples(
    tables: Tables, rules: Rules, days: int, **period_starts: date
) -> DataFrame:
    """Build a struct of ``features`` and ``label`` for each eligible holder and named period, in one pass."""
    conversations = flag_service_conversations(tables, rules).withColumn(
        "day", to_date("data_conversa")
    )
    eligible_ids = get_eligible_holders(tables, rules).select(
        col("id").alias("cliente_id")
    )
    if can_broadcast(eligible_ids):
        conversations = conversations.join(
            broadcast(eligible_ids), "cliente_id", "left_semi"
        )
    activity = (
        deduplicate_conversations(
            conversations.dropna(subset=["cliente_id", "day"]),
            "cliente_id",
            "is_service",
            "day",
        )
        .groupBy(col("cliente_id").alias("id"))
        .agg(
            *(
                _aggregate_activity(start, days).alias(name)
                for name, start in period_starts.items()
            )
        )
    )
    holders = with_dependent_count(get_eligible_holders(tables, rules), tables).select(
        "id", *HOLDER_INPUT_COLUMNS
    )
    examples = (
        _example_struct(col(name), start, days).alias(name)
        for name, start in period_starts.items()
    )
    return holders.join(activity, "id", "left").select("id", *examples)


def _aggregate_activity(start: date, days: int) -> Column:
    days_before = days_until("day", start)
    is_service = col("is_service")
    return struct(
        bool_or(is_service & days_before.between(1 - days, 0)).alias("used"),
        count_if(is_service & days_before.between(1, 30)).alias("last_month"),
        count_if(is_service & days_before.between(1, 90)).alias("last_quarter"),
        count_if(is_service & days_before.between(1, 365)).alias("last_year"),
        count_if(is_service & (days_before > 0)).alias("ever"),
        count_if(~is_service & (days_before > 0)).alias("other_matters"),
    )


def _example_struct(activity: Column, start: date, days: int) -> Column:
    log_counts = (
        log1p(activity[name])
        for name in ("last_month", "last_quarter", "last_year", "ever", "other_matters")
    )
    fraction_without_plan = least(
        greatest(-days_until("data_inicio_plano", start) / days, lit(0)), lit(1)
    )
    features = feature_array(
        *log_counts,
        activity["ever"] > 0,
        fraction_without_plan,
        *holder_features(lit(start))
    )
    return struct(
        features.alias("features"), activity["used"].eqNullSafe(True).alias("label")
    )
