"""Cancellation (churn) risk scoring for plan holders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from dialbook.models.features import holder_features
from dialbook.models.logistic import LogisticModel, feature_array
from dialbook.operators.concurrency import map_concurrently
from dialbook.operators.staging import materialize
from dialbook.plans.people import with_dependent_count
from dialbook.plans.service_use import flag_service_conversations
from dialbook.rules import ACTIVE_STATUS, CANCELLED_STATUS, DEFAULT_RULES, Rules
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.tables import Source, Tables, open_tables

_L2_PENALTY = 50

# Topics are hashed into a fixed number of buckets, so new topics need no code change.
_TOPIC_FEATURES = 128


def cancellation_risk(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, folds: int = 3
) -> DataFrame:
    """Estimate cancellation probability for active and cancelled holders from contract and conversation features.

    Holders are split into ``folds``, and each fold is scored by a model trained on the others, so no
    holder's own label leaks into their score. The active holders with the highest risk are called first.
    """
    examples = _build_examples(open_tables(spark, source), rules)
    fold = pmod(xxhash64("id"), lit(folds))

    def score_fold(held_out: int) -> Column:
        model = LogisticModel.fit(examples.filter(fold != held_out), _L2_PENALTY)
        return when(fold == held_out, model.probability(col("features")))

    risk = coalesce(*map_concurrently(spark, score_fold, range(folds)))
    return examples.select("id", col("label").alias("cancelled"), risk.alias("risk"))


def _build_examples(tables: Tables, rules: Rules) -> DataFrame:
    """Build each holder's ``label`` and ``features``, materialized because every fold reads them several times."""
    status = col("status_cliente_id")
    holders = with_dependent_count(
        tables[HOLDERS].filter(status.isin(ACTIVE_STATUS, CANCELLED_STATUS)), tables
    )
    base_features = feature_array(
        log1p("uses"), log1p("other_matters"), *holder_features(lit(rules.as_of))
    )
    buckets = sequence(lit(0), lit(_TOPIC_FEATURES - 1))
    topic_features = transform(
        buckets, lambda bucket: coalesce(col("topics")[bucket], lit(0.0))
    )
    holders_with_counts = holders.join(
        _conversation_counts(tables, rules), "id", "left"
    )
    label = status == CANCELLED_STATUS
    features = concat(base_features, topic_features)
    return materialize(
        holders_with_counts.select(
            "id", label.alias("label"), features.alias("features")
        )
    )


def _conversation_counts(tables: Tables, rules: Rules) -> DataFrame:
    """Count each holder's service and other conversations, and build a map of log-scaled counts by topic bucket."""
    bucket = coalesce(pmod("topic_id", lit(_TOPIC_FEATURES)).cast("int"), lit(0)).alias(
        "slot"
    )
    bucket_counts = (
        flag_service_conversations(tables, rules)
        .select("id", "cliente_id", "is_service", bucket)
        .dropna()
        .distinct()
        .groupBy("cliente_id", "slot")
        .agg(count("*").alias("all"), count_if("is_service").alias("uses"))
    )
    return bucket_counts.groupBy(col("cliente_id").alias("id")).agg(
        F.sum("uses").alias("uses"),
        (F.sum("all") - F.sum("uses")).alias("other_matters"),
        map_from_entries(collect_list(struct("slot", log1p("all")))).alias("topics"),
    )
