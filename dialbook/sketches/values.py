"""Approximate quantiles and frequent items, without a full sort or exact counts."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from dialbook.functions.text import extract_digits, lower_trimmed
from dialbook.plans.people import build_people
from dialbook.plans.service_use import get_conversations, deduplicate_conversations
from dialbook.rules import DEFAULT_RULES
from dialbook.sources.tables import Source, open_tables

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Pre-merge sketches in this many groups so that no single task receives one from every input split.
_MERGE_GROUPS = 256


def approx_duration_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 conversation duration per topic, with a rank error of about ``1 / accuracy``."""
    conversations = get_conversations(open_tables(spark, source)).filter(
        col("duracao_segundos") > 0
    )
    quantiles = percentile_approx("duracao_segundos", [*_QUANTILES.values()], accuracy)
    return (
        deduplicate_conversations(conversations, "topic_id", "duracao_segundos")
        .groupBy("topic_id")
        .agg(
            count("*").alias("conversations"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )


def approx_placeholder_values(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find phone numbers, tax ids and email addresses frequent enough to be placeholders.

    Every value whose relative frequency in its field exceeds ``share`` is reported, and none below half of
    that. The frequency error is at most ``share / 8``. The raw values are never shuffled;
    each task sends one frequent-items sketch per field.
    """
    # The sketch overcounts by at most 3.5 / capacity of the total.
    capacity = ceil(28 / share)
    top_k = ceil(2 / share)
    values = (
        build_people(open_tables(spark, source), DEFAULT_RULES)
        .select(
            "telefone",
            extract_digits("cpf").alias("cpf"),
            lower_trimmed("email").alias("email"),
        )
        .unpivot([], None, "field", "value")
        .filter(col("value") != "")
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(capacity))
    field_stats = (
        values.groupBy(
            "field", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .agg(
            count("*").alias("values"),
            call_function("approx_top_k_accumulate", col("value"), lit(capacity)).alias(
                "sketch"
            ),
        )
        .groupBy("field")
        .agg(
            F.sum("values").alias("field_total"),
            call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias(
                "top"
            ),
        )
    )
    frequent_values = field_stats.select(
        "field", "field_total", inline("top").alias("value", "occurrences")
    )
    return frequent_values.filter(
        col("occurrences") > 0.75 * share * col("field_total")
    ).select("field", "value", "field_total", "occurrences")
