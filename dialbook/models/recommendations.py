"""Recommend services a household has not used, with item-based collaborative filtering."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    array_repeat,
    col,
    count_if,
    explode,
    from_json,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    zip_with,
)

from dialbook.functions.dates import is_before_day
from dialbook.operators.staging import materialize
from dialbook.plans.service_use import service_conversations
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import empty_dataframe
from dialbook.sources.tables import Source, open_tables
from dialbook.usage.topics import build_topic_baskets


def service_recommendations(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    held_out_days: int = 90,
    places: int = 3,
) -> DataFrame:
    """Return the top ``places`` unused services, ranked by score, for each holder with usage history.

    Services are compared by the cosine similarity of their sets of users. A service's score for a holder
    is the sum of its similarities to the services that holder has used. The similarity matrix is small,
    bounded by the number of services, so scoring needs no join. The ``held_out_days`` up to the as-of
    date are excluded so that they can be used for evaluation.
    """
    cut_off = rules.start_of_last(held_out_days)
    conversations = service_conversations(open_tables(spark, source), rules).filter(
        is_before_day("data_conversa", cut_off)
    )
    baskets = materialize(build_topic_baskets(conversations))
    topics, similarity = _cosine_similarities(baskets, rules.service_topics)
    if not topics:
        return empty_dataframe(spark, "cliente_id BIGINT, place INT, topic_id BIGINT")
    topic_ids = lit(topics).cast("array<bigint>")
    matrix = from_json(lit(str(similarity.tolist())), "array<array<double>>")
    scores = aggregate(
        "topics",
        array_repeat(lit(0.0), len(topics)),
        lambda acc, topic: zip_with(
            acc, matrix[array_position(topic_ids, topic) - 1], lambda a, b: a + b
        ),
    )
    ranked = sort_array(
        zip_with(
            scores, topic_ids, lambda score, topic: struct(-score, topic.alias("topic"))
        )
    )
    top_topics = F.slice(array_except(ranked["topic"], "topics"), 1, places)
    recommendations = baskets.select("cliente_id", top_topics.alias("best")).select(
        "cliente_id", posexplode_outer("best")
    )
    return recommendations.dropna().select(
        "cliente_id", (col("pos") + 1).alias("place"), col("col").alias("topic_id")
    )


def _cosine_similarities(
    baskets: DataFrame, services: tuple[int, ...]
) -> tuple[list[int], np.ndarray]:
    """Return the services present in ``baskets`` and their pairwise cosine similarity matrix."""
    count_expr = array(
        *(count_if(array_contains("topics", other)) for other in services)
    )
    counts_df = (
        baskets.select(explode("topics").alias("topic"), "topics")
        .groupBy("topic")
        .agg(count_expr)
    )
    counts_by_topic = dict(counts_df.collect())
    topics = sorted(counts_by_topic)
    cooccurrence = np.array(
        [
            [counts_by_topic[topic][services.index(other)] for other in topics]
            for topic in topics
        ],
        ndmin=2,
    )
    norms = np.sqrt(cooccurrence.diagonal())
    return topics, cooccurrence / np.outer(norms, norms)
