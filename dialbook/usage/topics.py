"""Conversation topic analytics: rankings, transitions and frequent itemsets."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
)

from dialbook.functions.dates import microseconds_between
from dialbook.operators.itemsets import frequent_itemsets
from dialbook.operators.joins import join_lookup
from dialbook.operators.ordering import previous_non_null, with_running_columns
from dialbook.operators.staging import materialize
from dialbook.plans.service_use import (
    get_conversations,
    deduplicate_conversations,
    service_conversations,
)
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import HOLDERS, TOPICS
from dialbook.sources.tables import Source, open_tables


def top_topics_per_plan(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, places: int = 5
) -> DataFrame:
    """Return each plan's top service topics by holder count, as talking points for calls to other holders."""
    tables = open_tables(spark, source)
    holders = tables[HOLDERS].select(col("id").alias("cliente_id"), "plano_id").dropna()
    # Pre-aggregate by holder and service topic to bound the rows per join key and per plan window.
    topic_counts = (
        service_conversations(tables, rules)
        .groupBy("cliente_id", "topic_id")
        .agg(count_distinct("id").alias("conversations"))
        .join(holders, "cliente_id")
        .groupBy("plano_id", "topic_id")
        .agg(count("*").alias("holders"), F.sum("conversations").alias("conversations"))
    )
    rank_window = Window.partitionBy("plano_id").orderBy(
        desc("holders"), desc("conversations"), "topic_id"
    )
    top_topics = topic_counts.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= places)
    named_topics = join_lookup(
        top_topics,
        tables[TOPICS].toDF("topic_id", "topic_name"),
        "topic_id",
        spread_by="plano_id",
    )
    reach = col("holders") / col("count")
    return named_topics.join(holders.groupBy("plano_id").count(), "plano_id").select(
        "plano_id",
        "place",
        "topic_id",
        "topic_name",
        "holders",
        "conversations",
        reach.alias("reach"),
    )


def topic_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and mean time gap of topic transitions between a holder's consecutive conversations."""
    required_columns = ["cliente_id", "data_conversa", "topic_id"]
    history = get_conversations(open_tables(spark, source)).dropna(
        subset=required_columns
    )
    lagged_df = with_running_columns(
        deduplicate_conversations(history, *required_columns),
        ["cliente_id"],
        ["data_conversa", "id"],
        {
            "from_topic_id": previous_non_null(col("topic_id")),
            "from_time": previous_non_null(col("data_conversa")),
        },
        keys_like=history,
    )
    gap_seconds = microseconds_between(col("from_time"), col("data_conversa")) / 1e6
    transitions = (
        lagged_df.filter(col("from_topic_id").isNotNull())
        .groupBy("from_topic_id", col("topic_id").alias("to_topic_id"))
        .agg(
            count("*").alias("transitions"),
            count_distinct("cliente_id").alias("holders"),
            avg(gap_seconds).alias("mean_gap_seconds"),
        )
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_topic_id")
    )
    return transitions.select(
        "from_topic_id",
        "to_topic_id",
        "transitions",
        "holders",
        share.alias("share"),
        "mean_gap_seconds",
    )


def frequent_topic_sets(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    least_percent: float = 1,
    least_holders: int = 5,
) -> DataFrame:
    """Find itemsets of two or more service topics that meet the minimum support among service users."""
    baskets = build_topic_baskets(
        service_conversations(open_tables(spark, source), rules)
    )
    weighted_baskets = materialize(
        baskets.groupBy(col("topics").alias("items")).agg(count("*").alias("weight"))
    )
    user_count = weighted_baskets.agg(F.sum("weight")).first()[0] or 0
    itemsets = frequent_itemsets(
        weighted_baskets, max(least_holders, ceil(user_count * least_percent / 100))
    )
    return itemsets.filter(size("items") > 1).select(
        col("items").alias("topic_ids"),
        size("items").alias("set_size"),
        col("weight").alias("holders"),
        try_divide("weight", lit(user_count)).alias("support"),
    )


def build_topic_baskets(conversations: DataFrame) -> DataFrame:
    """Collect each holder's distinct service topics into a sorted ``topics`` array, bounded by the service count."""
    holder_topics = conversations.select("cliente_id", "topic_id").distinct()
    return holder_topics.groupBy("cliente_id").agg(
        sort_array(collect_list("topic_id")).alias("topics")
    )
