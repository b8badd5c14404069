"""Which conversations count as use of the service, and which households have had one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, to_date

from dialbook.functions.labels import usage_label
from dialbook.plans.people import join_household_members, build_people
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import HISTORY, HOLDERS, TOPIC_COLUMN, TOPICS
from dialbook.sources.tables import Source, Tables, open_tables


def usage_counts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The number of history rows on a service topic for each holder id that has any."""
    uses = service_conversations(open_tables(spark, source), rules)
    return uses.groupBy("cliente_id").agg(count("*").alias("qtd"))


def usage_flags(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For everybody in a known household, eligible or not, whether it has ever used the service."""
    tables = open_tables(spark, source)
    holders = with_usage(tables[HOLDERS], tables, rules)
    return join_household_members(build_people(tables, rules), holders, ["uso"]).select(
        "tipo", "id", "cliente_id", "uso"
    )


def get_conversations(tables: Tables) -> DataFrame:
    """The history as delivered, copies included, with its topic column named ``topic_id``."""
    return tables[HISTORY].withColumnRenamed(TOPIC_COLUMN, "topic_id")


def service_conversations(tables: Tables, rules: Rules) -> DataFrame:
    """The ``conversations`` that name a holder and a service topic that still exists."""
    is_listed = col("topic_id").isin(*rules.service_topics)
    candidates = get_conversations(tables).filter(
        is_listed & col("cliente_id").isNotNull()
    )
    return candidates.join(_get_service_topics(tables, rules), "topic_id", "left_semi")


def flag_service_conversations(tables: Tables, rules: Rules) -> DataFrame:
    """All ``conversations``, with ``is_service`` saying whether the topic is a service topic."""
    topics = _get_service_topics(tables, rules).withColumn("is_service", lit(True))
    return (
        get_conversations(tables)
        .join(topics, "topic_id", "left")
        .fillna(False, "is_service")
    )


def get_dated_service_conversations(tables: Tables, rules: Rules) -> DataFrame:
    """The ``service_conversations`` whose time is known, with their calendar ``day``."""
    uses = service_conversations(tables, rules).filter(col("data_conversa").isNotNull())
    return uses.withColumn("day", to_date("data_conversa"))


def deduplicate_conversations(history: DataFrame, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of each conversation, however often it was delivered.

    Deliveries of one id are exact copies, so they collapse on the map side before the shuffle.
    """
    return history.select("id", *columns).distinct()


def get_service_user_ids(tables: Tables, rules: Rules) -> DataFrame:
    """The ``id`` of every holder who has used the service, once."""
    return (
        service_conversations(tables, rules)
        .select(col("cliente_id").alias("id"))
        .distinct()
    )


def with_usage(holders: DataFrame, tables: Tables, rules: Rules) -> DataFrame:
    """Add ``used`` and its label ``uso``. The history shrinks to one row per holder before the join."""
    flagged = holders.join(
        get_service_user_ids(tables, rules).withColumn("used", lit(True)), "id", "left"
    )
    used = col("used").isNotNull()
    return flagged.withColumns({"used": used, "uso": usage_label(used)})


def _get_service_topics(tables: Tables, rules: Rules) -> DataFrame:
    # Topic ids are unique, so the broadcast has no more rows than the rules list topics.
    listed = tables[TOPICS].filter(col("id").isin(*rules.service_topics))
    return broadcast(listed.select(col("id").alias("topic_id")))
