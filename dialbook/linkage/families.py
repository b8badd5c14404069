"""Group contracts into extended families based on shared phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from dialbook.operators.graphs import connected_components
from dialbook.operators.joins import join_salted
from dialbook.operators.paths import find_nearest_sources
from dialbook.operators.staging import materialize
from dialbook.plans.people import (
    join_household_members,
    build_people,
    with_dependent_count,
)
from dialbook.plans.service_use import get_service_user_ids
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.tables import Source, Tables, open_tables


def linked_contract_groups(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    most_holders: int = 10,
) -> DataFrame:
    """Assign each holder to an extended family so that one caller can handle the whole group.

    A group is a connected component of households that share phone numbers, identified by its lowest holder id.
    Numbers shared by more than ``most_holders`` households are treated as placeholders and ignored.
    """
    tables = open_tables(spark, source)
    links = _phone_links(tables, rules, most_holders)
    edges = links.select(col("node").alias("a"), col("first").alias("b")).filter(
        col("a") != col("b")
    )
    components = connected_components(edges).toDF("id", "component")
    household_sizes = with_dependent_count(
        tables[HOLDERS].select("id"), tables
    ).withColumn("people", col("dependents") + 1)
    group_stats = (
        components.join(household_sizes, "id")
        .groupBy("component")
        .agg(
            F.min("id").alias("group_id"),
            count("*").alias("group_holders"),
            F.sum("people").alias("group_people"),
        )
    )
    linked_holders = join_salted(components, group_stats, ["component"], spread_by="id")
    return household_sizes.join(linked_holders, "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_holders", lit(1)).alias("group_holders"),
        coalesce("group_people", "people").alias("group_people"),
    )


def referral_distance(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    most_holders: int = 10,
) -> DataFrame:
    """For each holder who has never used the service, find the nearest linked user who could refer them.

    Distance is the number of hops over the phone links used by ``linked_contract_groups``. Ties are broken
    by lowest id. ``hops`` and ``nearest_user_id`` are null if the group has no users.
    """
    tables = open_tables(spark, source)
    users = materialize(get_service_user_ids(tables, rules))
    nearest_users = find_nearest_sources(
        _phone_links(tables, rules, most_holders), users.toDF("node")
    )
    referrals = nearest_users.filter(col("hops") > 0).toDF(
        "id", "hops", "nearest_user_id"
    )
    return (
        tables[HOLDERS]
        .select("id")
        .join(users, "id", "left_anti")
        .join(referrals, "id", "left")
    )


def _phone_links(tables: Tables, rules: Rules, most_holders: int) -> DataFrame:
    """Build edges from holders (``node``) to shared phones (``hub``); ``first`` is the phone's lowest holder id."""
    people_with_phone = (
        build_people(tables, rules)
        .filter("usable")
        .withColumnRenamed("telefone", "hub")
    )
    holder_phones = (
        join_household_members(people_with_phone, tables[HOLDERS])
        .select(col("cliente_id").alias("node"), "hub")
        .distinct()
    )
    phone_stats = holder_phones.groupBy("hub").agg(
        count("*").alias("holders"), F.min("node").alias("first")
    )
    shared_phones = phone_stats.filter(col("holders").between(2, most_holders)).drop(
        "holders"
    )
    return materialize(
        join_salted(
            holder_phones,
            shared_phones,
            ["hub"],
            spread_by="node",
            keys_like=people_with_phone,
        )
    )
