"""Usage, revenue and district coverage reports for targeting non-users."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    lit,
    try_divide,
    when,
)

from dialbook.functions.labels import age_band
from dialbook.operators.joins import join_salted
from dialbook.operators.ordering import nth_smallest
from dialbook.operators.staging import materialize
from dialbook.plans.contacts import contacts
from dialbook.plans.holders import (
    cleaned_address_columns,
    contract_term_columns,
    get_eligible_holders,
    with_address,
    with_plan,
)
from dialbook.plans.people import build_people
from dialbook.plans.service_use import with_usage
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source, open_tables


def usage_rate_cube(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the service usage rate of contacts by type, age band and plan, with all subtotals.

    ``rolled_up`` is the ``grouping_id`` bitmask of rolled-up dimensions: 4 for type, 2 for age band, 1 for plan.
    """
    tables = open_tables(spark, source)
    holders = with_plan(
        with_usage(get_eligible_holders(tables, rules), tables, rules), tables
    )
    dimensions = ("TIPO", "FAIXA_ETARIA", "PLANO")
    contact_list = contacts(tables, rules, holders, ["plano", "used"])
    cube = (
        contact_list.select("tipo", age_band(col("idade")), "plano", "telefone", "used")
        .toDF(*dimensions, "telefone", "used")
        .groupBy(*dimensions, "telefone")
        .agg(F.count("*").alias("contacts"), count_if("used").alias("used"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("contacts").alias("contacts"),
            F.sum("used").alias("used"),
            count_distinct("telefone").alias("phones"),
        )
    )
    usage_rate = col("used") / col("contacts")
    return cube.select(
        "rolled_up",
        *dimensions,
        "contacts",
        "used",
        "phones",
        usage_rate.alias("usage_rate"),
    )


def plan_revenue(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate monthly revenue from eligible holders by plan and payment method.

    Includes total discounts relative to the plan fee, revenue from non-users, and the exact median
    price (the lower median for even counts).
    """
    tables = open_tables(spark, source)
    holders = with_plan(
        with_usage(get_eligible_holders(tables, rules), tables, rules), tables
    ).withColumns(contract_term_columns())
    group_cols = ["plano_id", "forma_pagamento_id"]
    price = col("desconto_valor")
    fee = col("mensalidade")
    count = col("count")
    price_counts = materialize(
        holders.groupBy(*group_cols, "plano", fee, price, "used").count()
    )

    def weighted_sum(amount: Column) -> Column:
        return coalesce(F.sum(amount * count), lit(0)).cast("decimal(22,2)")

    totals = price_counts.groupBy(*group_cols, "plano").agg(
        F.sum(count).alias("holders"),
        F.sum(when(price.isNotNull(), count).otherwise(0)).alias("priced"),
        weighted_sum(price).alias("monthly_total"),
        weighted_sum(when(price < fee, fee - price)).alias("discount_total"),
        weighted_sum(when(~col("used"), price)).alias("non_user_total"),
    )
    medians = nth_smallest(
        price_counts.filter(price.isNotNull()),
        group_cols,
        "desconto_valor",
        rank=lambda total: ceil(total / 2),
        bucket=floor(price / 10_000),
        weight=count,
    )
    return totals.join(
        medians.select(*group_cols, price.alias("median_price")), group_cols, "left"
    )


def district_coverage(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each city's districts by reachable non-users and report the share of people with a usable phone."""
    tables = open_tables(spark, source)
    holders = with_usage(
        with_address(get_eligible_holders(tables, rules), tables), tables, rules
    )
    household_sizes = (
        build_people(tables, rules)
        .groupBy(col("cliente_id").alias("id"))
        .agg(F.count("*").alias("people"), count_if("usable").alias("reachable"))
    )
    districts = materialize(
        holders.join(household_sizes, "id")
        .withColumns(cleaned_address_columns())
        .groupBy("cidade", "bairro")
        .agg(
            F.sum("people").alias("people"),
            F.sum("reachable").alias("reachable"),
            F.sum(when(col("used"), 0).otherwise(col("reachable"))).alias("non_users"),
        )
    )
    # District names are free text and can have high cardinality within a city. Rank the few distinct
    # non-user counts instead, to keep window partitions small.
    city_window = Window.partitionBy("cidade")
    non_users = col("non_users")
    count = col("count")
    rank_lookup = (
        districts.groupBy("cidade", "non_users")
        .count()
        .select(
            "cidade",
            "non_users",
            try_divide(non_users, F.sum(non_users * count).over(city_window)).alias(
                "city_share"
            ),
            (F.sum(count).over(city_window.orderBy(non_users.desc())) - count + 1)
            .cast("int")
            .alias("city_rank"),
        )
    )
    ranked = join_salted(
        districts,
        rank_lookup,
        ["cidade", "non_users"],
        spread_by="bairro",
        null_safe=True,
    )
    reach_rate = col("reachable") / col("people")
    return ranked.select(
        *districts.columns, reach_rate.alias("reach_rate"), "city_share", "city_rank"
    )
