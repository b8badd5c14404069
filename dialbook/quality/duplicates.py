"""Detect duplicate phone numbers and tax IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from dialbook.functions.text import cpf_key
from dialbook.plans.people import is_holder, build_people
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source, open_tables


def shared_phones(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    most_households: int = 10,
) -> DataFrame:
    """Find usable phones shared across households, flagging those above ``most_households`` as likely placeholders."""
    people_df = build_people(open_tables(spark, source), rules).filter(
        col("usable") & col("cliente_id").isNotNull()
    )
    phone_stats_df = people_df.groupBy("telefone").agg(
        count_distinct("cliente_id").alias("households"),
        count("*").alias("people"),
        count_if(is_holder()).alias("holders"),
        F.min("cliente_id").alias("first_cliente_id"),
    )
    household_count = col("households")
    return phone_stats_df.filter(household_count > 1).withColumn(
        "suspect", household_count > most_households
    )


def duplicate_people(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate tax IDs and select the surviving record and phone for each.

    Holder records take priority over dependent records, then newer records over older ones. The phone
    comes from the highest-priority record that has a usable one.
    """
    people_df = build_people(open_tables(spark, source), rules).withColumn(
        "cpf_key", cpf_key("cpf")
    )
    priority = struct(is_holder(), "id")
    survivor_fields = struct(
        col("tipo").alias("keep_tipo"), col("id").alias("keep_id"), "nome"
    )
    cpf_stats_df = people_df.groupBy("cpf_key").agg(
        count("cpf_key").alias("records"),
        count_if(is_holder()).alias("holders"),
        count_distinct("data_nascimento").alias("birth_dates"),
        max_by(survivor_fields, priority).alias("kept"),
        max_by("telefone", when(col("usable"), priority)).alias("telefone"),
    )
    return cpf_stats_df.filter(col("records") > 1).select(
        "cpf_key", "records", "holders", "birth_dates", "kept.*", "telefone"
    )
