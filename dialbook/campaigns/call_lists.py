"""Call lists for the outbound call team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
)

from dialbook.campaigns.calls import DO_NOT_CALL, normalize_sheet_entries
from dialbook.functions.text import cpf_key, dial_number, line_type, national_number
from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize
from dialbook.plans.contacts import contacts
from dialbook.plans.holders import get_eligible_holders
from dialbook.plans.people import is_holder, join_household_members, build_people
from dialbook.plans.service_use import with_usage
from dialbook.rules import ADULT_AGE, DEFAULT_RULES, Rules
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.tables import Source, open_tables


def non_user_call_list(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per phone number whose contacts have never used the service, with its primary contact.

    The primary contact is chosen by priority: holders first, then oldest first.
    """
    tables = open_tables(spark, source)
    contact_list = contacts(
        tables,
        rules,
        with_usage(get_eligible_holders(tables, rules), tables, rules),
        ["used"],
    )
    age = col("idade").cast("long")
    priority = struct(~is_holder(), age.isNull(), -age, "id")
    phones = contact_list.groupBy("telefone").agg(
        bool_or("used").alias("used"),
        min_by(struct("tipo", "id", "nome", "idade"), priority).alias("person"),
        count("*").alias("contacts"),
        count_distinct("cliente_id").alias("households"),
    )
    non_user_phones = phones.filter(~col("used")).select(
        "telefone", "person.*", "contacts", "households"
    )
    return non_user_phones.toDF(
        "TELEFONE", "TIPO", "ID", "NOME", "IDADE", "contacts", "households"
    )


def household_contacts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each eligible household's size and preferred phone: the holder's, falling back to the oldest adult's."""
    tables = open_tables(spark, source)
    people = build_people(
        tables.replacing({HOLDERS: get_eligible_holders(tables, rules)}), rules
    )
    has_usable_phone = col("usable")
    age = col("idade")
    is_candidate = has_usable_phone & (is_holder() | (age >= ADULT_AGE))
    priority = when(is_candidate, struct(~is_holder(), "data_nascimento", "id"))
    # Only eligible households have a holder row in `people`, so no join is needed to check eligibility.
    households = people.groupBy("cliente_id").agg(
        bool_or(is_holder()).alias("eligible"),
        count_if(~is_holder()).alias("dependents"),
        count_if(~is_holder() & age.between(0, ADULT_AGE - 1)).alias("minors"),
        count_distinct(when(has_usable_phone, col("telefone"))).alias("phones"),
        min_by(struct("telefone", "tipo", "id"), priority).alias("best"),
    )
    summary_cols = ("cliente_id", "dependents", "minors", "phones")
    return (
        households.filter("eligible")
        .select(*summary_cols, "best.*")
        .toDF(*summary_cols, "best_phone", "best_tipo", "best_id")
    )


def dial_numbers(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each contact's line type and phone number in dialler format, including the country code."""
    tables = open_tables(spark, source)
    contact_list = contacts(
        tables, rules, get_eligible_holders(tables, rules)
    ).withColumn("national", national_number("telefone"))
    national = col("national")
    formatted_numbers = contact_list.select(
        "tipo", "id", "telefone", line_type(national), dial_number(national)
    )
    return formatted_numbers.toDF("TIPO", "ID", "TELEFONE", "line_type", "dial_number")


def opt_out_suppression(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return contacts with no opt-out recorded for their phone number or tax id in any call sheet.

    Opt-outs never expire and only apply to relatives who share the phone number or tax id.
    """
    tables = open_tables(spark, source)
    entries = normalize_sheet_entries(spark, tables)
    opt_outs = materialize(
        entries.filter(col("outcome") == DO_NOT_CALL).select("telefone", "cpf_key")
    )
    reachable = allowed = (
        build_people(tables, rules)
        .filter("usable")
        .withColumn("cpf_key", cpf_key("cpf"))
    )
    for join_key in opt_outs.columns:
        opt_out_keys = opt_outs.select(join_key).dropna().distinct()
        allowed = join_salted(
            allowed,
            opt_out_keys,
            [join_key],
            "left_anti",
            spread_by="id",
            keys_like=reachable,
        )
    contact_list = join_household_members(
        allowed,
        with_usage(get_eligible_holders(tables, rules), tables, rules),
        ["uso"],
        keys_like=reachable,
    )
    output_cols = ("tipo", "id", "nome", "telefone", "uso")
    return contact_list.select(*output_cols).toDF(*map(str.upper, output_cols))
