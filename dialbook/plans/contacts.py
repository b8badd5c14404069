"""Query plans for the contact list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialbook.functions.dates import days_until
from dialbook.functions.labels import age_band, tenure_label
from dialbook.plans.holders import (
    cleaned_address_columns,
    contract_term_columns,
    get_eligible_holders,
    with_address,
    with_lookups,
)
from dialbook.plans.people import join_household_members, build_people
from dialbook.plans.service_use import with_usage
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sources.tables import Source, Tables, open_tables

# Output columns of the published contact list.
LIST_COLUMNS = (
    "TIPO",
    "ID",
    "DATA_INICIO_PLANO",
    "DATA_NASCIMENTO",
    "IDADE",
    "FAIXA_ETARIA",
    "NOME",
    "GENERO",
    "TELEFONE",
    "CPF",
    "EMAIL",
    "CEP",
    "BAIRRO",
    "CIDADE",
    "STATUS",
    "FORMA_PAGAMENTO",
    "PLANO",
    "TEMPO_DE_CASA",
    "DESCONTO_VALOR",
    "TIPO_CONTRATO",
    "USO",
)
LIST_KEY = ("TIPO", "ID")

_HOUSEHOLD_COLUMNS = (
    "data_inicio_plano",
    "cep",
    "bairro",
    "cidade",
    "status",
    "forma_pagamento",
    "plano",
    "tempo_de_casa",
    "desconto_valor",
    "tipo_contrato",
    "uso",
)


def contact_list(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return contact details for every member of an eligible household who has a usable phone number.

    People who share a phone number are not deduplicated, and a dependent is listed even if the holder
    has no usable number. Dependents inherit their holder's address, contract and usage flag.
    """
    return build_contact_list_with_households(open_tables(spark, source), rules).drop(
        "CLIENTE_ID"
    )


def build_contact_list_with_households(tables: Tables, rules: Rules) -> DataFrame:
    """Build the contact list with the holder's id appended as ``CLIENTE_ID``.

    Household attributes are computed once on narrow holder rows. People are joined last, reusing the
    partitioning from the usage flag join, so names and emails are shuffled only once.
    """
    holders = with_usage(
        with_address(get_eligible_holders(tables, rules), tables), tables, rules
    )
    tenure = tenure_label(days_until("data_inicio_plano", rules.as_of))
    households = with_lookups(holders, tables).withColumns(
        {
            **cleaned_address_columns(),
            **contract_term_columns(),
            "tempo_de_casa": tenure,
        }
    )
    contacts_df = contacts(tables, rules, households, _HOUSEHOLD_COLUMNS)
    output_cols = (*LIST_COLUMNS, "CLIENTE_ID")
    return (
        contacts_df.withColumn("faixa_etaria", age_band(col("idade")))
        .select(*map(str.lower, output_cols))
        .toDF(*output_cols)
    )


def contacts(
    tables: Tables, rules: Rules, holders: DataFrame, inherited_cols: Sequence[str] = ()
) -> DataFrame:
    """Return household members of ``holders`` who have a usable phone number, with the holder's ``inherited_cols``.

    Reports that need only part of the contact list call this directly to avoid unnecessary joins.
    """
    people = build_people(tables, rules)
    return join_household_members(
        people.filter("usable"), holders, inherited_cols, keys_like=people
    )
