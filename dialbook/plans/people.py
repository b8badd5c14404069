"""Holders and dependents combined into a single people table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from dialbook.functions.dates import age_on
from dialbook.functions.labels import age_band
from dialbook.functions.text import clean_phone, is_usable_phone
from dialbook.operators.joins import join_salted
from dialbook.plans.holders import get_eligible_holders, with_address, with_lookups
from dialbook.rules import DEFAULT_RULES, DEPENDENT, HOLDER, Rules
from dialbook.sources.schemas import DEPENDENTS, HOLDERS
from dialbook.sources.tables import Source, Tables, open_tables

_PERSONAL_COLUMNS = (
    "data_nascimento",
    "idade",
    "nome",
    "genero",
    "telefone_raw",
    "cpf",
    "email",
)
_CONTRACT_COLUMNS = (
    "cep",
    "bairro",
    "cidade",
    "status",
    "forma_pagamento",
    "plano",
    "forma_pagamento_id",
    "mensalidade_carne",
    "mensalidade_cartao_credito",
    "valor_desconto_carne",
    "valor_desconto_cartao_credito",
    "tipo_contrato",
)


def base_people(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return eligible holders and all their dependents, with the household's raw contract and address columns."""
    tables = open_tables(spark, source)
    holders = with_lookups(
        with_address(get_eligible_holders(tables, rules), tables), tables
    )
    members = join_household_members(
        build_people(tables, rules), holders, ["data_inicio_plano", *_CONTRACT_COLUMNS]
    )
    output_cols = [
        "tipo",
        "id",
        "cliente_id",
        "data_inicio_plano",
        *_PERSONAL_COLUMNS,
        *_CONTRACT_COLUMNS,
    ]
    return members.select(*output_cols).toDF(*map(str.upper, output_cols))


def phone_clean(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's phone number with formatting removed, and its ``usable`` flag."""
    return build_people(open_tables(spark, source), rules).select(
        "tipo", "id", "cliente_id", "telefone", "usable"
    )


def person_ages(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's age and age band, using the stored age for holders and the birth date for dependents."""
    people = build_people(open_tables(spark, source), rules)
    band = age_band(col("idade"))
    return people.select(
        "tipo", "id", "data_nascimento", "idade", band.alias("faixa_etaria")
    )


def build_people(tables: Tables, rules: Rules) -> DataFrame:
    """Union holders and dependents with their personal attributes, keyed by ``tipo`` and ``id``.

    ``cliente_id`` identifies the household, ``telefone`` is the cleaned number and ``usable`` flags if it can be called.
    """
    common_cols = ("id", "data_nascimento", "nome", "cpf", "email")
    holders = tables[HOLDERS].select(
        lit(HOLDER).alias("tipo"),
        *common_cols,
        col("id").alias("cliente_id"),
        "idade",
        "genero",
        col("telefone").alias("telefone_raw"),
    )
    dependents = tables[DEPENDENTS].select(
        lit(DEPENDENT).alias("tipo"),
        *common_cols,
        "cliente_id",
        age_on("data_nascimento", rules.as_of).alias("idade"),
        col("telefone_celular").alias("telefone_raw"),
    )
    phone = clean_phone("telefone_raw")
    return holders.unionByName(dependents, allowMissingColumns=True).withColumns(
        {"telefone": phone, "usable": is_usable_phone(phone, rules.blocked_phones)}
    )


def join_household_members(
    people: DataFrame,
    holders: DataFrame,
    inherited_cols: Sequence[str] = (),
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``people`` to ``holders`` by household, adding the holder's ``inherited_cols``.

    A corporate account can have any number of dependents, so the join is salted to handle skew.
    """
    households = holders.select(col("id").alias("cliente_id"), *inherited_cols)
    return join_salted(
        people, households, ["cliente_id"], how, spread_by="id", keys_like=keys_like
    )


def with_dependent_count(holders: DataFrame, tables: Tables) -> DataFrame:
    """Add the number of ``dependents`` to holders."""
    counts = (
        tables[DEPENDENTS]
        .groupBy(col("cliente_id").alias("id"))
        .agg(count("*").alias("dependents"))
    )
    return holders.join(counts, "id", "left").fillna(0, "dependents")


def is_holder() -> Column:
    """Return a predicate that is true for holders. Sorting by its negation puts holders before dependents."""
    return col("tipo") == HOLDER
