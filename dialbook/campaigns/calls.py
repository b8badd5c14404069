"""Parse and normalize call sheet records and match them to holders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trim

from dialbook.functions.dates import parse_day, parse_typed_day
from dialbook.functions.text import (
    clean_phone,
    cpf_key,
    fold_case_and_accents,
    upper_case,
    usable_dial_number,
)
from dialbook.operators.joins import join_salted
from dialbook.rules import Rules
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.sheets import sheet_read
from dialbook.sources.tables import Source, Tables

# Call sheet outcome values for an opt-out, a wrong number and a successful contact.
DO_NOT_CALL = "NAO LIGAR"
WRONG_NUMBER = "NUMERO ERRADO"
REACHED_OUTCOMES = ("ATENDEU", "AGENDOU")


def noted_calls(spark: SparkSession, source: Source, rules: Rules) -> DataFrame:
    """Parse all call sheet rows into typed columns, tolerating variations in manually entered headers and dates.

    Text fields default to '' if the cell or column is missing. Missing or invalid phones, tax ids and dates are null.
    """
    columns = ("nome", "telefone", "cpf", "data_contato", "resultado", "observacao")
    return (
        sheet_read(spark, source, columns, lenient=True)
        .fillna("")
        .select(
            "aba",
            col("linha").alias("record_no"),
            "nome",
            usable_dial_number("telefone", rules.blocked_phones).alias("dial_number"),
            cpf_key("cpf").alias("cpf_key"),
            parse_typed_day(col("data_contato")).alias("call_day"),
            upper_case(trim("resultado")).alias("outcome"),
            "observacao",
        )
    )


def is_do_not_call() -> Column:
    """Return whether ``outcome`` is a do-not-call request, ignoring case and accents."""
    return fold_case_and_accents("outcome") == DO_NOT_CALL.lower()


def normalize_sheet_entries(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the normalized ``telefone``, ``cpf_key``, ``day`` and ``outcome`` of every call sheet row."""
    return sheet_read(
        spark, tables, ("telefone", "cpf", "data_contato", "resultado")
    ).select(
        clean_phone("telefone").alias("telefone"),
        cpf_key("cpf").alias("cpf_key"),
        parse_day(col("data_contato")).alias("day"),
        coalesce(upper_case(trim("resultado")), lit("")).alias("outcome"),
    )


def match_calls_to_holders(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distinct ``cliente_id``, ``day`` and ``outcome`` of dated calls that match a holder.

    Call sheets have no holder ids, so each call is attributed to the lowest holder id with the same tax id.
    """
    calls = (
        normalize_sheet_entries(spark, tables)
        .select("cpf_key", "day", "outcome")
        .dropna()
        .distinct()
    )
    holders = (
        tables[HOLDERS]
        .groupBy(cpf_key("cpf").alias("cpf_key"))
        .agg(F.min("id").alias("cliente_id"))
    )
    matched = join_salted(
        calls, holders, ["cpf_key"], spread_by=struct("day", "outcome")
    )
    return matched.select("cliente_id", "day", "outcome")
