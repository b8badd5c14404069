"""Plan holder eligibility and enrichment with address, plan, tenure and price."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from dialbook.functions.dates import days_until
from dialbook.functions.labels import tenure_label
from dialbook.functions.text import place_name, clean_whitespace
from dialbook.operators.joins import join_lookup, join_salted
from dialbook.rules import (
    CARD_PAYMENT,
    DEFAULT_CONTRACT_TYPE,
    DEFAULT_RULES,
    SLIP_PAYMENT,
    Rules,
)
from dialbook.sources.schemas import (
    ADDRESSES,
    HOLDERS,
    PAYMENT_METHODS,
    PLANS,
    STATUSES,
)
from dialbook.sources.tables import Source, Tables, open_tables


def eligible_holders(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return holders eligible for contact, with their raw address, status, payment method and plan.

    Holders with no matching address or lookup row are kept, with nulls in those columns.
    """
    tables = open_tables(spark, source)
    return with_lookups(
        with_address(get_eligible_holders(tables, rules), tables), tables
    ).select(
        "id",
        "nome",
        "idade",
        "forma_pagamento_id",
        "plano_id",
        "cep",
        "bairro",
        "cidade",
        "status",
        "forma_pagamento",
        "plano",
        "mensalidade_carne",
        "mensalidade_cartao_credito",
    )


def address_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Return all addresses with tabs and surrounding spaces removed, and district and city uppercased."""
    return open_tables(spark, source)[ADDRESSES].withColumns(cleaned_address_columns())


def holder_tenure(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each holder's tenure in days, with the label used in the contact list."""
    tenure_days = days_until("data_inicio_plano", rules.as_of)
    holders = open_tables(spark, source)[HOLDERS]
    return holders.select(
        "id",
        tenure_days.alias("dias_casa"),
        tenure_label(tenure_days).alias("tempo_de_casa"),
    )


def effective_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each holder's plan fee, effective monthly price and contract type."""
    tables = open_tables(spark, source)
    priced_holders = with_plan(tables[HOLDERS], tables).withColumns(
        contract_term_columns()
    )
    return priced_holders.select(
        "id", "forma_pagamento_id", "mensalidade", "desconto_valor", "tipo_contrato"
    )


def eligibility_conditions(rules: Rules) -> dict[str, Column]:
    """Return the four holder eligibility predicates, keyed by name. A null value never satisfies a predicate."""
    plan_id = col("plano_id")
    return {
        "status": col("status_cliente_id") == rules.status,
        "payment": col("forma_pagamento_id").isin(*rules.payment_methods),
        "plan": plan_id.isNotNull() & ~plan_id.isin(*rules.excluded_plans),
        "age": col("idade") >= rules.minimum_age,
    }


def is_eligible(rules: Rules) -> Column:
    """Combine all eligibility conditions into one filter that supports predicate pushdown."""
    return reduce(and_, eligibility_conditions(rules).values())


def get_eligible_holders(tables: Tables, rules: Rules) -> DataFrame:
    """Return the eligible rows of the holder table."""
    return tables[HOLDERS].filter(is_eligible(rules))


def with_address(holders: DataFrame, tables: Tables) -> DataFrame:
    """Add ``cep``, ``bairro`` and ``cidade``. The join is salted because default or null addresses can cause skew."""
    addresses = tables[ADDRESSES].withColumnRenamed("id", "endereco_id")
    return join_salted(holders, addresses, ["endereco_id"], "left", spread_by="id")


def with_plan(holders: DataFrame, tables: Tables) -> DataFrame:
    """Add the plan's name as ``plano``, and its two fees."""
    plans = tables[PLANS].withColumnsRenamed({"id": "plano_id", "nome": "plano"})
    return join_lookup(holders, plans, "plano_id", spread_by="id")


def with_lookups(holders: DataFrame, tables: Tables) -> DataFrame:
    """Add the plan columns, ``status`` and ``forma_pagamento`` from their lookup tables."""
    for table, join_key, label_col in (
        (STATUSES, "status_cliente_id", "status"),
        (PAYMENT_METHODS, "forma_pagamento_id", "forma_pagamento"),
    ):
        holders = join_lookup(
            holders, tables[table].toDF(join_key, label_col), join_key, spread_by="id"
        )
    return with_plan(holders, tables)


def cleaned_address_columns() -> dict[str, Column]:
    """Return expressions that normalize the three address columns for the contact list."""
    return {
        "cep": clean_whitespace("cep"),
        "bairro": place_name("bairro"),
        "cidade": place_name("cidade"),
    }


def contract_term_columns() -> dict[str, Column]:
    """Return expressions for fee, effective price and contract type. Requires the columns from ``with_plan``.

    Despite its name, "desconto" is a negotiated price that overrides the fee; zero means no override.
    """
    fee = _amount_for_payment_method("mensalidade")
    negotiated_price = _amount_for_payment_method("valor_desconto")
    return {
        "mensalidade": fee,
        "desconto_valor": when(negotiated_price != 0, negotiated_price).otherwise(fee),
        "tipo_contrato": coalesce("tipo_contrato", lit(DEFAULT_CONTRACT_TYPE)),
    }


def _amount_for_payment_method(col_prefix: str) -> Column:
    payment_method = col("forma_pagamento_id")
    card_amount = col(f"{col_prefix}_cartao_credito")
    slip_amount = col(f"{col_prefix}_carne")
    return when(payment_method == CARD_PAYMENT, card_amount).when(
        payment_method == SLIP_PAYMENT, slip_amount
    )
