"""Normalize holder and dependent records for matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, when

from dialbook.functions.text import cpf_key, normalize_name, lower_trimmed
from dialbook.plans.people import is_holder, build_people
from dialbook.rules import DEPENDENT, DUMMY_DATE, HOLDER, Rules
from dialbook.sources.tables import Tables


def normalize_records(tables: Tables, rules: Rules) -> DataFrame:
    """Return each person's ``record`` key, household id and identifiers, nulling invalid or placeholder values.

    The ``record`` struct sorts holders before dependents, then by id.
    """
    birth_date = col("data_nascimento")
    email = lower_trimmed("email")
    return build_people(tables, rules).select(
        struct((~is_holder()).alias("is_dependent"), "id").alias("record"),
        "cliente_id",
        nullif(normalize_name("nome"), lit("")).alias("name"),
        when(birth_date != DUMMY_DATE, birth_date).alias("birth"),
        cpf_key("cpf").alias("cpf"),
        when(col("usable"), col("telefone")).alias("phone"),
        when(col("email").contains("@"), email).alias("email"),
    )


def record_columns(record: Column, prefix: str = "") -> tuple[Column, Column]:
    """Flatten a ``record`` struct into ``tipo`` and ``id`` columns, with an optional name prefix."""
    person_type = when(record["is_dependent"], DEPENDENT).otherwise(HOLDER)
    return person_type.alias(f"{prefix}tipo"), record["id"].alias(f"{prefix}id")
