"""Report who is excluded from the contact list and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from dialbook.operators.staging import resolve_output_location
from dialbook.plans.holders import eligibility_conditions
from dialbook.plans.people import join_household_members, build_people
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import StoredTable
from dialbook.sources.schemas import HOLDERS
from dialbook.sources.tables import Source, open_tables


def contact_rejects(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the table at ``target`` with every excluded person and the first rule they fail.

    Household rules are checked first ('no_holder', 'status', 'payment', 'plan', 'age'), then the person's
    own phone ('no_phone', 'blocked_phone'). The rejects and the contact list together cover every person.
    """
    tables = open_tables(spark, source)
    first_failure = coalesce(
        *(when(~passed, name) for name, passed in _eligibility_flags(rules).items())
    )
    eligibility_df = tables[HOLDERS].select(
        "id", lit(True).alias("known"), first_failure.alias("failure")
    )
    reason = coalesce(
        when(col("known").isNull(), "no_holder"),
        "failure",
        when(
            ~col("usable"),
            when(col("telefone") != "", "blocked_phone").otherwise("no_phone"),
        ),
    )
    joined_df = join_household_members(
        build_people(tables, rules), eligibility_df, ["known", "failure"], "left"
    )
    rejects_df = joined_df.select(
        "tipo", "id", "cliente_id", reason.alias("reason")
    ).dropna(subset="reason")
    return StoredTable(resolve_output_location(spark, target)).replace(rejects_df)


def eligibility_rule_overlap(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count holders, dependents and reachable people for each combination of passed and failed rules.

    A row with a single failed rule shows how many contacts would be added by relaxing that rule.
    """
    tables = open_tables(spark, source)
    households_df = (
        build_people(tables, rules)
        .groupBy(col("cliente_id").alias("id"))
        .agg(
            (count("*") - 1).alias("dependents"), count_if("usable").alias("reachable")
        )
    )
    return (
        tables[HOLDERS]
        .join(households_df, "id")
        .groupBy(
            *(
                passed.alias(f"{name}_ok")
                for name, passed in _eligibility_flags(rules).items()
            )
        )
        .agg(
            count("*").alias("holders"),
            F.sum("dependents").alias("dependents"),
            F.sum("reachable").alias("reachable"),
        )
    )


def _eligibility_flags(rules: Rules) -> dict[str, Column]:
    return {
        name: condition.eqNullSafe(True)
        for name, condition in eligibility_conditions(rules).items()
    }
