"""Build the daily call queue and assign it to callers round-robin."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count_distinct,
    desc_nulls_last,
    lit,
    min_by,
    struct,
    when,
)

from dialbook.campaigns.calls import is_do_not_call, noted_calls
from dialbook.campaigns.effect import campaign_control_group
from dialbook.campaigns.experiments import campaign_entries
from dialbook.functions.numbers import integer_divide
from dialbook.functions.text import cpf_key, dial_number, national_number
from dialbook.operators.joins import join_salted
from dialbook.operators.ordering import with_global_row_index
from dialbook.operators.staging import materialize, resolve_output_location
from dialbook.plans.holders import (
    contract_term_columns,
    get_eligible_holders,
    with_plan,
)
from dialbook.plans.people import is_holder, join_household_members, build_people
from dialbook.rules import ADULT_AGE, DEFAULT_RULES, MAX_PLAUSIBLE_AGE, Rules
from dialbook.sinks.table import KeyedTable
from dialbook.sources.tables import Source, Tables, open_tables

_ARMS_SCHEMA = "id BIGINT, arm STRING"


def call_queue(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    callers: int = 20,
    rest_days: int = 30,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Return each number callable on the as-of date, with its primary contact, assigned caller and queue position.

    A number is suppressed if any of its contacts has used the service, opted out or is in a control group; if it
    was called in the last ``rest_days``; or if it has no adult contact with a plausible age. Numbers are normalized
    and sheets are parsed leniently, so formatting differences do not bypass suppression. The queue is ordered by
    fewest previous calls, then by highest contract price.

    Controls include those of active campaigns and those sampled with ``seed``. A holder's arm is persisted at
    ``target`` on the first day they qualify, so assignments stay stable as the eligible population changes.
    """
    tables = open_tables(spark, source)
    calls = materialize(
        noted_calls(spark, tables, rules).select(
            "dial_number", "cpf_key", "call_day", "outcome"
        )
    )
    call_history = calls.groupBy("dial_number").agg(
        count_distinct("call_day").alias("earlier_calls"),
        bool_or(
            is_do_not_call() | (col("call_day") > rules.as_of - timedelta(rest_days))
        ).alias("barred"),
    )
    assignments = _holders_to_call(
        spark,
        tables,
        rules,
        seed,
        KeyedTable(resolve_output_location(spark, target), ["id"], _ARMS_SCHEMA),
    )
    eligible_numbers = (
        _callable_numbers(tables, rules, calls.filter(is_do_not_call()), assignments)
        .join(call_history, "dial_number", "left")
        .fillna({"earlier_calls": 0, "barred": False})
        .filter(~col("barred"))
        .select("dial_number", "person.*", "earlier_calls")
    )
    order_cols = [
        col("earlier_calls"),
        desc_nulls_last("desconto_valor"),
        col("dial_number"),
    ]
    position = col("position")
    return with_global_row_index(eligible_numbers, order_cols, "position").select(
        (position % callers + 1).cast("int").alias("caller"),
        (integer_divide(position, callers) + 1).alias("turn"),
        *eligible_numbers.columns,
    )


def _holders_to_call(
    spark: SparkSession,
    tables: Tables,
    rules: Rules,
    seed: int,
    assignment_table: KeyedTable,
) -> DataFrame:
    """Persist new assignments and return eligible non-users with their stored ``arm``, excluding active campaign controls."""
    is_active = lit(rules.as_of).between(col("data_inicio"), col("data_fim"))
    active_controls = (
        campaign_entries(tables)
        .filter(is_active & ~col("called"))
        .select(col("cliente_id").alias("id"))
    )
    assignments = campaign_control_group(spark, tables, rules, seed).select("id", "arm")
    assignment_table.merge(assignments.join(assignment_table.read(), "id", "left_anti"))
    return (
        assignment_table.read()
        .join(assignments, "id", "left_semi")
        .join(active_controls, "id", "left_anti")
    )


def _callable_numbers(
    tables: Tables, rules: Rules, opt_outs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return valid numbers whose contacts are all callable, with the primary contact in ``person``."""
    holders = with_plan(
        get_eligible_holders(tables, rules).join(assignments, "id", "left"), tables
    ).withColumns(contract_term_columns())
    reachable = (
        build_people(tables, rules)
        .filter("usable")
        .withColumn("cpf_key", cpf_key("cpf"))
    )
    opt_out_keys = opt_outs.select("cpf_key", lit(True).alias("refused")).distinct()
    flagged_people = join_salted(
        reachable, opt_out_keys, ["cpf_key"], "left", spread_by="id"
    )
    # Service users have a null arm, so this only matches non-users outside the control group.
    is_callable = col("arm").eqNullSafe("contact") & col("refused").isNull()
    age = col("idade")
    priority = when(
        age.between(ADULT_AGE, MAX_PLAUSIBLE_AGE), struct(~is_holder(), -age, "id")
    )
    return (
        join_household_members(
            flagged_people, holders, ["arm", "desconto_valor"], keys_like=reachable
        )
        .groupBy(national_number("telefone").alias("national"))
        .agg(
            bool_and(is_callable).alias("may_call"),
            min_by(struct("tipo", "id", "nome", "desconto_valor"), priority).alias(
                "person"
            ),
        )
        .withColumn("dial_number", when(col("may_call"), dial_number(col("national"))))
        .dropna(subset=["dial_number", "person"])
    )
