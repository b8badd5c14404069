"""Ingest call sheets into a typed call log and derive phone number corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when

from dialbook.campaigns.calls import REACHED_OUTCOMES, WRONG_NUMBER, noted_calls
from dialbook.files import Location
from dialbook.functions.text import cpf_key, usable_dial_number
from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, resolve_output_location
from dialbook.plans.people import build_people
from dialbook.rules import DEFAULT_RULES, Rules
from dialbook.sinks.table import DELETE_COLUMN, KeyedTable, StoredTable
from dialbook.sources.csv_files import read_csv_tabs
from dialbook.sources.schemas import SHEET_ROWS, SourceError
from dialbook.sources.tables import Source, open_tables

_ACCEPTED = "accepted"
_RECORD_KEY = ["aba", "record_no"]


def call_sheet_import(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest a directory of call sheet CSV exports and return the parsed records with their validation status.

    Records with a person identifier and a call date go to ``target/calls``; the rest go to ``target/quarantine``.
    Reimporting a tab replaces its existing records and leaves other tabs unchanged.
    """
    if not Location(spark, source).exists():
        raise SourceError(f"there is no folder of call sheets at {source}")
    raw_records = materialize(read_csv_tabs(spark, source))
    output_dir = resolve_output_location(spark, target)
    validation_status = (
        when(col("dial_number").isNull() & col("cpf_key").isNull(), "no_person")
        .when(col("call_day").isNull(), "no_day")
        .otherwise(_ACCEPTED)
    )
    validated = materialize(
        noted_calls(spark, {SHEET_ROWS: raw_records}, rules).withColumn(
            "verdict", validation_status
        )
    )
    is_accepted = col("verdict") == _ACCEPTED
    imported_tabs = raw_records.filter(col("linha") == 1).select("aba")
    for table_name, rows in (
        ("calls", validated.filter(is_accepted).drop("verdict")),
        ("quarantine", validated.filter(~is_accepted)),
    ):
        table = KeyedTable(output_dir / table_name, _RECORD_KEY)
        changes = rows.withColumn(DELETE_COLUMN, lit(False))
        if table.exists():
            existing_rows = join_salted(
                table.read(), imported_tabs, ["aba"], "left_semi", spread_by="record_no"
            )
            changes = changes.unionByName(
                existing_rows.join(rows, _RECORD_KEY, "left_anti").withColumn(
                    DELETE_COLUMN, lit(True)
                )
            )
        table.merge(changes)
    return validated


def phone_corrections(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write phone corrections (fill, replace or clear) to ``target``, based on call outcomes matched by tax id.

    The latest reached or wrong-number outcome sets the status of each (tax id, number) pair; same-day ties resolve
    to wrong number. A wrong or undialable number is replaced with the most recently confirmed one, if any.
    """
    tables = open_tables(spark, source)
    outcome = col("outcome")
    calls = noted_calls(spark, tables, rules).dropna(
        subset=["cpf_key", "dial_number", "call_day"]
    )
    latest_outcomes = materialize(
        calls.filter(outcome.isin(*REACHED_OUTCOMES, WRONG_NUMBER))
        .groupBy("cpf_key", "dial_number")
        .agg(
            F.max(struct("call_day", (outcome == WRONG_NUMBER).alias("wrong"))).alias(
                "last"
            )
        )
        .select("cpf_key", "dial_number", "last.*")
    )
    latest_first = struct(-unix_date("call_day"), "dial_number", "call_day")
    latest_confirmed = (
        latest_outcomes.filter(~col("wrong"))
        .groupBy("cpf_key")
        .agg(F.min(latest_first).alias("best"))
    )
    wrong_numbers = latest_outcomes.filter("wrong").select(
        "cpf_key", col("dial_number").alias("old_number"), "wrong"
    )

    key_cols = cpf_key("cpf").alias("cpf_key"), usable_dial_number(
        "telefone", rules.blocked_phones
    ).alias("old_number")
    enriched = people = (
        build_people(tables, rules)
        .select("tipo", "id", *key_cols)
        .dropna(subset="cpf_key")
    )
    for lookup, join_keys in (
        (latest_confirmed, ["cpf_key"]),
        (wrong_numbers, ["cpf_key", "old_number"]),
    ):
        enriched = join_salted(
            enriched, lookup, join_keys, "left", spread_by="id", keys_like=people
        )
    old_number = col("old_number")
    new_number = col("best.dial_number")
    corrections = enriched.filter(
        col("wrong") | (old_number.isNull() & new_number.isNotNull())
    ).select(
        "tipo",
        "id",
        when(old_number.isNull(), "fill")
        .when(new_number.isNull(), "clear")
        .otherwise("replace")
        .alias("action"),
        old_number,
        new_number.alias("new_number"),
        col("best.call_day").alias("confirmed_on"),
    )
    return StoredTable(resolve_output_location(spark, target)).replace(corrections)
