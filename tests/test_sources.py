"""Tests for reading, validating and snapshotting the source tables."""

import csv
import json
from collections import Counter
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error

from dialbook.files import Location
from dialbook.plans.contacts import contact_list
from dialbook.sinks.table import StoredTable
from dialbook.sources.csv_files import read_csv_tabs, read_text_table
from dialbook.sources.schemas import LIST_TABLES, SourceError
from dialbook.sources.sheets import sheet_read
from dialbook.sources.snapshot import source_snapshot
from dialbook.sources.tables import open_tables
from dialbook.sources.validation import source_validation
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    assert_matches_sql,
    holder,
    collect_rows,
    session_settings,
    write_tables,
)


def test_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="no table clientes"):
        contact_list(spark, tmp_path)


def test_error_reports_missing_columns_and_type_mismatches(spark, small):
    tables = open_tables(spark, small)
    invalid_df = tables["clientes"].drop("telefone").withColumn("idade", lit("forty"))
    with pytest.raises(
        SourceError,
        match="clientes: column idade is string, not int; column telefone is missing",
    ):
        contact_list(spark, tables.replacing({"clientes": invalid_df}))


def test_database_column_names_and_types_are_normalized(spark, small):
    tables = open_tables(spark, small)
    casts = {
        "id": col("id").cast("int"),
        "data_nascimento": col("data_nascimento").cast("timestamp_ntz"),
    }
    cast_df = tables["clientes"].withColumns({**casts, "extra": lit(1)})
    stored_df = cast_df.select(
        *(col(name).alias(name.upper()) for name in reversed(cast_df.columns))
    )
    normalized_df = tables.replacing({"clientes": stored_df})["clientes"]
    assert normalized_df.dtypes == tables["clientes"].dtypes
    assert collect_rows(normalized_df) == collect_rows(tables["clientes"])


def test_spreadsheet_export_is_read_as_strings(spark, tmp_path):
    # Synthetic CSV export.
    export_path = tmp_path / "export.csv"
    export_path.write_bytes(
        '\N{BYTE ORDER MARK}NOME,CPF\r\n"Lia, ""Li""\nMora",007\r\n short\r\n,NULL\r\n'.encode()
    )
    df = read_text_table(spark, str(export_path))
    assert df.columns == ["NOME", "CPF"]
    assert collect_rows(df) == Counter(
        [('Lia, "Li"\nMora', "007"), (" short", ""), ("", "NULL")]
    )


def test_snapshot_is_exact_copy_and_readable_as_source(spark, odd, target):
    for _ in range(2):
        assert_matches_sql(source_snapshot(spark, odd, target), odd, "source_snapshot")
    original = open_tables(spark, odd)
    snapshot = open_tables(spark, target)
    for name in LIST_TABLES:
        assert snapshot.as_stored(name).schema == original.as_stored(name).schema
        assert collect_rows(snapshot[name]) == collect_rows(original[name])
    assert_matches_sql(contact_list(spark, target), odd, "contact_list")


def test_failed_snapshot_is_not_visible_and_next_run_matches_updated_source(
    spark, tmp_path, target
):
    sources = [
        write_tables(tmp_path / str(size), clientes=list(map(holder, range(size))))
        for size in (1, 2, 3)
    ]
    source_snapshot(spark, sources[0], target)
    tables = open_tables(spark, sources[1])
    failing_fee = raise_error("connection lost").cast("int")
    fee_columns = {
        "mensalidade_carne": failing_fee,
        "mensalidade_cartao_credito": failing_fee,
    }
    failing_tables = tables.replacing(
        {"planos": tables["clientes"].select("id", "nome").withColumns(fee_columns)}
    )
    with pytest.raises(Exception, match="connection lost"):
        source_snapshot(spark, failing_tables, target)
    previous_snapshot = open_tables(spark, target)
    assert_matches_sql(
        source_snapshot(spark, sources[2], target), sources[2], "source_snapshot"
    )
    assert (
        previous_snapshot["clientes"].count(),
        open_tables(spark, target)["clientes"].count(),
    ) == (1, 3)


def test_csv_tabs_preserve_all_records_across_file_splits(spark, tmp_path, as_if_large):
    # Synthetic CSV exports containing malformed text.
    rng = Random(0)
    records = [rng.choices(EDGE_CASE_TEXTS, k=rng.randrange(1, 5)) for _ in range(400)]
    with (tmp_path / "big one+.csv").open(
        "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows(records)
    (tmp_path / "small.csv").write_text("A,B\n\n,\nlast")
    (tmp_path / "notes.pdf").write_text("no tab")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_rows(read_csv_tabs(spark, str(tmp_path)))
    tabs = {"big one+": records, "small": [["A", "B"], [""], ["", ""], ["last"]]}
    assert actual == Counter(
        (tab, line, tuple(cells))
        for tab in tabs
        for line, cells in enumerate(tabs[tab], 1)
    )


def test_reads_call_sheets_stored_as_csv_files(spark, tmp_path):
    (tmp_path / "planilha_linhas").mkdir()
    (tmp_path / "planilha_linhas" / "May.csv").write_text("CPF,NOME\n007,Lia\n")
    assert sheet_read(spark, tmp_path, ["nome", "cpf"]).collect() == [
        ("May", 2, "Lia", "007")
    ]


def test_all_foreign_key_violations_are_quarantined(spark, odd, target, as_if_large):
    report_df = source_validation(spark, odd, target)
    quarantine_df = StoredTable(Location(spark, target)).read()
    counts_df = quarantine_df.groupBy("table_name", "column_name").agg(
        count("*"), count_distinct("dangling_value")
    )
    assert collect_rows(counts_df) == collect_rows(
        report_df.select(
            "table_name", "column_name", "dangling_rows", "dangling_values"
        )
    )


def test_quarantine_preserves_full_source_row(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source",
        clientes=[{"id": 1, "plano_id": 9, "data_nascimento": date(1990, 1, 2)}],
    )
    source_validation(spark, source, target)
    (violation,) = StoredTable(Location(spark, target)).read().collect()
    assert violation[:3] == ("clientes", "plano_id", 9)
    assert (
        json.loads(violation.source_row).items()
        >= {"id": 1, "data_nascimento": "1990-01-02", "nome": None}.items()
    )


def test_duplicate_id_fails_validation(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "source",
        clientes=[holder(1), holder(2), holder(2)],
        planos=[{"id": 1}],
    )
    with pytest.raises(SourceError, match="^table clientes: id 2 repeats$"):
        source_validation(spark, source, target)
    assert not Path(target).exists()
