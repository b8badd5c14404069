"""Tests that workbook tabs are overwritten at stable paths without modifying other tabs."""

import csv
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from dialbook.files import Location
from dialbook.publishing.workbook import stored_query_batch, workbook_tab_refresh
from dialbook.rules import Rules
from dialbook.sinks.workbook import WorkbookTab
from dialbook.sources.schemas import HISTORY, LIST_SCHEMAS, SourceError
from dialbook.sources.tables import open_tables
from tests.support import holder, write_tables


def read_all_csv_rows(directory):
    """Read all CSV files under the directory recursively and return the sorted rows, excluding headers."""
    files = (
        file.read_text(encoding="utf-8").splitlines(keepends=True)
        for file in Path(directory).rglob("*.csv")
    )
    return sorted(row for lines in files for row in list(csv.reader(lines))[1:])


def test_replace_preserves_file_names_and_last_successful_nonempty_write(spark, target):
    def make_range_df(start, end, num_partitions):
        return spark.range(start, end, numPartitions=num_partitions).select(
            col("id").cast("string")
        )

    tab = WorkbookTab(Location(spark, target), "LISTA")
    assert tab.replace(make_range_df(0, 40, 4)) == 40
    files = sorted(Path(target).rglob("*.csv"))
    assert [file.relative_to(target).as_posix() for file in files] == [
        f"tab=LISTA/part-0000{n}.csv" for n in range(4)
    ]

    assert tab.replace(make_range_df(50, 52, 1)) == 2
    assert tab.replace(make_range_df(0, 0, 1)) == 0
    with pytest.raises(Exception, match="power cut"):
        tab.replace(
            make_range_df(0, 9, 3).select(
                when(col("id") == "8", raise_error("power cut")).otherwise("")
            )
        )
    assert sorted(Path(target).rglob("*.csv")) == files
    assert (
        read_all_csv_rows(target)
        == sorted(map(list, tab.read().collect()))
        == [["50"], ["51"]]
    )


def test_replace_preserves_file_name_of_external_export(spark, target):
    export_path = Path(target, "tab=LISTA", "export.csv")
    export_path.parent.mkdir(parents=True)
    export_path.write_text("A\n1\n")
    WorkbookTab(Location(spark, target), "LISTA").replace(
        spark.range(1, numPartitions=1).select(lit("x"))
    )
    assert (list(Path(target).rglob("*.csv")), read_all_csv_rows(target)) == (
        [export_path],
        [["x"]],
    )


def test_refresh_requires_only_contact_list_columns_and_preserves_other_tabs(
    spark, tmp_path, target
):
    tables = open_tables(
        spark,
        write_tables(tmp_path / "source", clientes=[holder(1), holder(2, plano_id=10)]),
    )
    pruned_tables = {
        name: tables[name].select(*schema.names)
        for name, schema in LIST_SCHEMAS.items()
    }
    Path(target).mkdir()
    Path(target, "notes.csv").write_text('A,B\n"x,é",\n\n', encoding="utf-8")
    workbook_tab_refresh(spark, pruned_tables, target, Rules(excluded_plans=()))
    tabs = {
        row.tab: row
        for row in workbook_tab_refresh(spark, pruned_tables, target).collect()
    }
    assert tabs["notes"] == ("notes", "A,B", 2, 1, 3)
    assert tabs["LISTA"].header.startswith("TIPO,ID,") and tabs["LISTA"].data_rows == 1
    assert [row[1] for row in read_all_csv_rows(Path(target, "tab=LISTA"))] == ["1"]
    with pytest.raises(SourceError, match="column cliente_id is missing"):
        workbook_tab_refresh(
            spark,
            {**pruned_tables, HISTORY: pruned_tables[HISTORY].drop("cliente_id")},
            target,
        )


def test_query_batch_skips_empty_results_and_requires_query_folder(
    spark, tmp_path, target, caplog
):
    source = write_tables(tmp_path / "source", clientes=[holder(7)])
    query_dir = tmp_path / "queries"
    with pytest.raises(FileNotFoundError):
        stored_query_batch(spark, source, target, query_folder=str(query_dir))
    query_dir.mkdir()
    (query_dir / "a.sql").write_text("SELECT * FROM planos")
    (query_dir / "b.sql").write_text("SELECT idade, id FROM clientes")
    with caplog.at_level(logging.INFO, "dialbook"):
        cells_df = stored_query_batch(
            spark, source, target, query_folder=query_dir.as_uri()
        )
    assert sorted(cells_df.collect()) == [
        ("b", 7, 1, "IDADE", "40"),
        ("b", 7, 2, "ID", "7"),
    ]
    assert [tab_dir.name for tab_dir in Path(target).iterdir()] == ["tab=b"]
    assert "no rows to publish" in caplog.text and "Published 1 rows" in caplog.text
