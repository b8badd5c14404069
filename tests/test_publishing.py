"""Tests for publishing: target contents after successful, empty and failed runs."""

import csv
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from dialbook.files import Location
from dialbook.publishing.publish import contact_list_publish
from dialbook.publishing.render import render_text
from dialbook.publishing.runs import PublishSettings, read_run_log, run_publish
from dialbook.publishing.stored_query import stored_query_publish
from dialbook.publishing.tabs import contact_list_by_city, contact_list_tabs, read_city
from dialbook.rules import Rules
from dialbook.sinks.sheet import Sheet
from tests.support import (
    assert_matches_sql,
    create_df,
    holder,
    collect_rows,
    write_tables,
)

EXCLUDE_ALL_RULES = Rules(payment_methods=())
SENIORS_ONLY_RULES = Rules(minimum_age=75)


def test_render_text_formats_by_column_name_regardless_of_type(spark):
    typed_df = create_df(
        spark,
        [
            (
                datetime(2024, 3, 10, 2, 30),
                "1999-02-30",
                Decimal("2.675"),
                date(2024, 1, 2),
                45,
            ),
            (None,) * 5,
        ],
        "DATA_INICIO_PLANO TIMESTAMP_NTZ, DATA_NASCIMENTO STRING, DESCONTO_VALOR DECIMAL(9,3), OTHER DATE, IDADE INT",
    )
    assert collect_rows(render_text(typed_df)) == Counter(
        [("10/03/2024", "", "2,67", "2024-01-02", "45"), ("",) * 5]
    )


def test_publish_overwrites_previous_list_unless_result_is_empty(
    spark, small, target, caplog
):
    contact_list_publish(spark, small, target, Rules(excluded_plans=()))
    assert_matches_sql(
        contact_list_publish(spark, small, target), small, "contact_list_publish"
    )
    files = sorted(Path(target).rglob("*"))
    assert_matches_sql(
        contact_list_publish(spark, small, target, EXCLUDE_ALL_RULES),
        small,
        "contact_list_publish",
    )
    assert sorted(Path(target).rglob("*")) == files
    assert "no rows to publish" in caplog.text


def test_run_log_records_every_run(spark, small, tmp_path, target):
    valid = PublishSettings(small, target, Rules(), run_log=str(tmp_path / "log"))
    runs = [
        replace(valid, rules=EXCLUDE_ALL_RULES),
        valid,
        replace(valid, source=str(tmp_path)),
        replace(valid, target=None),
    ]
    results = [run_publish(spark, settings) for settings in runs]
    assert (
        "no table clientes" in results[2].message
        and "missing setting: target" in results[3].message
    )

    published_df = Sheet(Location(spark, target)).read()
    row_count = published_df.count()
    used_count = published_df.filter("USO = 'USOU'").count()
    log_df = (
        read_run_log(spark, valid.run_log)
        .orderBy("finished_at")
        .dropna(subset="finished_at")
    )
    assert log_df.select(
        "run_no", "outcome", "exit_code", "rows_built", "target_rows", "target_used"
    ).collect() == [
        (1, "empty", 0, 0, 0, 0),
        (2, "published", 0, row_count, row_count, used_count),
        (3, "failed", 1, None, row_count, used_count),
        (4, "failed", 1, None, None, None),
    ]


@pytest.mark.parametrize("as_url", [False, True])
def test_publishes_arbitrary_stored_query(spark, small, tmp_path, as_url):
    file = tmp_path / "fees.sql"
    file.write_text(
        """WITH cheap AS (SELECT * FROM PLANOS WHERE id = 1) -- braces {stay}
           SELECT '{ação}' AS `a.b`, 12.5 AS DESCONTO_VALOR, count(*) FROM cheap;\n""",
        encoding="utf-8-sig",
    )
    published_df = stored_query_publish(
        spark, small, query_file=file.as_uri() if as_url else str(file)
    )
    assert published_df.toArrow().to_pylist() == [
        {"a.b": "{ação}", "DESCONTO_VALOR": "12,50", "count(1)": "1"}
    ]


def test_stored_query_uses_uppercase_columns_and_binds_as_of_date(spark, tmp_path):
    source = write_tables(
        tmp_path, clientes=[holder(1, data_nascimento=date(2023, 1, 13))]
    )
    file = tmp_path / "q.sql"
    file.write_text(
        "SELECT *, :as_of AS DAY, '; -- :as_of' AS TEXT FROM clientes; -- that's all;\n/* ; */"
    )
    published_df = stored_query_publish(
        spark, source, query_file=file, rules=Rules(as_of=date(2024, 5, 6))
    )
    assert published_df.select("DATA_NASCIMENTO", "DAY", "TEXT").collect() == [
        ("13/01/2023", "2024-05-06", "; -- :as_of")
    ]


def test_stored_query_rejects_missing_file_and_ddl(spark, small, tmp_path, target):
    file = tmp_path / "query.sql"
    with pytest.raises(FileNotFoundError):
        stored_query_publish(spark, small, target, file)
    file.write_text("DROP TABLE planos")
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        stored_query_publish(spark, small, target, file)
    assert not Path(target).exists()


def test_contacts_are_written_to_reported_tab_and_row(spark, odd, target, as_if_large):
    contact_list_tabs(spark, odd, target, tab_size=20)
    positions = contact_list_tabs(spark, odd, target, tab_size=150).collect()
    actual = set()
    for file in Path(*Sheet(Location(spark, target)).current_folders()).glob("*/*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert len(header) == 21
        actual |= {
            (row[0], int(row[1]), file.parent.name, row_number)
            for row_number, row in enumerate(rows, 2)
        }
    assert actual == {
        (row.TIPO, row.ID, f"tab={row.tab_no}", row.sheet_row) for row in positions
    }
    assert Counter(row.tab_no for row in positions)[2] == 150


def test_city_partition_is_read_separately_and_dropped_when_empty(spark, odd, target):
    counts_by_city = {
        row.CIDADE: row.contacts
        for row in contact_list_by_city(spark, odd, target).collect()
    }
    for city, contact_count in counts_by_city.items():
        assert read_city(spark, target, city).groupBy("CIDADE").count().collect() == [
            (city, contact_count)
        ]

    remaining_cities = {
        row.CIDADE
        for row in contact_list_by_city(
            spark, odd, target, SENIORS_ONLY_RULES
        ).collect()
    }
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_city(spark, target, min(set(counts_by_city) - remaining_cities))
