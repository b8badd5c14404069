"""Tests for the sheet, table and ledger sinks: exact round trips, interrupted runs and concurrent writes."""

import csv
from collections import Counter
from datetime import date
from pathlib import Path
from random import Random
from shutil import copytree

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from dialbook.files import Journal, Location
from dialbook.sinks.ledger import Ledger
from dialbook.sinks.sheet import Sheet
from dialbook.sinks.table import DELETE_COLUMN, KeyedTable, StoredTable
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import create_df, collect_rows


@pytest.fixture
def place(spark, target):
    return Location(spark, target)


@pytest.mark.parametrize("header", [["only"], ["a.b", 'say "x", y', "ação"]])
def test_sheet_round_trips_arbitrary_text(spark, place, header):
    # Synthetic malformed strings.
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\r",
        "\0",
        "\N{BYTE ORDER MARK}mark",
        '",',
        "long " * 10_000,
        header[0],
    ]
    rows = [(text,) * len(header) for text in texts]
    sheet = Sheet(place)
    schema = ", ".join(f"c{position} STRING" for position in range(len(header)))
    assert sheet.replace(
        create_df(spark, rows, schema).toDF(*header).coalesce(1)
    ) == len(rows)

    assert sheet.read().columns == header
    assert collect_rows(sheet.read()) == Counter(rows)
    (file,) = Path(*sheet.current_folders()).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        assert list(map(tuple, csv.reader(csv_file))) == [tuple(header), *rows]


def test_sheet_is_unchanged_by_empty_and_failed_writes(spark, place):
    df = spark.range(1000).select(col("id").cast("string"))
    sheet = Sheet(place)
    sheet.replace(df.limit(3))

    assert sheet.replace(df.filter("id = 'none'")) == 0
    with pytest.raises(Exception, match="power cut"):
        sheet.replace(
            df.withColumn(
                "id", when(col("id") == "900", raise_error("power cut")).otherwise("x")
            )
        )
    assert collect_rows(sheet.read()) == collect_rows(df.limit(3))

    previous_folders = sheet.current_folders()
    sheet.replace(df)
    assert collect_rows(sheet.read()) == collect_rows(df)
    assert set(previous_folders) <= set(sheet.unused_folders())


def test_table_ignores_uncommitted_files(spark, place):
    table = StoredTable(place)
    table.replace(spark.range(3))
    copytree(*table.current_folders(), f"{place.path}/data-killed")
    assert table.read().count() == 3
    assert table.unused_folders() == [f"{place.path}/data-killed"]


def test_two_runs_cannot_commit_the_same_version(place):
    journal = Journal(place)
    for version in range(1, 12):
        journal.write(version, {"by": "first"})
        assert len(journal) == version
    with pytest.raises(FileExistsError):
        journal.write(11, {"by": "second"})
    assert journal.read(11) == {"by": "first"}


@pytest.mark.parametrize("base_rows", [0, 200_000])
def test_keyed_table_preserves_upserts_and_deletes_across_compaction(
    spark, place, base_rows
):
    rng, table = Random(0), KeyedTable(place, ["key"])
    table.replace(
        spark.range(base_rows).select(
            col("id").alias("key"), lit("base").alias("value")
        )
    )
    base_folder = table.current_folders()[0]
    expected = {key: "base" for key in range(min(base_rows, 20))}
    for batch_id in range(11):
        changes = [
            (key, f"batch {batch_id}", rng.random() < 0.3)
            for key in rng.sample([None, *range(20)], 6)
        ]
        table.merge(
            create_df(
                spark, changes, f"key BIGINT, value STRING, {DELETE_COLUMN} BOOLEAN"
            ),
            batch_id,
        )
        expected |= {key: value for key, value, _ in changes}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, value, True) not in changes
        }
        assert collect_rows(table.read().filter("key < 20 OR key IS NULL")) == Counter(
            expected.items()
        )

    assert table.has_batch(10) and not table.has_batch(11)
    assert len(table.current_folders()) <= 4
    assert (base_folder in table.current_folders()) == (base_rows > 0)
    lookup_keys = [None, 1, 2, 3]
    matched_df = table.read(matching=create_df(spark, zip(lookup_keys), "key BIGINT"))
    assert collect_rows(matched_df) == Counter(
        item for item in expected.items() if item[0] in lookup_keys
    )


@pytest.fixture
def deliveries(spark):
    days = [None, date(1, 1, 1), date(2024, 5, 1)]
    return lambda *ids: create_df(
        spark, [(id, days[id % 3]) for id in ids], "id BIGINT, day DATE"
    )


def test_ledger_deduplicates_keys_across_batches(place, deliveries):
    ledger = Ledger(place, deliveries().schema, ["id"], "day")
    assert collect_rows(ledger.admit(deliveries(0, 1, 2, 2), 0)) == collect_rows(
        deliveries(0, 1, 2)
    )
    ledger.append(deliveries(3), 1)
    for _ in range(2):
        assert collect_rows(ledger.admit(deliveries(0, 1, 2, 3, 4), 1)) == collect_rows(
            deliveries(3, 4)
        )
    assert ledger.admit(deliveries(), 2).isEmpty()
    assert ledger.read().count() == 5


def test_ledger_ignores_task_output_of_interrupted_write(place, deliveries):
    ledger = Ledger(place, deliveries().schema, ["id"], "day")
    ledger.append(deliveries(2), 0)
    copytree(
        f"{place.path}/day=2024-05-01",
        f"{place.path}/_temporary/0/task_1_0001_m_000000/day=2024-05-02",
    )
    ledger.append(deliveries(5), 1)
    assert ledger.read().count() == 2


def test_ledger_compaction_limits_number_of_files_read(place, deliveries, monkeypatch):
    monkeypatch.setattr("dialbook.sinks.ledger._MOST_LOOSE_BATCHES", 2)
    ledger = Ledger(place, deliveries().schema, ["id"], "day")
    file_counts = []
    for batch_id in range(14):
        ledger.append(deliveries(0, 3 * batch_id, 3 * batch_id + 2), batch_id)
        file_counts.append(len(ledger.recall([None]).inputFiles()))
    assert max(file_counts) <= 4
    assert sorted(row.id for row in ledger.recall([None]).collect()) == list(
        range(0, 42, 3)
    )
    assert ledger.read().count() == 28
    assert len(list(Path(place.path).glob("_packs/data-*"))) < 6


def test_current_sheet_is_readable_without_spark(spark, place):
    for row_count in (5, 2):
        Sheet(place).replace(
            spark.range(row_count, numPartitions=1).select(col("id").cast("string"))
        )
    (file,) = Path(place.path, Path(place.path, "CURRENT").read_text().strip()).glob(
        "*.csv"
    )
    assert file.read_text() == '"id"\n"0"\n"1"\n'


def test_key_lookup_prunes_partitions(spark, target):
    table = KeyedTable(Location(spark, target), ["id"], part_bytes=20_000)
    table.merge(
        spark.range(20_000).selectExpr("NULLIF(id, 0) AS id", "xxhash64(id) AS value")
    )
    table.merge(
        spark.range(10_000, 30_000).selectExpr(
            "id", "-id AS value", f"id % 2 = 1 AS {DELETE_COLUMN}"
        )
    )
    assert len(list(Path(target).glob("data-*"))) == 2

    reopened = KeyedTable(Location(spark, target), ["id"])
    keys = [None, 5, 10_002, 10_003, 25_000, 99_999]
    full_df = reopened.read()
    matched_df = reopened.read(create_df(spark, [(key,) for key in keys], "id INT"))
    values_by_id = dict(full_df.collect())
    assert len(values_by_id) == 20_000 and values_by_id[10_002] == -10_002
    assert dict(matched_df.collect()) == {
        key: values_by_id[key] for key in (None, 5, 10_002, 25_000)
    }
    assert len(matched_df.inputFiles()) <= 2 * len(keys) < len(full_df.inputFiles())
    assert reopened.read(create_df(spark, [], "id BIGINT")).collect() == []


def test_each_task_writes_at_most_one_partition(spark, place, target):
    KeyedTable(place, ["id"], part_bytes=20_000).replace(
        spark.range(20_000).selectExpr("id", "xxhash64(id) AS value")
    )
    files_per_task = Counter(
        file.name.split("-")[1]
        for file in Path(target).glob("data-*/_part=*/*.parquet")
    )
    assert len(files_per_task) > 8 and set(files_per_task.values()) == {1}


def test_large_partition_is_split_evenly_across_tasks(spark, place, monkeypatch):
    monkeypatch.setattr("dialbook.sinks.table._FILE_BYTES", 15_000)
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS value")
    stored_df = KeyedTable(place, ["id"], part_bytes=60_000).replace(df)
    rows_per_file = [
        count for _, count in stored_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert len(rows_per_file) >= 16 and max(rows_per_file) < 1.5 * min(rows_per_file)
    assert collect_rows(stored_df) == collect_rows(df)


def test_large_lookup_pushes_key_range_down_to_scan(spark, target):
    table = KeyedTable(Location(spark, target), ["id"])
    table.merge(spark.range(10_000).selectExpr("NULLIF(id, 0) AS id"))
    matched_df = table.read(
        spark.range(6_000, 9_000).selectExpr("NULLIF(id, 7000) AS id")
    )
    assert {row.id for row in matched_df.collect()} == {None, *range(6_000, 9_000)} - {
        7_000
    }
    assert (
        "GreaterThanOrEqual(id,6000)"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
