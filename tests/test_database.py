"""Tests for the JDBC source, using Spark's bundled Derby as an in-memory database so no server is needed."""

import pytest
from pyspark.sql.functions import spark_partition_id

from dialbook.plans.contacts import contact_list
from dialbook.sources.database import Database
from dialbook.sources.schemas import LIST_TABLES
from dialbook.sources.snapshot import source_snapshot
from dialbook.sources.tables import open_tables
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture(scope="module")
def database(spark, small, tmp_path_factory):
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    url = "jdbc:derby:memory:operations"
    tables = open_tables(spark, small)
    for name in LIST_TABLES:
        df = tables[name].toDF(*map(str.upper, tables[name].columns))
        df.write.jdbc(f"{url};create=true", name)
    return Database(url, connections=4, ids_per_connection=100)


def test_contact_list_from_jdbc_matches_sql(spark, database, small):
    assert_matches_sql(contact_list(spark, database), small, "contact_list")


def test_snapshot_copies_entire_database(spark, database, small):
    assert_matches_sql(source_snapshot(spark, database), small, "source_snapshot")


def test_only_large_tables_use_partitioned_reads(spark, database, small):
    tables = open_tables(spark, database)
    partition_counts = {
        name: tables[name].select(spark_partition_id()).distinct().count()
        for name in LIST_TABLES
    }
    assert (partition_counts["historico_conversa"], partition_counts["planos"]) == (
        4,
        1,
    )
    assert collect_rows(tables["historico_conversa"]) == collect_rows(
        open_tables(spark, small)["historico_conversa"]
    )


def test_repr_hides_credentials():
    # Dummy credentials for this test.
    assert "made-up" not in repr(
        Database("jdbc:example://host;password=made-up", {"password": "made-up"})
    )
