"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialbook.crosscheck import duckdb_sql
from dialbook.sources.schemas import SCHEMAS, TOPIC_COLUMN


def holder(id, **values):
    """Build an eligible holder row with a valid synthetic phone; ``values`` override the defaults."""
    defaults = {
        "status_cliente_id": 3,
        "forma_pagamento_id": 13,
        "plano_id": 1,
        "idade": 40,
    }
    return {"id": id, **defaults, "telefone": f"(52) 9{id:08d}", **values}


def conversation(id, holder_id, topic_id, event_time, **values):
    return {
        "id": id,
        "cliente_id": holder_id,
        TOPIC_COLUMN: topic_id,
        "data_conversa": event_time,
        **values,
    }


def change(change_id, holder_id, changed_at, operation="U", **values):
    row = {} if operation == "D" else holder(holder_id, **values)
    return {
        **row,
        "alteracao_id": change_id,
        "cliente_id": holder_id,
        "operacao": operation,
        "alterado_em": changed_at,
    }


def make_sheet_tab(name, *rows):
    """Build the source rows for one call sheet tab. The first row is the header."""
    return [
        {"aba": name, "linha": row_number, "celulas": list(cells)}
        for row_number, cells in enumerate(rows, 1)
    ]


def write_rows(path, table_name, rows):
    """Write source table rows to a single Parquet file, filling missing columns with nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(source_dir, **tables):
    """Write every source table as a directory with one Parquet file. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(
            Path(source_dir) / f"{name}.parquet" / "part-0.parquet",
            name,
            tables.get(name, []),
        )
    return str(source_dir)


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, going through Arrow so that Spark has size statistics for it."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def run_reference_sql(source_dir, query_name):
    """Run the library's reference query ``query_name`` in DuckDB against a source directory."""
    return run_in_duckdb(source_dir, duckdb_sql(query_name))


def run_in_duckdb(source_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result):
    """Collect a DataFrame or Arrow table into a multiset of tuples, rounding doubles to ten significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        tuple(map(normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def assert_matches_sql(actual_df, source_dir, query_name):
    """Assert that a DataFrame matches the reference query ``query_name``, and return the row count."""
    expected = run_reference_sql(source_dir, query_name)
    assert actual_df.columns == expected.column_names
    assert collect_rows(actual_df) == collect_rows(expected)
    return len(expected)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
