"""Uniqueness and referential integrity checks for the contact list's join keys."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from dialbook.operators.concurrency import map_concurrently
from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, resolve_output_location
from dialbook.sinks.table import StoredTable
from dialbook.sources import schemas
from dialbook.sources.tables import Source, Tables, open_tables


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the id of ``parent``."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey(schemas.HOLDERS, "endereco_id", schemas.ADDRESSES),
    ForeignKey(schemas.HOLDERS, "status_cliente_id", schemas.STATUSES),
    ForeignKey(schemas.HOLDERS, "forma_pagamento_id", schemas.PAYMENT_METHODS),
    ForeignKey(schemas.HOLDERS, "plano_id", schemas.PLANS),
    ForeignKey(schemas.DEPENDENTS, "cliente_id", schemas.HOLDERS),
    ForeignKey(schemas.HISTORY, "cliente_id", schemas.HOLDERS),
    ForeignKey(schemas.HISTORY, schemas.TOPIC_COLUMN, schemas.TOPICS),
)


def source_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count null and dangling values per foreign key, and quarantine the orphan rows in ``target``.

    An invalid schema raises ``SourceError``, as does a duplicate id, which would duplicate contacts. A dangling
    key only produces blank values, so it is just reported. The quarantine table has one row per violation,
    with the table, the column, the value and the full ``source_row`` as JSON.
    """
    tables = open_tables(spark, source)
    _check_unique_ids(tables)
    count_dfs = map_concurrently(
        spark,
        lambda key: materialize(_count_foreign_key_values(tables, key)),
        FOREIGN_KEYS,
    )
    counts_by_key = dict(zip(FOREIGN_KEYS, count_dfs))
    child_tables = dict.fromkeys(key.table for key in FOREIGN_KEYS)
    quarantine = reduce(
        DataFrame.union,
        (_find_orphan_rows(tables, child, counts_by_key) for child in child_tables),
    )
    StoredTable(resolve_output_location(spark, target)).replace(quarantine)
    return reduce(
        DataFrame.union,
        (
            _build_foreign_key_report(key, counts)
            for key, counts in counts_by_key.items()
        ),
    )


def _check_unique_ids(tables: Tables) -> None:
    keyed_tables = (name for name in schemas.LIST_TABLES if name != schemas.HISTORY)
    ids = reduce(
        DataFrame.union,
        (tables[name].select(lit(name).alias("name"), "id") for name in keyed_tables),
    )
    duplicates = ids.groupBy("name", "id").count().filter(col("count") > 1)
    examples = duplicates.groupBy("name").agg(F.min("id")).collect()
    if examples:
        raise schemas.SourceError(
            "; ".join(
                f"table {name}: id {key} repeats" for name, key in sorted(examples)
            )
        )


def _count_foreign_key_values(tables: Tables, key: ForeignKey) -> DataFrame:
    """Count rows per ``dangling`` value, plus one count for nulls and one for all valid values combined."""
    value = col("value")
    value_counts = tables[key.table].groupBy(col(key.column).alias("value")).count()
    joined_df = value_counts.join(
        tables[key.parent].select("id"), value == col("id"), "left"
    )
    return joined_df.groupBy(
        when(col("id").isNull(), value).alias("dangling"),
        value.isNull().alias("is_null"),
    ).agg(F.sum("count").alias("rows"))


def _build_foreign_key_report(key: ForeignKey, counts: DataFrame) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    return counts.agg(
        lit(key.table).alias("table_name"),
        lit(key.column).alias("column_name"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(col("is_null")).alias("null_rows"),
        count_rows_where(col("dangling").isNotNull()).alias("dangling_rows"),
        count("dangling").alias("dangling_values"),
    )


def _find_orphan_rows(
    tables: Tables, table: str, counts_by_key: dict[ForeignKey, DataFrame]
) -> DataFrame:
    """Return a table's quarantine rows, checking all of its foreign keys in a single scan."""
    source_df = tables[table]
    # Duplicate history rows share an id, so include the partition id in the salt to distribute them.
    df = source_df.withColumn("_place", xxhash64("id", spark_partition_id()))
    violations = []
    for key in (key for key in FOREIGN_KEYS if key.table == table):
        flag_col = f"_dangling_{key.column}"
        dangling = (
            counts_by_key[key]
            .dropna()
            .select(col("dangling").alias(key.column), lit(True).alias(flag_col))
        )
        df = join_salted(
            df, dangling, [key.column], "left", spread_by="_place", keys_like=source_df
        )
        violation = struct(
            lit(key.column).alias("column_name"),
            col(key.column).alias("dangling_value"),
        )
        violations.append(when(col(flag_col), violation))
    return (
        df.withColumn("_fault", explode(array(*violations)))
        .filter(col("_fault").isNotNull())
        .select(
            lit(table).alias("table_name"),
            "_fault.*",
            to_json(struct(*source_df.columns), {"ignoreNullFields": "false"}).alias(
                "source_row"
            ),
        )
    )
