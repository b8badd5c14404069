"""Source table snapshots that keep downstream jobs from putting load on the operational database."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from dialbook.operators.staging import resolve_output_location
from dialbook.sinks.snapshot import Snapshot
from dialbook.sources.schemas import LIST_TABLES
from dialbook.sources.tables import Source, open_tables


def source_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy the contact list's tables unchanged to ``target`` and return reconciliation totals.

    ``target`` can then be the source of any job that reads only these tables. All tables are committed
    atomically, so an interrupted run leaves the previous snapshot intact, and the next run copies them all again.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_location(spark, target)
    Snapshot(folder).replace({name: tables.as_stored(name) for name in LIST_TABLES})
    snapshot_tables = open_tables(spark, folder.path)
    return reduce(
        DataFrame.union,
        (
            _summarize_table(name, snapshot_tables.as_stored(name))
            for name in LIST_TABLES
        ),
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    nulls_per_row = reduce(
        add, (df[column].isNull().cast("long") for column in df.columns)
    )
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min("id").cast("long").alias("min_id"),
        F.max("id").cast("long").alias("max_id"),
        coalesce(F.sum(nulls_per_row), lit(0)).alias("null_cells"),
    )
