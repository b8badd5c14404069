"""JDBC source for the operational database, with parallel reads partitioned by id range."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import LongType

from dialbook.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``url`` and ``properties`` may contain a password, so ``repr`` omits them.

    A table is read with one connection per ``ids_per_connection`` ids, up to a maximum of ``connections``.
    Spark pushes filters and projections down to the database; joins and aggregates run in Spark. A job
    may read a table more than once, so take a ``source_snapshot`` first if the database is busy.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32
    ids_per_connection: int = 100_000
    fetch_size: int = 10_000

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a declared table with its original database schema."""
        key = next(
            column.name for column in SCHEMAS[table] if column.dataType == LongType()
        ).upper()
        bounds_query = (
            f"SELECT MIN({key}) AS LOWEST, MAX({key}) AS HIGHEST FROM {table.upper()}"
        )
        min_id, max_id = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        reader = self._reader(spark).option("dbtable", table.upper())
        if min_id is None:
            return reader.load()
        num_partitions = min(
            self.connections, (max_id - min_id) // self.ids_per_connection + 1
        )
        return reader.load(
            partitionColumn=key,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=num_partitions,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            fetchsize=self.fetch_size, preferTimestampNTZ=True
        )
        return reader.options(url=self.url, **self.properties)
