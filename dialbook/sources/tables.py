"""Access to the source tables by name, independent of the storage backend."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from dialbook.files import Location
from dialbook.sinks.snapshot import Snapshot
from dialbook.sources.csv_files import read_csv_tabs
from dialbook.sources.database import Database
from dialbook.sources.schemas import (
    SCHEMAS,
    SHEET_ROWS,
    Schemas,
    SourceError,
    check_schema,
)


class Tables:
    """A catalog of source tables, each loaded lazily and validated against its declared schema."""

    def __init__(
        self, load: Callable[[str], DataFrame | None], schemas: Schemas = SCHEMAS
    ):
        self._load = load
        self._schemas = schemas
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table conformed to its declared schema."""
        return conform_to_schema(self.as_stored(name), name, self._schemas)

    def as_stored(self, name: str) -> DataFrame:
        """Return the table with its original columns, column order and types."""
        if name not in self._opened:
            df = self._load(name)
            if df is None:
                raise SourceError(f"the source has no table {name}")
            check_schema(name, df.schema, self._schemas)
            self._opened[name] = df
        return self._opened[name]

    def replacing(self, replacements: Mapping[str, DataFrame]) -> Tables:
        """Return a new catalog in which ``replacements`` override the tables of the same name."""
        return Tables(
            lambda name: (
                replacements[name] if name in replacements else self.as_stored(name)
            ),
            self._schemas,
        )

    def declaring(self, schemas: Schemas) -> Tables:
        """Return a new catalog that validates the same tables against ``schemas``."""
        return Tables(
            lambda name: (
                self._opened[name] if name in self._opened else self._load(name)
            ),
            schemas,
        )


Source = str | PathLike | Database | Mapping[str, DataFrame] | Tables


def open_tables(
    spark: SparkSession, source: Source, schemas: Schemas | None = None
) -> Tables:
    """Open a folder of ``NAME.parquet`` tables, a snapshot, a database, or a mapping of table names to DataFrames.

    A folder may hold the call sheets as exported CSV files instead, in a subfolder named after their table.
    """
    if schemas:
        return open_tables(spark, source).declaring(schemas)
    if isinstance(source, Tables):
        return source
    if isinstance(source, Database):
        return Tables(partial(source.read, spark))
    if isinstance(source, Mapping):
        return Tables(source.get)
    snapshot = Snapshot(Location(spark, source))
    return Tables(
        partial(
            _read_files,
            spark,
            snapshot.current_folders()[0] if snapshot.exists() else source,
        )
    )


def table_path(folder: str | PathLike, name: str) -> str:
    """Return a table's path within a source folder. It may be a single file or a folder of files."""
    return f"{fspath(folder).rstrip('/')}/{name}.parquet"


def conform_to_schema(
    df: DataFrame, name: str, schemas: Schemas = SCHEMAS
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the declared schema of table ``name``."""
    if df.schema == schemas[name]:
        return df
    return df.select(
        *(
            df[field.name].cast(field.dataType).alias(field.name)
            for field in schemas[name]
        )
    )


def _read_files(
    spark: SparkSession, folder: str | PathLike, name: str
) -> DataFrame | None:
    # Read with the file's own schema and validate afterwards: applying the declared schema would
    # silently fill a missing column with nulls.
    path = table_path(folder, name)
    csv_folder = Location(spark, folder) / name
    if Location(spark, path).exists():
        return spark.read.parquet(path)
    return (
        read_csv_tabs(spark, csv_folder.path)
        if name == SHEET_ROWS and csv_folder.exists()
        else None
    )
