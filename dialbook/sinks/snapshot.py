"""Snapshot sink that replaces multiple tables atomically."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dialbook.operators.concurrency import map_concurrently
from dialbook.sinks.versions import VersionedOutput


class Snapshot(VersionedOutput):
    """Stores each version as one folder of ``NAME.parquet`` tables, so readers never mix tables from different runs."""

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        version = self.version + 1
        with self._new_folder() as folder:
            paths = {name: f"{folder.path}/{name}.parquet" for name in tables}
            map_concurrently(
                self.spark, lambda name: tables[name].write.parquet(paths[name]), tables
            )
        self._commit(version, [folder.name])
