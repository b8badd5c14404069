"""Parquet tables that support full overwrites or upserts by key."""

import json
from collections.abc import Sequence
from functools import reduce
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from dialbook.files import Location
from dialbook.operators.joins import join_on_keys
from dialbook.operators.skew import estimate_input_bytes
from dialbook.sinks.versions import VersionedOutput

DELETE_COLUMN = "_delete"

_MAX_UPDATE_FOLDERS = 8
_MAX_UPDATE_RATIO = 0.25

# The partition column of a large folder, and the metadata file that stores its partition spec.
_PART, _DIVISION = "_part", "_division.json"
_PART_BYTES = 64 << 20
_MIN_PARTS = 4

# Target on-disk bytes per write task within a partition. The data is several times larger during a shuffle.
_FILE_BYTES = 16 << 20

# Above this many keys, push down a min/max range instead of an IN list.
_MAX_PUSHDOWN_KEYS = 2_000


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


class StoredTable(VersionedOutput):
    """A Parquet table that is fully replaced on each run."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table with ``rows`` and return its new contents."""
        self._commit(
            self.version + 1, [self._write(rows)], schema=rows.schema.jsonValue()
        )
        return self.read()

    def read(self) -> DataFrame:
        manifest = self.current()
        return self._scan(
            manifest["folders"][0], StructType.fromJson(manifest["schema"])
        )

    def _write(self, rows: DataFrame) -> str:
        with self._new_folder() as folder:
            rows.write.parquet(folder.path)
        return folder.name

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(folder))


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only the changed rows, so it is cheap regardless of table size. Reads apply these
    updates to the base. When update folders accumulate, the most recent ones of similar size are compacted
    into one. The base is rewritten only once the updates total a quarter of its size.

    With a ``schema``, the table reads as empty before its first write. Rows are sorted on ``sorted_by`` (default:
    the first key), so lookups and filters on it skip most pages. They are hash-partitioned on ``divided_by``
    (default: all keys) into partitions of about ``part_bytes``, which lets lookups prune partitions.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        schema: str | None = None,
        sorted_by: str | None = None,
        divided_by: Sequence[str] = (),
        part_bytes: int = _PART_BYTES,
    ):
        super().__init__(location)
        self.keys = list(keys)
        self._schema = schema
        self._sorted_by = sorted_by or self.keys[0]
        self._divided_by = list(divided_by or keys)
        self._part_bytes = part_bytes

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the rows whose key values appear in ``matching``."""
        if self._schema and not self.exists():
            return empty_dataframe(self.spark, self._schema)
        base, updates = self._layers(self.current(), matching)
        return base if updates is None else self._overlay(base, updates)

    def merge(self, changes: DataFrame, batch_id: int = -1) -> None:
        """Upsert ``changes`` (one row per key), deleting the keys for which ``DELETE_COLUMN`` is true.

        A streaming ``batch_id`` is committed atomically with the rows, so ``has_batch`` can check it after a restart.
        """
        if DELETE_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETE_COLUMN, lit(False))
        if not self.exists():
            rows = _drop_deletes(changes)
            self._commit(
                1, [self._write(rows)], schema=rows.schema.jsonValue(), batch=batch_id
            )
            return
        manifest = self.current()
        folders = [
            *manifest["folders"],
            self._write(changes.to(_update_schema(manifest))),
        ]
        if len(folders) > 1 + _MAX_UPDATE_FOLDERS:
            folders = self._compacted({**manifest, "folders": folders})
        batch_id = max(batch_id, manifest.get("batch", -1))
        self._commit(
            manifest["version"] + 1, folders, schema=manifest["schema"], batch=batch_id
        )
        self._discard_own_leftovers()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been merged."""
        return self.exists() and self.current().get("batch", -1) >= batch_id

    def _write(self, rows: DataFrame) -> str:
        """Write ``rows``, then rewrite them partitioned if they are large. The size is only known after writing."""
        with self._new_folder() as initial_folder:
            rows.sortWithinPartitions(self._sorted_by).write.parquet(
                initial_folder.path
            )
        written_df = self._scan(initial_folder.name, rows.schema)
        num_partitions = ceil(estimate_input_bytes(written_df) / self._part_bytes)
        if num_partitions < _MIN_PARTS:
            return initial_folder.name
        # Assign task ids explicitly: hashing so few partitions would overload some tasks and leave others empty.
        files_per_partition = ceil(self._part_bytes / _FILE_BYTES)
        partition_id = _part_number(rows.schema, self._divided_by, num_partitions)
        task_id = col(_PART) * files_per_partition + pmod(
            F.hash(*self.keys), lit(files_per_partition)
        )
        partitioned_df = written_df.withColumn(_PART, partition_id).repartitionById(
            num_partitions * files_per_partition, task_id.cast("int")
        )
        with self._new_folder() as final_folder:
            partitioned_df.sortWithinPartitions(
                _PART, self._sorted_by
            ).write.partitionBy(_PART).parquet(final_folder.path)
            (final_folder / _DIVISION).create_text(
                json.dumps({"columns": self._divided_by, "count": num_partitions})
            )
        initial_folder.discard()
        return final_folder.name

    def _scan(
        self, folder: str, schema: StructType, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read a folder, pruning partitions that cannot contain any key in ``matching``."""
        location = self.location / folder
        if matching is not None and (location / _DIVISION).exists():
            partition_spec = json.loads((location / _DIVISION).read_text())
            if set(partition_spec["columns"]) <= set(matching.columns):
                # The collect is bounded by the folder's partition count.
                partition_ids = (
                    matching.select(_part_number(schema, **partition_spec))
                    .distinct()
                    .collect()
                )
                partitions = (
                    location / f"{_PART}={partition_id}"
                    for (partition_id,) in partition_ids
                )
                return self.spark.read.schema(schema).parquet(
                    *(part.path for part in partitions if part.exists())
                )
        return super()._scan(folder, schema).drop(_PART)

    def _layers(
        self, manifest: dict[str, Any], matching: DataFrame | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the base rows and the latest update per key (None if there are no update folders)."""
        pushdown_filter = (
            lit(True)
            if matching is None
            else _key_pushdown_filter(matching, self._sorted_by)
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if matching is None:
                return rows
            return join_on_keys(
                rows.filter(pushdown_filter),
                matching,
                matching.columns,
                "left_semi",
                null_safe=True,
            )

        base_folder, *update_folders = manifest["folders"]
        base = filter_by_keys(
            self._scan(base_folder, StructType.fromJson(manifest["schema"]), matching)
        )
        update_dfs = [
            self._scan(folder, _update_schema(manifest), matching)
            for folder in update_folders
        ]
        if len(update_dfs) < 2:
            return base, filter_by_keys(update_dfs[0]) if update_dfs else None
        indexed_dfs = (
            df.withColumn("_layer", lit(i)) for i, df in enumerate(update_dfs)
        )
        latest = max_by(struct(*update_dfs[0].columns), "_layer").alias("newest")
        return base, filter_by_keys(reduce(DataFrame.union, indexed_dfs)).groupBy(
            *self.keys
        ).agg(latest).select("newest.*")

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        unchanged_df = join_on_keys(
            base, updates.select(*self.keys), self.keys, "left_anti", null_safe=True
        )
        return unchanged_df.unionByName(_drop_deletes(updates))

    def _compacted(self, manifest: dict[str, Any]) -> list[str]:
        base, updates = self._layers(manifest, None)
        if estimate_input_bytes(updates) >= _MAX_UPDATE_RATIO * estimate_input_bytes(
            base
        ):
            return [self._write(self._overlay(base, updates))]
        base_folder, *update_folders = manifest["folders"]
        sizes = [
            estimate_input_bytes(self._scan(folder, _update_schema(manifest)))
            for folder in update_folders
        ]
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(update_folders) - 2,
        )
        _, compacted_df = self._layers(
            {**manifest, "folders": [base_folder, *update_folders[compact_from:]]}, None
        )
        return [base_folder, *update_folders[:compact_from], self._write(compacted_df)]


def _part_number(schema: StructType, columns: Sequence[str], count: int) -> Column:
    return pmod(
        xxhash64(*(col(name).cast(schema[name].dataType) for name in columns)),
        lit(count),
    )


def _key_pushdown_filter(matching: DataFrame, column: str) -> Column:
    """Build a pushdown predicate covering all ``column`` values in ``matching`` (bigint and timestamp_ntz only)."""
    data_type = dict(matching.dtypes).get(column)
    if data_type not in ("bigint", "timestamp_ntz"):
        return lit(True)
    values = (
        matching.select(col(column).cast("string"))
        .dropna()
        .take(_MAX_PUSHDOWN_KEYS + 1)
    )
    if not values:
        return col(column).isNull()
    if len(values) > _MAX_PUSHDOWN_KEYS:
        bounds = matching.agg(
            F.min(column).cast("string"), F.max(column).cast("string")
        ).first()
        return (
            col(column).between(*(lit(bound).cast(data_type) for bound in bounds))
            | col(column).isNull()
        )
    in_list = ", ".join(f"CAST('{value}' AS {data_type})" for (value,) in set(values))
    return expr(f"{column} IN ({in_list}) OR {column} IS NULL")


def _drop_deletes(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(DELETE_COLUMN)).drop(DELETE_COLUMN)


def _update_schema(manifest: dict[str, Any]) -> StructType:
    return (
        StructType.fromJson(manifest["schema"])
        .add(DELETE_COLUMN, "boolean")
        .toNullable()
    )
