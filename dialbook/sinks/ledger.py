"""An append-only table that deduplicates rows by key across batches."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from secrets import randbelow

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

from dialbook.files import Location
from dialbook.operators.skew import broadcast_limit
from dialbook.sinks.table import empty_dataframe
from dialbook.sinks.versions import VersionedOutput

BATCH_COLUMN = "batch_no"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BYTES_PER_KEY = 16
_MOST_LOOSE_BATCHES = 8


class Ledger:
    """A plain Parquet table, partitioned by a date column (``period``) and then by ``BATCH_COLUMN``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict keys from streaming state.
    The table serves as the deduplication state instead. A duplicate has the same date as its original, so
    each batch is checked only against stored keys in its own date partitions and key range.

    To keep this cost stable as the stream ages, each partition's keys and ``recalled`` columns are compacted
    into "packs" every few batches. An index tracks each partition's packs and uncompacted ("loose") batches.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        period: str,
        recalled: Sequence[str] = (),
    ):
        self.location = location
        self.keys = list(keys)
        self.period = period
        self._schema = StructType([*schema]).add(BATCH_COLUMN, "long")
        self._recalled = StructType(
            [self._schema[name] for name in (*keys, *recalled, period, BATCH_COLUMN)]
        )
        self._index = _PackIndex(location / "_packs")

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(
            self._schema,
            self.location.path,
            [self.location.path] if self.location.exists() else [],
        )

    def recall(self, periods: Iterable[date | None]) -> DataFrame:
        """Read keys and ``recalled`` columns for ``periods``, from a few files each, without listing other periods."""
        entries = self._index.periods()
        partitions_by_pack = {}
        uncompacted_dirs = []
        for partition in entries.keys() & map(self._folder, periods):
            uncompacted_dirs += [
                f"{partition}/{BATCH_COLUMN}={batch_id}"
                for batch_id in entries[partition]["loose"]
            ]
            for pack, _ in entries[partition]["packs"]:
                partitions_by_pack.setdefault(pack, []).append(partition)
        compacted_dfs = map(
            self._packed, partitions_by_pack, partitions_by_pack.values()
        )
        return reduce(
            DataFrame.union,
            compacted_dfs,
            self._batches(uncompacted_dirs).select(*self._recalled.names),
        )

    def unseen(self, df: DataFrame, period: Column) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the ledger; ``period`` gives each row's partition date."""
        return (
            self._without_stored(df, self._spans(df, period))
            if self._index.exists()
            else df
        )

    def append(self, df: DataFrame, batch_id: int) -> list[date | None]:
        """Append rows with new keys and return all partition dates present in ``df``.

        Idempotent: retrying an interrupted call appends only the rows that are still missing.
        """
        partition_stats = self._spans(df, col(self.period))
        periods = [stats.period for stats in partition_stats]
        if partition_stats:
            self._announce(periods, batch_id)
            new_df = self._without_stored(
                df.dropDuplicates(self.keys), partition_stats
            ).withColumn(BATCH_COLUMN, lit(batch_id))
            writer = (
                new_df.hint("rebalance", self.period)
                .write.partitionBy(self.period, BATCH_COLUMN)
                .mode("append")
            )
            # A random attempt ID prevents this write from committing files left behind by a killed write.
            attempt_id = 1 + randbelow(2**30)
            writer.option("mapreduce.job.application.attempt.id", attempt_id).parquet(
                self.location.path
            )
        return periods

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Call ``append`` and return the rows first seen in this batch, even when the batch is replayed."""
        periods = self.append(df, batch_id)
        return self._batches(
            [f"{self._folder(period)}/{BATCH_COLUMN}={batch_id}" for period in periods]
        ).drop(BATCH_COLUMN)

    def _announce(self, periods: list[date | None], batch_id: int) -> None:
        """Register a batch in the index before it is written, first compacting partitions at the batch limit."""
        entries, compacted_dfs = self._index.periods(), []
        for period in periods:
            entry = entries.setdefault(self._folder(period), {"packs": [], "loose": []})
            if batch_id not in entry["loose"]:
                if len(entry["loose"]) == _MOST_LOOSE_BATCHES:
                    compacted_dfs.append(
                        self._take_for_packing(self._folder(period), entry)
                    )
                entry["loose"].append(batch_id)
        self._index.update(entries, compacted_dfs, self.period, self.keys)

    def _take_for_packing(self, partition: str, entry: dict[str, list]) -> DataFrame:
        """Merge uncompacted batches with equal or smaller packs, so each compaction at least doubles a row's pack."""
        df = self._batches(
            [f"{partition}/{BATCH_COLUMN}={batch_id}" for batch_id in entry["loose"]]
        ).select(*self._recalled.names)
        batch_count, entry["loose"] = len(entry["loose"]), []
        while entry["packs"] and entry["packs"][-1][1] <= batch_count:
            pack, pack_batch_count = entry["packs"].pop()
            df = df.union(self._packed(pack, [partition]))
            batch_count = batch_count + pack_batch_count
        entry["packs"].append([None, batch_count])
        return df

    def _packed(self, pack: str, partitions: list[str]) -> DataFrame:
        base_path = f"{self._index.location.path}/{pack}"
        return self._scan(
            self._recalled,
            base_path,
            [f"{base_path}/{partition}" for partition in partitions],
        )

    def _batches(self, batch_dirs: list[str]) -> DataFrame:
        """Read the given batch directories, skipping any that do not exist."""
        existing_partitions = set(self.location.names())
        folders = (
            self.location / name
            for name in batch_dirs
            if name.partition("/")[0] in existing_partitions
        )
        return self._scan(
            self._schema,
            self.location.path,
            [folder.path for folder in folders if folder.exists()],
        )

    def _scan(self, schema: StructType, base_path: str, paths: list[str]) -> DataFrame:
        spark = self.location.spark
        if not paths:
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _folder(self, period: date | None) -> str:
        return f"{self.period}={period or _NULL_PARTITION}"

    def _spans(self, df: DataFrame, period: Column) -> list[Row]:
        """Collect each partition's key range and row count. The result is bounded by the number of dates."""
        key = self.keys[0]
        return (
            df.groupBy(period.alias("period"))
            .agg(F.min(key), F.max(key), count("*"))
            .collect()
        )

    def _without_stored(self, df: DataFrame, partition_stats: list[Row]) -> DataFrame:
        if not partition_stats:
            return df
        periods, min_keys, max_keys, row_counts = zip(*partition_stats)
        existing_df = (
            self.recall(periods)
            .select(*self.keys)
            .filter(col(self.keys[0]).between(min(min_keys), max(max_keys)))
        )
        if sum(row_counts) * len(self.keys) * _BYTES_PER_KEY <= broadcast_limit(
            df.sparkSession
        ):
            # For a small batch, prefilter with a broadcast semi join so the stored keys are scanned but not shuffled.
            existing_df = existing_df.join(
                broadcast(df.select(*self.keys)), self.keys, "left_semi"
            )
        return df.join(existing_df, self.keys, "left_anti")


class _PackIndex(VersionedOutput):
    """Index of each partition's ``packs``, as (folder, batch count) pairs, and its uncompacted ``loose`` batches."""

    def periods(self) -> dict[str, dict]:
        return self.current()["periods"] if self.exists() else {}

    def update(
        self,
        entries: dict[str, dict],
        compacted_dfs: list[DataFrame],
        period: str,
        keys: list[str],
    ) -> None:
        """Write ``compacted_dfs``, the rows of packs that have no folder yet, and commit ``entries`` to the index."""
        packs = [pack for entry in entries.values() for pack in entry["packs"]]
        if compacted_dfs:
            df = (
                reduce(DataFrame.union, compacted_dfs)
                .hint("rebalance", period)
                .sortWithinPartitions(period, *keys)
            )
            with self._new_folder() as folder:
                df.write.partitionBy(period).parquet(folder.path)
            for pack in packs:
                pack[0] = pack[0] or folder.name
        self._commit(
            self.version + 1, sorted({name for name, _ in packs}), periods=entries
        )
        self._discard_own_leftovers()
