"""Size estimation and skewed key detection."""

from collections.abc import Sequence
from math import ceil, sqrt
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, greatest, lit, when, xxhash64

# Target sample size per shuffle task. The minimum fraction covers inputs of unknown size.
_SAMPLE_BYTES_PER_TASK = 64 << 10
_MIN_SAMPLE_FRACTION = 0.001

# Keys with fewer occurrences in the sample are treated as noise, regardless of their share.
_MIN_SAMPLED_OCCURRENCES = 20

# Each split of a skewed key fills a quarter of a task, so splits that hash to one partition don't overload it.
_SPLITS_PER_TASK = 4

# Salt grid cells are smaller still, because row replication grows only with the square root of the cell count.
_CELLS_PER_TASK = 24
_MIN_SKEWED_PAIRS = 5_000

# Cache recent results per session so that joins on the same table and key scan it only once.
_MAX_CACHE_ENTRIES = 64
_skewed_keys_cache: WeakKeyDictionary[SparkSession, dict[tuple, dict[int, int]]] = (
    WeakKeyDictionary()
)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold, or False if it is unknown."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= broadcast_limit(df.sparkSession)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type, including nulls. A collision only causes a key to be treated as skewed."""
    return xxhash64(*keys)


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``key_hash`` of each key exceeding half an average shuffle partition to its number of splits.

    There are at most twice as many such keys as partitions, which bounds the rows collected to the driver.
    Detection uses a sample, but the result only affects partitioning, never a job's output.
    Inputs within the broadcast threshold fit in a single task and are skipped.
    """
    spark = df.sparkSession
    if estimate_input_bytes(df) <= max(broadcast_limit(spark), 0):
        return {}
    num_partitions = get_shuffle_partitions(spark)
    cache = _skewed_keys_cache.setdefault(spark, {})
    cache_key = (
        df.select(*keys)._jdf.queryExecution().optimizedPlan().semanticHash(),
        estimate_input_bytes(df),
        num_partitions,
    )
    if cache_key not in cache:
        if len(cache) >= _MAX_CACHE_ENTRIES:
            cache.clear()
        counts_df = (
            _sample_key_hashes(df, keys)[0]
            .rollup("key")
            .count()
            .filter(col("count") >= _MIN_SAMPLED_OCCURRENCES)
        )
        key_counts = dict(counts_df.orderBy(desc("count")).take(2 * num_partitions + 1))
        rows_per_partition = key_counts.pop(None, 0) / num_partitions
        cache[cache_key] = {
            key: ceil(_SPLITS_PER_TASK * count / rows_per_partition)
            for key, count in key_counts.items()
            if count > rows_per_partition / 2
        }
    return cache[cache_key]


def find_skewed_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> dict[int, tuple[int, int]]:
    """Like ``find_skewed_keys``, but for join output: map each skewed key's hash to its (left, right) split counts.

    A key with a small share of both inputs can still dominate the output, so small inputs are checked too.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    (left_keys, left_fraction), (right_keys, right_fraction) = (
        _sample_key_hashes(side, keys) for side in (left, right)
    )
    sampled_keys = left_keys.withColumn("is_left", lit(True)).union(
        right_keys.withColumn("is_left", lit(False))
    )

    def estimate_rows(sample_count: Column, fraction: float) -> Column:
        # In a sparse sample, a key seen once or twice most likely belongs to the long tail of rare keys.
        return when(
            (sample_count > 2) | lit(fraction == 1), sample_count / fraction
        ).otherwise(1.0)

    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    estimated_pairs = estimate_rows(left_count, left_fraction) * estimate_rows(
        right_count, right_fraction
    )
    key_stats = sampled_keys.groupBy("key").agg(
        (
            estimated_pairs + left_count / left_fraction + right_count / right_fraction
        ).alias("work"),
        (
            estimate_rows(left_count, left_fraction)
            / greatest(estimate_rows(right_count, right_fraction), lit(1))
        ).alias("ratio"),
    )
    totals = key_stats.rollup("key").agg(F.sum("work").alias("work"), F.max("ratio"))
    top_keys = {
        key: (cost, ratio)
        for key, cost, ratio in totals.orderBy(desc("work")).take(
            2 * num_partitions + 1
        )
    }
    cost_per_partition = top_keys.pop(None, (0, 0))[0] / num_partitions
    salt_grids = {}
    for key, (cost, ratio) in top_keys.items():
        if cost > max(cost_per_partition / 2, _MIN_SKEWED_PAIRS):
            num_cells = ceil(_CELLS_PER_TASK * cost / cost_per_partition)
            left_splits = min(max(round(sqrt(num_cells * ratio)), 1), num_cells)
            salt_grids[key] = left_splits, ceil(num_cells / left_splits)
    return salt_grids


def _sample_key_hashes(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, float]:
    """Return the ``key`` hashes of a sample of ``df``, and the sampling fraction."""
    target_bytes = get_shuffle_partitions(df.sparkSession) * _SAMPLE_BYTES_PER_TASK
    fraction = min(
        1.0, max(target_bytes / max(estimate_input_bytes(df), 1), _MIN_SAMPLE_FRACTION)
    )
    return (
        df.select(*keys).sample(fraction, seed=0).select(key_hash(keys).alias("key")),
        fraction,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
