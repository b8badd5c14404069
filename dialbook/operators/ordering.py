"""Ordered computations that avoid sorting a skewed key or an entire table in a single task."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    collect_list,
    count,
    desc,
    get,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from dialbook.operators.joins import join_on_keys
from dialbook.operators.skew import find_skewed_keys, key_hash, get_shuffle_partitions
from dialbook.operators.staging import materialize


@dataclass(frozen=True)
class RunningWindowFunction:
    """A window function that can be computed per range partition and then merged.

    ``window`` applies the function to a value, given the partition and order columns. ``summary``
    aggregates a partition to the single value that other partitions need, given the sort key. ``stitch``
    merges the result within a partition with the result over the other partitions' summaries.
    """

    value: Column
    window: Callable[[Column, Sequence[str], Sequence[str]], Column]
    summary: Callable[[Column], Column]
    stitch: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> RunningWindowFunction:
    """Build a window function that returns the nearest preceding non-null value."""
    return RunningWindowFunction(
        value,
        lambda col, keys, order_by: last(col, ignorenulls=True).over(
            _preceding_rows_window(keys, order_by)
        ),
        lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


def next_non_null(value: Column) -> RunningWindowFunction:
    """Build a window function that returns the nearest following non-null value."""
    # A preceding frame in descending order runs in linear time; a following frame would be quadratic.
    return RunningWindowFunction(
        value,
        lambda col, keys, order_by: last(col, ignorenulls=True).over(
            _preceding_rows_window(keys, map(desc, order_by))
        ),
        lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


def sum_preceding(value: Column) -> RunningWindowFunction:
    """Build a window function that sums ``value`` over all preceding rows, defaulting to 0."""
    return RunningWindowFunction(
        value,
        lambda col, keys, order_by: coalesce(
            F.sum(col).over(_preceding_rows_window(keys, order_by)), lit(0)
        ),
        lambda sort_key: F.sum(value),
        lambda local_sum, offset: local_sum + offset,
    )


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_funcs: dict[str, RunningWindowFunction],
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of ``window_funcs``, computed per key in ascending ``order_by`` order.

    The ordering must have no ties. Non-skewed keys use a regular window. Skewed keys are range-partitioned
    and windowed per partition, and one summary row per range propagates values across partition boundaries.
    ``keys_like`` is a DataFrame with a similar key distribution that is cheaper to scan for skew.
    """
    window_cols = {
        name: func.window(func.value, keys, order_by)
        for name, func in window_funcs.items()
    }
    skewed_keys = find_skewed_keys(df if keys_like is None else keys_like, keys)
    if not skewed_keys:
        return df.withColumns(window_cols)
    is_skewed = key_hash(keys).isin(*skewed_keys)
    non_skewed_df = df.filter(~is_skewed).withColumns(window_cols)
    return non_skewed_df.unionByName(
        _compute_running_by_slice(df.filter(is_skewed), keys, order_by, window_funcs)
    )


def with_global_row_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> DataFrame:
    """Add a zero-based global row index using a distributed sort."""
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which bounds the size of the collect and the broadcast.
    partition_stats = (
        sorted_df.groupBy("_slice")
        .agg(count("*").alias("size"), F.max("_serial").alias("last"))
        .toArrow()
    )
    partition_stats = partition_stats.sort_by("_slice")
    last_indices = partition_stats["size"].to_numpy().cumsum() - 1
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_slice": partition_stats["_slice"],
                "_shift": last_indices - partition_stats["last"].to_numpy(),
            }
        )
    )
    row_index = F.col("_serial") + F.col("_shift")
    return sorted_df.join(broadcast(offsets), "_slice").select(
        *df.columns, row_index.alias(index_col)
    )


def partition_by_page(
    df: DataFrame, order_by: Sequence[str], page_size: int, index_col: str
) -> DataFrame:
    """Add a zero-based row index and repartition so that no page of ``page_size`` rows spans partitions.

    ``order_by`` sorts ascending with nulls last and must have no ties. Only its columns go through the distributed
    sort that finds the partition boundaries. All other columns are shuffled once, and pages are distributed evenly.
    """
    sort_key = struct(*(struct(F.col(column).isNull(), column) for column in order_by))
    indexed_df = with_global_row_index(
        df.select(*order_by), [asc_nulls_last(column) for column in order_by], index_col
    )
    num_pages = max(1, ceil(df.count() / page_size))
    pages_per_partition = ceil(num_pages / get_shuffle_partitions(df.sparkSession))
    num_partitions = ceil(num_pages / pages_per_partition)
    partition_size = pages_per_partition * page_size
    # One row per shuffle partition, which bounds the size of the array sent to every task.
    lower_bounds = indexed_df.filter(F.col(index_col) % partition_size == 0).agg(
        sort_array(collect_list(sort_key))
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get("_firsts", index + stride) <= sort_key, index + stride
        ).otherwise(index)

    strides = lit([1 << bit for bit in reversed(range(num_partitions.bit_length()))])
    partition_id = aggregate(strides, lit(0), binary_search_step).alias("_task")
    partitioned_df = (
        df.withColumn("_firsts", lower_bounds.scalar())
        .select(*df.columns, partition_id)
        .repartitionById(num_partitions, "_task")
    )
    local_index = (
        row_number().over(
            Window.partitionBy("_task").orderBy(*map(asc_nulls_last, order_by))
        )
        - 1
    )
    return partitioned_df.select(
        *df.columns,
        (F.col("_task").cast("long") * partition_size + local_index).alias(index_col),
    )


def nth_smallest(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    rank: Callable[[Column], Column],
    bucket: Column,
    weight: Column,
) -> DataFrame:
    """Return each key's ``total`` weight and the exact ``value_col`` at the one-based rank ``rank(total)``.

    ``bucket`` is an order-preserving binning of the value. Bucket weights are aggregated first, and only
    the bucket containing the target rank is sorted, so a task handles at most a key's histogram or a
    single bucket. Keys and values must not be null.
    """
    weighted_df = df.select(
        *keys, value_col, bucket.alias("_bucket"), weight.alias("_weight")
    )
    key_window = Window.partitionBy(*keys)
    preceding_weight = F.sum("_size").over(key_window.orderBy("_bucket")) - F.col(
        "_size"
    )
    target_buckets = (
        weighted_df.groupBy(*keys, "_bucket")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn("total", F.sum("_size").over(key_window))
        .withColumn("_place", rank(F.col("total")) - preceding_weight)
        .filter(F.col("_place").between(1, F.col("_size")))
    )
    return (
        weighted_df.join(target_buckets, [*keys, "_bucket"])
        .withColumn(
            "_reached",
            F.sum("_weight").over(
                Window.partitionBy(*keys, "_bucket").orderBy(value_col)
            ),
        )
        .filter(F.col("_reached") >= F.col("_place"))
        .groupBy(*keys, "total")
        .agg(F.min(value_col).alias(value_col))
    )


def _compute_running_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_funcs: dict[str, RunningWindowFunction],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_cols = [*keys, "_slice"]
    summaries = partitioned_df.groupBy(*partition_cols).agg(
        *(
            func.summary(struct(*order_by)).alias(name)
            for name, func in window_funcs.items()
        )
    )
    # At most one row per skewed key plus one per shuffle partition, so the broadcast is bounded.
    carryover_df = summaries.select(
        *partition_cols,
        *(
            func.window(F.col(name), keys, ["_slice"]).alias(f"_{name}")
            for name, func in window_funcs.items()
        ),
    )
    merged_cols = (
        func.stitch(
            func.window(func.value, partition_cols, order_by), F.col(f"_{name}")
        ).alias(name)
        for name, func in window_funcs.items()
    )
    return join_on_keys(
        partitioned_df, broadcast(carryover_df), partition_cols, "inner", null_safe=True
    ).select(*df.columns, *merged_cols)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Iterable[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
