"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each (key, shard) pair is hashed to an exponentially distributed score, and the key goes to the lowest-scoring shard.
Scores are independent across shards, so adding a shard only moves rows into it, and removing one only moves its rows.
"""

from collections.abc import Sequence
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    broadcast,
    col,
    count,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    transform,
    try_divide,
    xxhash64,
)

from dialbook.llm.columns import let, row_digest, unpack_row, pack_row
from dialbook.operators.staging import materialize, materialized

# Hash bits used per uniform sample. A double represents this many bits exactly, even after adding 0.5.
_RANDOM_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's shard index. Keys are distributed in proportion to ``weights``; weight 0 disables a shard.

    The key is hashed as a string, so widening its type does not change assignments. Null is a valid key.
    """
    if not any(weights) or not all(
        isfinite(weight) and weight >= 0 for weight in weights
    ):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )

    def select_shard(hashed_key: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(hashed_key, shard), 64 - _RANDOM_BITS) + 0.5
            ) / 2.0**_RANDOM_BITS
            return try_divide(-log(uniform), weight)

        shard_scores = transform(
            lit([float(weight) for weight in weights]), score_shard
        )
        return let(
            shard_scores, lambda scores: array_position(scores, array_min(scores)) - 1
        )

    return let(xxhash64(key.cast("string")), select_shard).cast("int")


def with_shards(df: DataFrame, key_column: str, weights: Sequence[float]) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by key.

    Rows with the same key, including null, share a shard and get consecutive slots ordered by row hash; null keys
    sort first. To avoid numbering a whole shard in one task, rows are range-partitioned evenly, which may split
    even identical rows across partitions, and each partition is given a starting offset.
    """
    sharded = df.select(
        pack_row(df).alias("row"),
        rendezvous_shard(col(key_column), weights).alias("shard"),
        col(key_column).alias("key"),
        row_digest(pack_row(df)).alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    sort_keys = ["shard", "key", "digest", "copy"]
    # Both DataFrames contain ids that depend on partitioning, so materialize them before they are read.
    with materialized(sharded) as staged:
        ordered = staged.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        id_columns = spark_partition_id().alias(
            "range"
        ), monotonically_increasing_id().alias("serial")
        partitioned = materialize(ordered.select("row", "shard", *id_columns))

    # At most one row per shard plus one per shuffle partition, which bounds the broadcast size.
    ranges = partitioned.groupBy("shard", "range").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("size")
    offsets = ranges.select(
        "shard", "range", (preceding_rows - col("first")).alias("shift")
    )

    with_offsets = partitioned.join(broadcast(offsets), ["shard", "range"])
    return unpack_row(
        with_offsets, {"shard": col("shard"), "slot": col("serial") + col("shift")}
    )


def write_shards(
    df: DataFrame, key_column: str, weights: Sequence[float], path: str
) -> None:
    """Write ``df`` as Parquet to a new directory at ``path``, with one ``shard=N`` partition per shard."""
    with_shards(df, key_column, weights).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
