"""Mitigate skew by spreading a table's hot shards across several tasks.

Hash partitioning distributes distinct keys evenly, but a key that occurs in most batches sends all of them to one
shard. Such a shard is replicated in proportion to its load, so that no task's input grows with the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize

LOAD_SCHEMA = "shard long, load long"

# Maximum load per replica, as a multiple of the expected shard load.
_MAX_LOAD_FACTOR = 3


def count_shard_loads(shards: np.ndarray) -> pa.RecordBatch:
    """Count the occurrences of each shard and return a ``LOAD_SCHEMA`` record batch."""
    unique_shards, loads = np.unique(shards, return_counts=True)
    return pa.record_batch({"shard": unique_shards, "load": loads})


def find_skewed_shards(loads: DataFrame, expected_load: int) -> DataFrame:
    """Sum the ``LOAD_SCHEMA`` rows and return each ``shard`` that overloads one task, with the ``copies`` it needs."""
    num_replicas = ceil(F.sum("load") / (_MAX_LOAD_FACTOR * expected_load)).alias(
        "copies"
    )
    return materialize(loads.groupBy("shard").agg(num_replicas).filter("copies > 1"))


def group_by_replica(
    blocks: DataFrame, skewed_shards: DataFrame, *, to_all: bool = False
) -> GroupedData:
    """Group blocks by shard replica. Each batch is hashed to one replica, or sent to all of them with ``to_all``."""
    num_replicas = col("copies")
    replica = (
        explode(sequence(lit(0), num_replicas - 1))
        if to_all
        else pmod(xxhash64("batch"), num_replicas)
    )
    joined = join_salted(
        blocks, skewed_shards, ["shard"], "left", spread_by="block"
    ).fillna({"copies": 1})
    return joined.withColumn("copy", replica).groupBy("shard", "copy")
