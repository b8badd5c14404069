"""Equi-joins that broadcast only after a size check and otherwise salt skewed keys."""

from collections.abc import Sequence
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dialbook.operators.skew import (
    can_broadcast,
    find_skewed_keys,
    find_skewed_join_keys,
    estimate_input_bytes,
    key_hash,
    get_shuffle_partitions,
)

# A lookup table that exceeds both limits falls back to a shuffle join.
_MAX_BROADCAST_BYTES = 8 << 20
_MAX_BROADCAST_ROWS = 10_000

# Up to this many pairs per key, joining in a single task is faster than running skew detection.
_SKEW_PAIR_THRESHOLD = 100_000


def join_salted(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    null_safe: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` (many rows per key) to ``right`` (few rows per key) with an inner, left, semi or anti join.

    Skewed keys, including null, are salted across several tasks by a hash of ``spread_by``, which should
    vary within a key. Only the ``right`` rows with those keys are replicated for each salt. Adaptive query
    execution (AQE) cannot handle this skew when a side is aggregated on the join key, as most are here.

    The join keys must have the same types on both sides. ``keys_like`` is a DataFrame with roughly the
    same key distribution as ``left`` that is cheaper to scan for skewed keys.
    """
    if can_broadcast(right):
        return join_on_keys(left, broadcast(right), on, how, null_safe=null_safe)
    skewed_keys = find_skewed_keys(left if keys_like is None else keys_like, on)
    if skewed_keys:
        left, right = _salt_join_sides(left, right, on, skewed_keys, spread_by, "_salt")
        on = [*on, "_salt"]
    return join_on_keys(left, right, on, how, null_safe=null_safe).drop("_salt")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    spread_by: tuple[Column | str, Column | str],
    pairs_per_key: float = inf,
) -> DataFrame:
    """Inner join on keys that may be skewed on either side or produce many output pairs.

    Each skewed key is split into a grid of tasks, with each side salted along one axis by its own ``spread_by``.
    Pass a known small upper bound as ``pairs_per_key`` to skip skew detection; the result is the same.
    """
    salt_grids = (
        find_skewed_join_keys(left, right, on)
        if pairs_per_key > _SKEW_PAIR_THRESHOLD
        else {}
    )
    if not salt_grids:
        return left.join(right, list(on))
    left, right = _salt_join_sides(
        left,
        right,
        on,
        {key: grid[0] for key, grid in salt_grids.items()},
        spread_by[0],
        "_row",
    )
    right, left = _salt_join_sides(
        right,
        left,
        on,
        {key: grid[1] for key, grid in salt_grids.items()},
        spread_by[1],
        "_column",
    )
    # Fix the partition count, since AQE sizes partitions by their input and would coalesce the salted ones.
    join_keys = [*on, "_row", "_column"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop("_row", "_column")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str, *, spread_by: Column | str
) -> DataFrame:
    """Left join to a lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    # Database sources do not report a size in bytes, so fall back to a row count.
    if (
        estimate_input_bytes(lookup) <= _MAX_BROADCAST_BYTES
        or lookup.limit(_MAX_BROADCAST_ROWS + 1).count() <= _MAX_BROADCAST_ROWS
    ):
        return df.join(broadcast(lookup), on, "left")
    return join_salted(df, lookup, [on], "left", spread_by=spread_by)


def join_on_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *, null_safe: bool
) -> DataFrame:
    """Join on shared key columns, keeping the left side's keys. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _salt_join_sides(
    split_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    salt_counts: dict[int, int],
    spread_by: Column | str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``split_df`` row one of its key's salts, and replicate each ``replicated_df`` row once per salt."""
    # Safe to broadcast: the number of skewed keys is at most twice the number of shuffle partitions.
    salt_counts_df = split_df.sparkSession.createDataFrame(
        pa.table({"_key": [*salt_counts], "_pieces": [*salt_counts.values()]})
    )
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(salt_counts_df), key_hash(on) == col("_key"), "left")
        return joined.select(*df.columns, salt.alias(salt_col))

    all_salts = explode(sequence(lit(0), num_salts - 1))
    return add_salt(split_df, pmod(xxhash64(spread_by), num_salts)), add_salt(
        replicated_df, all_salts
    )
