"""Binary trie self-join that finds 64-bit fingerprints within a given Hamming distance.

The bits are split into ``max_distance + 1`` blocks, so any two matching fingerprints agree on at least one whole
block. With that block as the trie prefix, both fall in the same subtrie, so each subtrie can be self-joined
independently. A subtrie too large for one task is split recursively on its remaining bits.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, explode, lit, shiftleft

from dialbook.llm.columns import let
from dialbook.llm.tasks import Batches, map_batches
from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, materialize_with_count

_BITS = 64
_PAIRS_PER_STEP = 1 << 15
_SUBTRIE_KEY = ["fixed", "top"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, most_leaves: int = 50_000
) -> DataFrame:
    """Return edges ``a``-``b`` between distinct ``bits`` values.

    The edges form the same connected components as all pairs within Hamming distance ``max_distance``. Each task
    emits a spanning forest of the pairs it finds, so the edge count is linear in the size of a dense cluster.
    No task processes a subtrie of more than ``most_leaves`` fingerprints.
    """
    if not 0 <= max_distance < 16 or most_leaves < 1 << max_distance:
        raise ValueError(
            "the bit distance must be from 0 to 15, and a subtrie must hold 2^distance fingerprints"
        )
    leaves_df = _assign_subtries(fingerprints, max_distance, most_leaves).repartition(
        *_SUBTRIE_KEY
    )
    sorted_df = leaves_df.sortWithinPartitions(
        *_SUBTRIE_KEY, col("bits") < 0, "bits"
    ).select(*_SUBTRIE_KEY, "bits")

    def build_edges(batches: Batches) -> Batches:
        for bits, starts in _rebatch_by_subtrie(batches):
            roots = _component_roots(
                len(bits),
                find_hamming_pairs(bits.view(np.uint64), starts, max_distance),
            )
            non_root = roots != np.arange(len(bits))
            yield pa.record_batch({"a": bits[roots[non_root]], "b": bits[non_root]})

    return map_batches(sorted_df, build_edges, "a long, b long")


def find_hamming_pairs(
    leaves: np.ndarray, starts: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield two-row index arrays of all leaf pairs in the same trie that differ in at most ``max_distance`` bits.

    ``leaves`` holds concatenated tries at the offsets in ``starts``. Each is sorted and deduplicated, so a node is
    an index range. Nodes are traversed in pairs; a pair's distance grows by one when its nodes take different
    branches, and it is pruned once it exceeds ``max_distance``. Traversal is depth-first, in bounded batches.
    """
    cumulative_ones = np.zeros((_BITS, len(leaves) + 1), np.int32)
    for bit in range(_BITS):
        np.cumsum((leaves >> bit) & 1, dtype=np.int32, out=cumulative_ones[bit, 1:])
    ends = np.append(starts[1:], len(leaves))
    stack = [
        (
            _BITS - 1,
            np.stack([starts, ends, starts, ends, np.zeros_like(starts)]).astype(
                np.int32
            ),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack.extend((bit, half) for half in np.array_split(pairs, 2, axis=1))
            continue
        # Two single-leaf nodes cannot branch further, so compute their distance directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        candidates = pairs[[0, 2]][:, is_leaf_pair & (pairs[0] != pairs[2])]
        yield candidates[
            :,
            np.bitwise_count(leaves[candidates[0]] ^ leaves[candidates[1]])
            <= max_distance,
        ]
        if not is_leaf_pair.all():
            stack.append(
                (
                    bit - 1,
                    _child_pairs(
                        pairs[:, ~is_leaf_pair], cumulative_ones[bit], max_distance
                    ),
                )
            )


def _child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within ``max_distance``, without mirrored duplicates from self-pairs."""

    def split_node(start: np.ndarray, end: np.ndarray) -> enumerate:
        middle = end - (cumulative_ones[end] - cumulative_ones[start])
        return enumerate([(start, middle), (middle, end)])

    children = np.hstack(
        [
            np.stack([*left, *right, pairs[4] + (left_branch != right_branch)])
            for left_branch, left in split_node(pairs[0], pairs[1])
            for right_branch, right in split_node(pairs[2], pairs[3])
        ]
    )
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[0] <= children[2])
        & (children[4] <= max_distance),
    ]


def _component_roots(num_nodes: int, edge_batches: Iterator[np.ndarray]) -> np.ndarray:
    """Return the lowest index in each node's connected component."""
    roots = np.arange(num_nodes)
    for edges in edge_batches:
        edges = roots[edges]
        while (edges[0] != edges[1]).any():
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
    return roots


def _rebatch_by_subtrie(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on subtrie boundaries, yielding their fingerprints and each subtrie's start offset."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        boundaries = np.flatnonzero((buffer[:2, 1:] != buffer[:2, :-1]).any(axis=0)) + 1
        if len(boundaries):
            yield buffer[2, : boundaries[-1]], np.append(0, boundaries[:-1])
            buffer = buffer[:, boundaries[-1] :]
    if buffer.size:
        yield buffer[2], np.array([0])


def _assign_subtries(
    fingerprints: DataFrame, max_distance: int, most_leaves: int
) -> DataFrame:
    """Return one row per fingerprint and subtrie, keyed by the prefix mask ``fixed`` and the masked bits ``top``."""
    parts = []
    leaves_df = _split_by_masks(
        fingerprints, lit(_initial_block_masks(max_distance)).cast("array<long>")
    )
    while True:
        sizes_df = leaves_df.groupBy(*_SUBTRIE_KEY).count()
        oversized_keys_df, count = materialize_with_count(
            sizes_df.filter(col("count") > most_leaves).drop("count")
        )
        if not count:
            return reduce(DataFrame.unionByName, parts, leaves_df)
        parts.append(
            join_salted(
                leaves_df,
                oversized_keys_df,
                _SUBTRIE_KEY,
                "left_anti",
                spread_by="bits",
            )
        )
        oversized_df = join_salted(
            leaves_df, oversized_keys_df, _SUBTRIE_KEY, "left_semi", spread_by="bits"
        )
        leaves_df = materialize(
            _split_by_masks(
                oversized_df, _refine_block_masks(col("fixed"), max_distance)
            )
        )


def _split_by_masks(leaves_df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = leaves_df.select("bits", explode(masks).alias("fixed"))
    return exploded_df.withColumn("top", col("bits").bitwiseAND(col("fixed")))


def _initial_block_masks(max_distance: int) -> list[int]:
    """Return signed masks that assign all bits round-robin to ``max_distance + 1`` blocks."""
    masks = [
        sum(1 << bit for bit in range(block, _BITS, max_distance + 1))
        for block in range(max_distance + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_block_masks(prefix_mask: Column, max_distance: int) -> Column:
    """Return masks that each extend ``prefix_mask`` with one of ``max_distance + 1`` blocks of the remaining bits."""
    all_bits = array(*(shiftleft(lit(1).cast("long"), bit) for bit in range(_BITS)))

    def extend_mask(bits: Column, block: int) -> Column:
        return aggregate(
            F.filter(bits, lambda _, i: i % (max_distance + 1) == block),
            prefix_mask,
            lambda acc, x: acc + x,
        )

    free_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(prefix_mask) == 0)
    return let(
        free_bits,
        lambda bits: array(
            *(extend_mask(bits, block) for block in range(max_distance + 1))
        ),
    )
