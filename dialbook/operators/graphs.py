"""Connected components. Each iteration is materialized, so losing an executor recomputes only one iteration."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, materialize_with_count


def connected_components(
    edges: DataFrame, edges_per_step: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``edges``, whose endpoints ``a`` and ``b`` are integers.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration merges every node into its neighbour of lowest random rank, so the graph
    shrinks by a constant factor and even a long chain takes a logarithmic number of iterations. To converge
    faster, each task first contracts its own partition in chunks of ``edges_per_step`` edges.
    """
    return _contract_fully(edges, edges_per_step).select(
        "node", col("leader").alias("component")
    )


def locality_order(edges: DataFrame, edges_per_step: int = 1_000_000) -> DataFrame:
    """Return a sort key (``place``) for each ``node`` that keeps nodes merged in any contraction step adjacent."""
    sort_key = concat(array("leader"), "lineage")
    return _contract_fully(edges, edges_per_step).select(
        "node", sort_key.alias("place")
    )


def _contract_fully(edges: DataFrame, edges_per_step: int) -> DataFrame:
    """Contract the graph until no edges remain.

    Return each ``node`` with its final representative (``leader``) and its position in each merge,
    latest first (``lineage``).
    """
    mappings = []
    while True:
        representatives = materialize(
            _find_representatives(edges, len(mappings), edges_per_step)
        )
        mappings.append(representatives)
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, representatives.drop("lineage"))
        )
        if not edge_count:
            return reduce(_propagate_representatives, reversed(mappings))


def _find_representatives(
    edges: DataFrame, seed: int, edges_per_step: int
) -> DataFrame:
    """Map each ``node`` to its representative (``leader``): the lowest-ranked connected node found by any task."""

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    # Both helpers are nested so that they are pickled by value and executors do not need this package installed.
    def contract(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        # The rank is a one-to-one hash of the node, so indexing the unique ranks also indexes the nodes.
        _, first_indices, endpoints = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        root_history = [root.copy()]
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            root_history.append(root.copy())
        # The high bits separate positions that different chunks assign under the same representative.
        position = (np.bitwise_xor.reduce(rank_a + rank_b) << 32) + np.lexsort(
            root_history
        ).argsort()
        return pa.record_batch(
            {"node": nodes, "leader": nodes[root], "position": position}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_step:
                yield contract(buffer)
                buffer = []
        if buffer:
            yield contract(buffer)

    ranked_edges = edges.select(col("a").cast("long"), col("b").cast("long")).select(
        "*", rank("a"), rank("b")
    )
    schema = "node long, leader long, position long"
    candidates = ranked_edges.toDF("a", "b", "rank_a", "rank_b").mapInArrow(
        contract_partition, schema
    )
    representative, position = (
        min_by(name, rank("leader")) for name in ("leader", "position")
    )
    return candidates.groupBy("node").agg(
        representative.alias("leader"), array(position).alias("lineage")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        mapping = representatives.toDF(endpoint, f"leader_{endpoint}")
        relabelled = join_salted(
            relabelled, mapping, [endpoint], spread_by=other_endpoint, keys_like=edges
        )
    a, b = col("leader_a"), col("leader_b")
    return (
        relabelled.filter(a != b)
        .select(least(a, b).alias("a"), greatest(a, b).alias("b"))
        .distinct()
    )


def _propagate_representatives(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the nodes of an ``earlier`` iteration to their final representatives in ``later``."""
    joined = join_salted(
        earlier,
        later.toDF("leader", "final", "above"),
        ["leader"],
        "left",
        spread_by="node",
    )
    lineage = coalesce(concat("above", "lineage"), "lineage")
    return materialize(
        joined.select(
            "node",
            coalesce("final", "leader").alias("leader"),
            lineage.alias("lineage"),
        )
    )
