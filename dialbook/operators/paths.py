"""Multi-source shortest paths. Each superstep is materialized, so executor loss recomputes only one superstep."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct

from dialbook.operators.graphs import locality_order
from dialbook.operators.joins import join_salted
from dialbook.operators.staging import materialize, materialize_with_count


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and distance in ``hops``. Ties go to the lowest id.

    ``edges`` connects each integer ``node`` to a ``hub``, and nodes that share a hub are one hop apart. Nodes may
    be skewed, but hubs must not be. The graph is partitioned into balanced blocks that keep neighbours together.
    In each superstep, blocks relax their distances to convergence and then exchange only their boundary nodes.
    The number of supersteps depends on how many block boundaries a path crosses, not on its hop count.
    """
    blocks = _assign_blocks(edges)
    block_nodes = blocks.select("block", "node").distinct()
    boundary_ids = (
        block_nodes.groupBy("node").count().filter(col("count") > 1).select("node")
    )
    boundary_nodes = materialize(
        join_salted(block_nodes, boundary_ids, ["node"], "left_semi", spread_by="block")
    )

    path = col("way")
    min_path = F.min("way").alias("way")
    path_dfs = [
        sources.select(
            "node",
            struct(lit(0).alias("hops"), col("node").alias("source")).alias("way"),
        )
    ]
    boundary_paths = boundary_nodes.withColumn(
        "way", lit(None).cast(path_dfs[0].schema["way"].dataType)
    )
    frontier, frontier_size = materialize_with_count(
        join_salted(block_nodes, path_dfs[0], ["node"], spread_by="block")
    )
    while frontier_size:
        relaxed_paths = materialize(_relaxed(blocks, frontier))
        path_dfs.append(relaxed_paths.drop("block"))
        boundary_updates = relaxed_paths.join(
            boundary_nodes, ["block", "node"], "left_semi"
        )
        boundary_paths = materialize(
            boundary_paths.unionByName(boundary_updates)
            .groupBy("block", "node")
            .agg(min_path)
        )
        shortest_paths = boundary_paths.groupBy("node").agg(min_path)
        comparison_df = join_salted(
            boundary_paths.withColumnRenamed("way", "own"),
            shortest_paths,
            ["node"],
            spread_by="block",
        )
        frontier, frontier_size = materialize_with_count(
            comparison_df.filter(~path.eqNullSafe(col("own"))).drop("own")
        )
    return (
        reduce(DataFrame.unionByName, path_dfs)
        .groupBy("node")
        .agg(min_path)
        .select("node", "way.*")
    )


def _assign_blocks(edges: DataFrame) -> DataFrame:
    """Assign each edge to a ``block``. A hub's edges are co-located by the locality order of its lowest node."""
    anchored_edges = materialize(
        edges.select(
            "node", "hub", F.min("node").over(Window.partitionBy("hub")).alias("anchor")
        )
    )
    node_positions = locality_order(
        anchored_edges.select(col("node").alias("a"), col("anchor").alias("b"))
    )
    positioned_edges = join_salted(
        anchored_edges,
        node_positions.toDF("anchor", "place"),
        ["anchor"],
        spread_by="hub",
    )
    partitioned_edges = positioned_edges.repartitionByRange("place", "hub").withColumn(
        "block", spark_partition_id()
    )
    return materialize(partitioned_edges.select("block", "node", "hub"))


def _relaxed(blocks: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the shortest path (``way``) to each node reachable within its block from the frontier, ``offers``."""

    # Both helpers are nested so they are pickled by value and executors don't need this package installed.
    def build_edge_lookup(endpoints: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        sorted_edges = np.argsort(endpoints)
        degrees = np.bincount(endpoints)
        end_offsets = degrees.cumsum()

        def get_incident_edges(vertices: np.ndarray) -> np.ndarray:
            counts = degrees[vertices]
            return sorted_edges[
                np.repeat(end_offsets[vertices] - counts.cumsum(), counts)
                + np.arange(counts.sum())
            ]

        return get_incident_edges

    def relax_block(edges: pa.Table, frontier: pa.Table) -> pa.Table:
        node_ids, node_idx = np.unique(edges["node"].to_numpy(), return_inverse=True)
        hub_idx = edges["hub"].combine_chunks().dictionary_encode().indices.to_numpy()
        source_ids, source_idx = np.unique(
            frontier["source"].to_numpy(), return_inverse=True
        )
        get_node_edges = build_edge_lookup(node_idx)
        get_hub_edges = build_edge_lookup(hub_idx)

        # Encode each path as a single integer cost that sorts by hop count, then by source.
        hop_cost = len(source_ids)
        infinity = np.iinfo(np.int64).max
        node_costs = np.full(len(node_ids), infinity)
        hub_costs = np.full(len(hub_idx), infinity)
        updated_nodes = np.searchsorted(node_ids, frontier["node"].to_numpy())
        node_costs[updated_nodes] = (
            frontier["hops"].to_numpy().astype(np.int64) * hop_cost + source_idx
        )
        while len(updated_nodes):
            in_edges = get_node_edges(updated_nodes)
            np.minimum.at(hub_costs, hub_idx[in_edges], node_costs[node_idx[in_edges]])
            out_edges = get_hub_edges(np.unique(hub_idx[in_edges]))
            out_edges = out_edges[
                hub_costs[hub_idx[out_edges]] + hop_cost
                < node_costs[node_idx[out_edges]]
            ]
            np.minimum.at(
                node_costs,
                node_idx[out_edges],
                hub_costs[hub_idx[out_edges]] + hop_cost,
            )
            updated_nodes = np.unique(node_idx[out_edges])
        hops, nearest_idx = np.divmod(node_costs[node_costs < infinity], hop_cost)
        columns = {
            "node": node_ids[node_costs < infinity],
            "hops": hops.astype(np.int32),
            "source": source_ids[nearest_idx],
        }
        return pa.table({"block": pa.repeat(edges["block"][0], len(hops)), **columns})

    # There are no more blocks than shuffle partitions, so the broadcast is bounded.
    active_blocks = blocks.join(
        broadcast(offers.select("block").distinct()), "block", "left_semi"
    )
    cogrouped = active_blocks.groupBy("block").cogroup(
        offers.select("block", "node", "way.*").groupBy("block")
    )
    relaxed_paths = cogrouped.applyInArrow(
        relax_block, "block int, node long, hops int, source long"
    )
    return relaxed_paths.select("block", "node", struct("hops", "source").alias("way"))
