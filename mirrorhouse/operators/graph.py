"""Trees, hierarchies and connected components over integer ids.

Each algorithm's iteration count is logarithmic in the longest path length. Iterations are staged
as tables in the shared folder, so losing an executor recomputes at most part of one iteration. As
in a partial aggregation, each task first compresses paths locally, which reduces the iterations.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_mappings
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.tasks import map_chunks
from mirrorhouse.workspace import stage

# Number of rows a task processes in memory at a time before the distributed iterations.
CHUNK_ROWS = 2_000_000

_WALK_SCHEMA = "node bigint, root bigint, depth bigint, next bigint, status string"
_EDGE_SCHEMA = "graph bigint, high bigint, low bigint"


def find_roots(nodes: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Find the root of every distinct ``node`` by pointer doubling on ``parent``.

    Returns ``status``, ``root`` and ``depth``. The status is 'rooted' if the walk ends at a node
    with no parent, 'orphaned' if it ends at a parent missing from ``nodes``, and otherwise 'cycle',
    with a null root and depth.
    """
    # Ids are mostly chronological, so sorting colocates most parents with their children.
    sorted_nodes = nodes.select("node", "parent").orderBy("node")
    walks = stage(map_chunks(sorted_nodes, _walk_chunk, _WALK_SCHEMA, chunk_rows))
    completed, previous_count = [], None
    while True:
        completed.append(walks.filter("status IS NOT NULL"))
        pending = walks.filter("status IS NULL")
        pending_count = pending.count()
        # Each iteration completes the shortest terminating walk, so no progress implies cycles.
        if pending_count in (0, previous_count):
            break
        walks = stage(
            _extend_walks(pending, reduce(DataFrame.union, completed, pending))
        )
        previous_count = pending_count
    walks = reduce(DataFrame.union, completed, pending.fillna({"status": "cycle"}))
    is_acyclic = F.col("status") != "cycle"
    root_columns = [
        F.when(is_acyclic, F.col(name)).alias(name) for name in ("root", "depth")
    ]
    return walks.select("node", "status", *root_columns)


def _walk_chunk(chunk: pa.Table) -> pa.RecordBatch:
    """Follow parent links within a sorted chunk to a local ``root``, whose parent is ``next``."""
    nodes = chunk["node"].to_numpy()
    has_parent = chunk["parent"].is_valid().to_numpy()
    parents = chunk["parent"].fill_null(0).to_numpy()
    parent_indices = np.minimum(np.searchsorted(nodes, parents), len(nodes) - 1)
    has_local_parent = has_parent & (nodes[parent_indices] == parents)

    pointers = np.where(has_local_parent, parent_indices, np.arange(len(nodes)))
    depths = has_local_parent.astype(np.int64)
    for _ in range(len(nodes).bit_length()):
        depths = depths + depths[pointers]
        pointers = pointers[pointers]
    is_cyclic = has_local_parent[pointers]
    is_rooted = ~has_parent[pointers]
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[pointers],
            "depth": depths,
            "next": pa.array(parents[pointers], mask=is_rooted),
            "status": pa.array(
                np.where(is_cyclic, "cycle", "rooted"), mask=~(is_cyclic | is_rooted)
            ),
        }
    )


def _extend_walks(pending: DataFrame, walks: DataFrame) -> DataFrame:
    """Extend each pending walk with the walk that starts at its ``next`` node."""
    next_walks = walks.select(
        F.col("node").alias("next"),
        F.struct("root", "depth", "next", "status").alias("onward"),
    )
    return pending.join(next_walks, "next", "left").select(
        "node",
        F.coalesce("onward.root", "root").alias("root"),
        (F.col("depth") + F.zeroifnull(F.col("onward.depth") + 1)).alias("depth"),
        "onward.next",
        F.when(F.isnull("onward"), "orphaned")
        .otherwise(F.col("onward.status"))
        .alias("status"),
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of (``node``, ``parent``) edges.

    Returns distinct (``node``, ``ancestor``) pairs. Multiple parents and cycles are supported. Each
    iteration doubles the distance covered and stages only the newly found pairs.
    """
    parents = edges.filter("node != parent").select(
        "node", F.col("parent").alias("ancestor")
    )
    new_paths = stage(parents.distinct().withColumn("steps", F.lit(1)))
    paths, max_steps = new_paths, 1
    while not (frontier := new_paths.filter(F.col("steps") == max_steps)).isEmpty():
        extended_paths = (
            frontier.select("node", F.col("ancestor").alias("via"))
            .join(paths.withColumnRenamed("node", "via"), "via")
            .filter("node != ancestor")
            .groupBy("node", "ancestor")
            .agg((F.min("steps") + max_steps).alias("steps"))
        )
        new_paths = stage(extended_paths.join(paths, ["node", "ancestor"], "left_anti"))
        paths = paths.union(new_paths)
        max_steps = 2 * max_steps
    return paths.drop("steps")


def connected_components(edges: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute the connected components of multiple graphs from (``graph``, ``a``, ``b``) edges.

    Returns ``graph``, ``node`` and ``component`` (the component's minimum node id) for every
    connected node except that minimum. Graphs that don't converge within one chunk go through the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014).
    """
    pending = edges.filter("a != b").select(
        "graph", F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    converged = []
    while True:
        sorted_edges = pending.distinct().orderBy("graph", "high", "low")
        stars = stage(
            map_chunks(sorted_edges, _contract_chunk_to_stars, _EDGE_SCHEMA, chunk_rows)
        )
        unconverged = stage(_find_unconverged_graphs(stars))
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged, stars).toDF(
                "graph", "node", "component"
            )
        converged.append(stars.join(unconverged, "graph", "left_anti"))
        pending = _small_star(
            stage(_large_star(stars.join(unconverged, "graph", "left_semi")))
        )


def _contract_chunk_to_stars(chunk: pa.Table) -> pa.RecordBatch:
    """Replace a chunk's edges with one edge from each node to its local component's minimum."""
    # A vertex is a (graph, node) pair; vertex ids follow that sort order.
    graphs, graph_rank = np.unique(chunk["graph"].to_numpy(), return_inverse=True)
    endpoints = np.concatenate([chunk["high"].to_numpy(), chunk["low"].to_numpy()])
    nodes, node_rank = np.unique(endpoints, return_inverse=True)
    vertex_keys, vertex_ids = np.unique(
        np.tile(graph_rank, 2) * len(nodes) + node_rank, return_inverse=True
    )
    graph_ids = graphs[vertex_keys // len(nodes)]
    node_ids = nodes[vertex_keys % len(nodes)]

    # Union-find: link higher endpoints to lower ones, compress paths, and repeat on unmerged edges.
    labels = np.arange(len(vertex_keys))
    src, dst = np.split(vertex_ids, 2)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        is_unmerged = labels[src] != labels[dst]
        src = labels[src][is_unmerged]
        dst = labels[dst][is_unmerged]

    is_leaf = labels != np.arange(len(vertex_keys))
    return pa.record_batch(
        {
            "graph": graph_ids[is_leaf],
            "high": node_ids[is_leaf],
            "low": node_ids[labels[is_leaf]],
        }
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = F.col("high"), F.col("low")
    directions = explode_mappings(
        {"node": high, "neighbor": low}, {"node": low, "neighbor": high}
    )
    return edges.select("graph", directions)


def _find_unconverged_graphs(edges: DataFrame) -> DataFrame:
    """Return graphs not yet reduced to stars: some node has a lower neighbor and degree above 1."""
    neighbors = _symmetrize_edges(edges).groupBy("graph", "node")
    node_stats = neighbors.agg(
        F.min("neighbor").alias("lowest"), F.count("*").alias("degree")
    )
    return node_stats.filter("lowest < node AND degree > 1").select("graph").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = _symmetrize_edges(edges)
    min_neighbors = symmetric_edges.groupBy("graph", "node").agg(
        F.min("neighbor").alias("lowest")
    )
    return lookup_join(
        symmetric_edges.filter("neighbor > node"), min_neighbors, ["graph", "node"]
    ).select(
        "graph", F.col("neighbor").alias("high"), F.least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("graph", "high").agg(F.min("low").alias("lowest"))
    new_high = F.coalesce(F.nullif(F.col("low"), F.col("lowest")), "high")
    return lookup_join(edges, min_neighbors, ["graph", "high"]).select(
        "graph", new_high.alias("high"), F.col("lowest").alias("low")
    )
