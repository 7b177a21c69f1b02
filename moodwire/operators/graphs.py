"""Connected components and root finding, each in a logarithmic number of iterations.

Every iteration is written to the shared checkpoint directory. This truncates lineage and limits
recomputation after an executor failure to the tasks it was running.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.operators.skew import lookup, salted_lookup
from moodwire.workspace import materialize

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000
# Ids that differ only in this many low bits go to the same partition.
LOCALITY_BITS = 18


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` in the (`source`, `target`) edges to a representative node, its `component`.

    Uses randomised contraction. Each iteration finds local components within bounded chunks of
    edges and merges every node into the locally connected node with the lowest priority value.
    Priorities are rehashed each iteration, so a constant fraction of nodes is eliminated however
    the edges are chunked (Bögeholz, Brand and Todor, ICDE 2020). Edges are never grouped by node
    and joins are salted, so high-degree nodes cause no skew. Stops once all edges fit in one chunk.
    """
    merges: list[DataFrame] = []
    for seed in itertools.count():
        num_chunks = math.ceil(edges.count() / edges_per_chunk)
        local_components = _map_edge_chunks(
            edges.select("source", "target").coalesce(max(num_chunks, 1)),
            partial(_find_local_components, seed=seed),
            "node bigint, component bigint, priority bigint",
            edges_per_chunk,
        )
        if num_chunks <= 1:
            final_components = materialize(
                local_components.drop("priority"), "component-merges"
            )
            return reduce(_compose_merges, reversed(merges), final_components)
        representative = F.min_by("component", "priority").alias("component")
        merges.append(
            materialize(
                local_components.groupBy("node").agg(representative), "component-merges"
            )
        )
        edges = materialize(_contract_edges(edges, merges[-1]), "component-edges")


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    edge_columns = ["source", "target"]
    for column in edge_columns:
        joined = salted_lookup(
            edges,
            merges.withColumnRenamed("node", column),
            [column],
            edge_columns,
            "inner",
        )
        edges = joined.withColumn(column, F.col("component")).drop("component")
    cross_component_edges = edges.filter(F.col("source") != F.col("target"))
    return (
        cross_component_edges.select(F.least(*edge_columns), F.greatest(*edge_columns))
        .toDF(*edge_columns)
        .distinct()
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = salted_lookup(
        earlier, later.toDF("component", "final"), ["component"], ["node"]
    )
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def _map_edge_chunks(
    edges: DataFrame,
    process_chunk: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    size: int,
) -> DataFrame:
    """Apply `process_chunk` to two non-null id columns, as arrays of at most `size` pairs."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), dtype=np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] >= size:
                yield process_chunk(buffer[:, :size])
                buffer = buffer[:, size:]
        if buffer.size:
            yield process_chunk(buffer)

    return edges.mapInArrow(process_partition, schema)


def _find_local_components(edges: np.ndarray, seed: int) -> pa.RecordBatch:
    """Map each node to the node with the lowest priority value in its chunk-local component."""
    priorities, first_indices, endpoints = np.unique(
        _hash_priority(edges.ravel(), seed), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch(
        {"node": nodes, "component": nodes[parents], "priority": priorities[parents]}
    )


def _hash_priority(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Compute a seeded hash of each id. Every step is invertible, so there are no collisions."""
    hashes = nodes.view(np.uint64)
    for key in np.random.default_rng(seed).integers(2**64, size=3, dtype=np.uint64):
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ key) * (key | np.uint64(1))
    return hashes.view(np.int64)


def trace_ancestors(
    links: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Follow (`id`, `parent`) links, one per id, to the root: the first parent with no link.

    Returns `id`, its root `ancestor` and the `depth` in links; both are null if the path reaches
    a null parent or a cycle. Paths are first compressed within chunks of nearby ids, which
    resolves most of them when ids are assigned sequentially. Pointer jumping then doubles the
    distance covered in each iteration.
    """
    # Treat a null parent as a self-loop, so it is handled like any other cycle.
    partitioned_links = (
        links.select("id", F.coalesce("parent", "id"))
        .repartition(F.shiftright("id", LOCALITY_BITS))
        .sortWithinPartitions("id")
    )
    compressed_paths = _map_edge_chunks(
        partitioned_links,
        _compress_paths,
        "id bigint, ancestor bigint, depth bigint",
        edges_per_chunk,
    )
    unresolved = materialize(
        compressed_paths.withColumn("arrived", F.lit(False)), "ancestors"
    )
    resolved_dfs: list[DataFrame] = []
    previous_count = None
    unresolved_count = unresolved.count()
    # Each iteration resolves an id while acyclic paths remain, so no progress means only cycles.
    while unresolved_count not in (0, previous_count):
        next_hops = reduce(DataFrame.unionByName, resolved_dfs, unresolved).select(
            F.col("id").alias("ancestor"),
            F.struct("ancestor", "depth", "arrived").alias("next"),
        )
        reached_root = F.col("next").isNull()
        updated_paths = lookup(unresolved, next_hops, ["ancestor"]).select(
            "id",
            F.when(reached_root, F.col("ancestor"))
            .otherwise(F.col("next.ancestor"))
            .alias("ancestor"),
            (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
            (reached_root | F.col("next.arrived")).alias("arrived"),
        )
        updated_paths = materialize(updated_paths, "ancestors")
        resolved_dfs.append(updated_paths.filter("arrived"))
        unresolved = updated_paths.filter(~F.col("arrived"))
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
    cyclic_paths = unresolved.withColumns(
        dict.fromkeys(["ancestor", "depth"], F.lit(None).cast("bigint"))
    )
    return reduce(DataFrame.unionByName, resolved_dfs, cyclic_paths).drop("arrived")


def _compress_paths(links: np.ndarray) -> pa.RecordBatch:
    """Compress paths within one chunk by pointer jumping. `links` must be sorted by id."""
    ids, ancestors = links[0], links[1].copy()
    depths = np.ones_like(ids)
    active_idx = np.arange(len(ids))
    # Enough doublings for the longest possible path; only ids that lead into a cycle stay active.
    for _ in range(len(ids).bit_length()):
        ancestor_idx = np.searchsorted(ids, ancestors[active_idx]).clip(
            max=len(ids) - 1
        )
        in_chunk = ids[ancestor_idx] == ancestors[active_idx]
        active_idx = active_idx[in_chunk]
        ancestor_idx = ancestor_idx[in_chunk]
        ancestors[active_idx], depths[active_idx] = (
            ancestors[ancestor_idx],
            depths[active_idx] + depths[ancestor_idx],
        )
    return pa.record_batch({"id": ids, "ancestor": ancestors, "depth": depths})
