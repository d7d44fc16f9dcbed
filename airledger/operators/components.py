"""Connected components for cells adjacent in space and time, and for general graphs."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.session import register_module_by_value
from airledger.sources.workspace import checkpoint, stage_as_parquet

register_module_by_value(__name__)


def label_lattice_components(points: DataFrame, tile: Mapping[str, int]) -> DataFrame:
    """Add a ``component`` ID to distinct lattice points. Points are adjacent if they differ by one on a single axis.

    ``tile`` maps each coordinate column to the tile size along that axis. Each tile is labelled in memory, and the
    local components are then merged using the much smaller graph of edges across tile borders. A component can
    therefore span any number of tiles without being collected into a single task.
    """
    tiles = points.groupBy(
        *(
            F.floor(F.col(name) / size).alias(f"tile_{name}")
            for name, size in tile.items()
        )
    )
    schema = points.withColumn("rows_back", F.lit(0).cast("long")).schema
    labelled = tiles.applyInArrow(
        lambda tile_points: _label_tile(tile_points, tile), schema
    )
    # A tile's rows are emitted contiguously, so the row ID of a local component's first point identifies it.
    local_component_id = F.monotonically_increasing_id() - F.col("rows_back")
    local_labels = stage_as_parquet(
        labelled.select(*points.columns, local_component_id.alias("piece"))
    )

    def get_border_neighbour(axis: str) -> Column:
        neighbour = F.struct(
            *(
                (F.col(name).cast("long") + int(name == axis)).alias(name)
                for name in tile
            )
        )
        return F.when(F.pmod(axis, F.lit(tile[axis])) == tile[axis] - 1, neighbour)

    neighbours = F.inline(F.array(*map(get_border_neighbour, tile)))
    sources = local_labels.select(neighbours, F.col("piece").alias("a"))
    is_tile_start = reduce(
        or_, (F.pmod(name, F.lit(size)) == 0 for name, size in tile.items())
    )
    targets = local_labels.where(is_tile_start).select(*tile, F.col("piece").alias("b"))
    return _relabel(
        local_labels, "piece", connected_components(sources.join(targets, list(tile)))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list ``(a, b)``. Omitted nodes are singleton components.

    The graph is contracted until no edges remain. Each iteration orders the nodes and merges each one into the minimum
    of itself and its neighbours. A random ordering shrinks any graph, including long chains, by a constant factor
    (Bögeholz, Brand and Todor 2020). Each ordering is used for two iterations, as needed to collapse a star graph.
    """
    contractions = []
    edges = _deduplicate_edges(edges)
    while not contractions or not edges.isEmpty():
        hubs = checkpoint(_choose_hubs(edges, seed=len(contractions) // 2))
        contractions.append(hubs)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(hubs.toDF(endpoint, "hub"), endpoint)
                .withColumn(endpoint, F.col("hub"))
                .drop("hub")
            )
        edges = _deduplicate_edges(edges)
    components = contractions.pop().toDF("node", "component")
    for hubs in reversed(contractions):
        components = _relabel(hubs, "hub", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint(ordered.where(F.col("a") != F.col("b")).distinct())


def _choose_hubs(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("hub")
    )
    return candidates.groupBy("node").agg(F.min_by("hub", sort_key("hub")).alias("hub"))


def _relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.select("node", "component").toDF(node_col, "component"),
        node_col,
        "left",
    )
    return joined.withColumn("component", F.coalesce("component", node_col)).drop(
        node_col
    )


def _label_tile(points: pa.Table, tile: Mapping[str, int]) -> pa.Table:
    """Sort a tile's points and add ``rows_back``, each point's row offset from the first point in its component."""
    points = points.sort_by([(name, "ascending") for name in tile])
    offsets = np.array([points[name].to_numpy() % size for name, size in tile.items()])
    # Pad each axis by one so that the end of a row isn't adjacent to the start of the next after flattening.
    shape = [size + 1 for size in tile.values()]
    flat_indices = np.ravel_multi_index(offsets, shape)
    sources, targets = [], []
    for stride in np.ravel_multi_index(np.eye(len(shape), dtype=int), shape):
        candidates = np.minimum(
            np.searchsorted(flat_indices, flat_indices + stride), len(flat_indices) - 1
        )
        is_adjacent = flat_indices[candidates] == flat_indices + stride
        sources.append(np.flatnonzero(is_adjacent))
        targets.append(candidates[is_adjacent])
    roots = find_roots(
        len(flat_indices), np.concatenate(sources), np.concatenate(targets)
    )
    return points.append_column(
        "rows_back", pa.array(np.arange(len(flat_indices)) - roots)
    )


def find_roots(n_nodes: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using vectorised union-find with path compression."""
    parent = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[sources] != parent[targets]
        sources = parent[sources[roots_differ]]
        targets = parent[targets[roots_differ]]
    return parent
