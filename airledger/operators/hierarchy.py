"""Traversal of parent-child hierarchies of arbitrary depth."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.session import run_concurrently
from airledger.sources.workspace import checkpoint


def find_ancestors(
    edges: DataFrame, start_nodes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return every ancestor, as ``parent``, of each ``child`` in ``start_nodes`` via edges that match on ``keys``.

    Multiple parents and cycles are allowed. Pointer jumping doubles the jump length in each iteration, so the number
    of iterations is logarithmic in the depth. Only paths that begin at a start node are accumulated.
    """
    edges = checkpoint(edges.select(*keys, "child", "parent").dropna().distinct())
    paths = edges.join(start_nodes, "child", "left_semi")
    jumps = edges.join(
        edges.select(*keys, F.col("parent").alias("child")),
        [*keys, "child"],
        "left_semi",
    )
    prev_n_paths = None
    while True:
        extended = paths.unionByName(_compose_links(paths, jumps, keys)).distinct()
        doubled = _compose_links(jumps, jumps, keys).distinct()
        paths, jumps = run_concurrently(
            edges.sparkSession,
            partial(checkpoint, extended),
            partial(checkpoint, doubled),
        )
        if jumps.isEmpty() or (n_paths := paths.count()) == prev_n_paths:
            return paths.select(*keys, "child", "parent")
        prev_n_paths = n_paths


def _compose_links(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    incoming = left.withColumnRenamed("parent", "via")
    outgoing = right.withColumnRenamed("child", "via")
    return incoming.join(outgoing, [*keys, "via"]).drop("via")
